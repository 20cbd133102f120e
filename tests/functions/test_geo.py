import pytest
from pyspark.sql.functions import lit

from millrace.functions.geo import (
    CITY_GRID,
    Grid,
    Point,
    distance_km,
    heading_degrees,
    point_from_columns,
)
from tests.support.awkward_tables import NAN
from tests.support.events import table


def _at(lon: float, lat: float) -> Point:
    return Point(lit(lon), lit(lat))


def test_bounds_are_compared_in_double_precision(spark):
    points = [
        (-73.9, 40.5),
        (-73.9, 41.0),
        (-74.05, 40.7),
        (-73.7, 40.7),
        (NAN, 40.7),
        (-73.9, None),
        (73.9, 40.7),
    ]
    in_bounds_df = table(spark, "p_lon FLOAT, p_lat FLOAT", points).filter(
        CITY_GRID.contains(point_from_columns("p"))
    )
    assert [row.p_lat for row in in_bounds_df.collect()] == [40.5, 41.0]


def test_computes_cell_id_and_center(spark):
    cell = CITY_GRID.cell(_at(-73.99, 40.7505))
    assert spark.range(1).select(
        cell, *CITY_GRID.center(cell)
    ).first() == pytest.approx((49792, -73.9905, 40.750625))


def test_missing_longitude_sign_is_tolerated_only_for_western_hemisphere_grids(spark):
    london_grid = Grid(
        west=-1.0, east=1.0, south=51.0, north=52.0, cell_width=0.5, cell_height=0.5
    )
    cells = [
        CITY_GRID.cell(_at(73.99, 40.7505)),
        london_grid.cell(_at(-0.75, 51.25)),
        london_grid.cell(_at(0.75, 51.25)),
    ]
    assert spark.range(1).select(*cells).first() == (49792, 4, 7)


@pytest.mark.parametrize("corrected", [False, True])
def test_heading_for_cardinal_directions(spark, corrected):
    east = _at(-73.8, 40.75)
    south = _at(-73.9, 40.7)
    west = _at(-74.0, 40.75)
    north = _at(-73.9, 40.8)
    headings = [
        heading_degrees(_at(-73.9, 40.75), target, corrected=corrected)
        for target in (east, south, west, north)
    ]
    assert spark.range(1).select(*headings).first() == (359, 89, 179, 269)


def test_uncorrected_distance_overestimates_east_west_travel(spark):
    origin = _at(-73.9, 40.75)
    destination = _at(-73.8, 40.75)
    distances = (
        spark.range(1)
        .select(
            distance_km(origin, destination),
            distance_km(origin, destination, corrected=True),
        )
        .first()
    )
    assert distances == pytest.approx((10.98, 8.35), abs=0.01)
