from itertools import product

from millrace.functions.geo import CITY_GRID, point_from_columns
from millrace.operators.routes import count_cell_crossings
from millrace.plans.rides.geography import route_cell_traffic
from tests.support.awkward_tables import write_input
from tests.support.events import table
from tests.support.expectations import assert_job_result
from tests.support.results import assert_rows

COLUMNS = ("start_lon", "start_lat", "end_lon", "end_lat")


def _cell_centre(x: int, y: int) -> tuple[float, float]:
    return (
        CITY_GRID.west + (x + 0.5) * CITY_GRID.cell_width,
        CITY_GRID.north - (y + 0.5) * CITY_GRID.cell_height,
    )


def _get_crossed_cells(spark, start_cell, end_cell):
    trips_df = table(
        spark,
        ", ".join(f"{name} FLOAT" for name in COLUMNS),
        [(*_cell_centre(*start_cell), *_cell_centre(*end_cell))],
    )
    return count_cell_crossings(
        trips_df, point_from_columns("start"), point_from_columns("end"), CITY_GRID
    ).select("cell")


def test_diagonal_routes_skip_cells_touched_only_at_corners(spark):
    assert_rows(_get_crossed_cells(spark, (0, 0), (2, 2)), [(0,), (251,), (502,)])
    assert_rows(_get_crossed_cells(spark, (1, 0), (0, 1)), [(1,), (250,)])


def test_crossed_cells_match_reference_grid_traversal_for_many_slopes(spark, tmp_path):
    offsets = [
        *product(range(-3, 41), range(-40, 41)),
        *product([1, 100, 199], [-199, -10, -1, 1, 10, 199]),
    ]
    trips = (
        dict(
            zip(
                COLUMNS,
                _cell_centre(50, 200) + _cell_centre(50 + dx, 200 + dy),
                strict=True,
            )
        )
        for dx, dy in offsets
    )
    rides = ({"seq": seq, "is_start": True, **trip} for seq, trip in enumerate(trips))
    write_input(tmp_path, "taxi_rides", rides)
    assert_job_result(
        "route_cell_traffic",
        route_cell_traffic(spark, str(tmp_path)).toArrow(),
        tmp_path,
    )
