"""A spatial grid over a city's bounding box, plus planar approximations of distance and heading.

Coordinates are cast to double before any comparison or arithmetic.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    degrees,
    floor,
    lit,
    pmod,
    radians,
    sqrt,
)

from millrace.functions.numbers import floor_div

KM_PER_DEGREE = 110.25


class Point(NamedTuple):
    """A longitude and latitude in degrees."""

    lon: Column
    lat: Column


def point_from_columns(prefix: str) -> Point:
    """Build a point from the ``<prefix>_lon`` and ``<prefix>_lat`` columns."""
    return Point(
        col(f"{prefix}_lon").cast("double"), col(f"{prefix}_lat").cast("double")
    )


@dataclass(frozen=True)
class Grid:
    """A bounding box divided into cells, numbered in row-major order from the north-west corner."""

    west: float
    east: float
    south: float
    north: float
    cell_width: float
    cell_height: float

    @property
    def columns(self) -> int:
        return round((self.east - self.west) / self.cell_width)

    def contains(self, point: Point) -> Column:
        """Check whether a point is inside the bounding box, inclusive. Never true for null or NaN."""
        return point.lon.between(self.west, self.east) & point.lat.between(
            self.south, self.north
        )

    def x(self, point: Point) -> Column:
        """Return the column index. Grids west of Greenwich ignore the longitude's sign, since some meters drop it."""
        lon = -F.abs(point.lon) if self.east <= 0 else point.lon
        return floor((lon - self.west) / self.cell_width)

    def y(self, point: Point) -> Column:
        """Return the row index."""
        return floor((self.north - point.lat) / self.cell_height)

    def cell_at(self, x: Column, y: Column) -> Column:
        """Return the cell id for a column and row index."""
        return (x + y * self.columns).cast("int")

    def cell(self, point: Point) -> Column:
        """Return a point's cell id. Outside the bounding box, the id may be negative or out of range."""
        return self.cell_at(self.x(point), self.y(point))

    def center(self, cell: Column) -> Point:
        """Return the center point of a cell."""
        x = pmod(cell, lit(self.columns))
        y = floor_div(cell, self.columns)
        return Point(
            self.west + x * self.cell_width + self.cell_width / 2,
            self.north - y * self.cell_height - self.cell_height / 2,
        )


# New York City, as a 250 x 400 grid.
CITY_GRID = Grid(
    west=-74.05,
    east=-73.7,
    south=40.5,
    north=41.0,
    cell_width=0.0014,
    cell_height=0.00125,
)


def is_valid_coordinate(point: Point) -> Column:
    """Check whether longitude and latitude are both within their valid ranges."""
    return point.lon.between(-180, 180) & point.lat.between(-90, 90)


def distance_km(origin: Point, target: Point, *, corrected: bool = False) -> Column:
    """Return the straight-line distance in kilometers between two nearby points.

    The conventional formula for these feeds scales longitude by the cosine of the latitude without converting it to
    radians, which overstates east-west distances in the city by about 30%. ``corrected`` converts the latitude first.
    """
    delta_lat = origin.lat - target.lat
    scaled_delta_lon = (origin.lon - target.lon) * cos(
        radians(origin.lat) if corrected else origin.lat
    )
    return KM_PER_DEGREE * sqrt(
        delta_lat * delta_lat + scaled_delta_lon * scaled_delta_lon
    )


def heading_degrees(origin: Point, target: Point, *, corrected: bool = False) -> Column:
    """Return the heading in whole degrees: 89 is south, 179 west, 269 north and 359 east.

    The conventional scale factor (see ``distance_km``) is negative at the city's latitude, and this orientation
    relies on that sign. ``corrected`` keeps the same orientation but gives true angles at any latitude.
    """
    scale = -cos(radians(origin.lat)) if corrected else cos(origin.lat)
    angle = degrees(atan2(target.lat - origin.lat, (target.lon - origin.lon) * scale))
    return angle.try_cast("int") + 179
