"""Rasterization of trips onto a grid, as straight lines between their endpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    sequence,
    struct,
    when,
)

from millrace.functions.geo import Grid, Point

# A line that passes within this fraction of a cell from a corner steps to the diagonal neighbour.
CORNER_TOLERANCE = 0.05
# Added to a line's width in cells, so that a north-south line has a finite slope.
WIDTH_EPSILON = 0.00000001


def count_cell_crossings(
    trips: DataFrame, origin: Point, target: Point, grid: Grid
) -> DataFrame:
    """Count the trips crossing each ``cell`` as ``trip_cnt``, endpoints included. All points must lie on the grid.

    Trips between the same two cells are aggregated first and rasterized once. The slope determines where a line
    enters and exits each grid column, so two ``explode`` calls replace an iterative traversal.
    """
    origin_cell, target_cell = (
        struct(grid.x(point).alias("x"), grid.y(point).alias("y"))
        for point in (origin, target)
    )
    eastbound = origin_cell["x"] <= target_cell["x"]
    west = when(eastbound, origin_cell).otherwise(target_cell)
    east = when(eastbound, target_cell).otherwise(origin_cell)
    lines = trips.groupBy(
        west["x"].alias("x0"),
        west["y"].alias("y0"),
        east["x"].alias("x1"),
        east["y"].alias("y1"),
    ).agg(count("*").alias("trip_cnt"))

    x, x0, y0, x1, y1, slope, sign = map(
        col, ("x", "x0", "y0", "x1", "y1", "slope", "sign")
    )
    grid_columns = lines.withColumns(
        {
            "slope": (y1 - y0) / (x1 - x0 + WIDTH_EPSILON),
            "sign": when(y1 > y0, 1).otherwise(-1),
        }
    ).withColumn("x", explode(sequence(x0, x1)))

    # From here on, row indices are multiplied by the sign of the slope so that every line can be treated as rising.
    def exit_height(grid_column: Column) -> Column:
        return sign * ((grid_column - x0 + 0.5) * slope + y0 - 0.5 * sign)

    first_row = when(x == x0, sign * y0).otherwise(_entry_row(exit_height(x - 1)))
    last_row = when(x == x1, sign * y1).otherwise(
        greatest(first_row, _exit_row(exit_height(x)))
    )
    cells = grid_columns.withColumn("row", explode(sequence(first_row, last_row)))
    return cells.groupBy(grid.cell_at(x, sign * col("row")).alias("cell")).agg(
        F.sum("trip_cnt").alias("trip_cnt")
    )


def _exit_row(height: Column) -> Column:
    """Return the row where a rising line exits a grid column, given its ``height`` at the column's edge."""
    return when(height - floor(height) < CORNER_TOLERANCE, floor(height)).otherwise(
        ceil(height)
    )


def _entry_row(height: Column) -> Column:
    """Return the row where a rising line enters the next grid column: the exit row, or the next one near a corner."""
    return when(ceil(height) - height < CORNER_TOLERANCE, ceil(height) + 1).otherwise(
        ceil(height)
    )
