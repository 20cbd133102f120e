"""Helpers for comparing job results with DuckDB query results or plain Python rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from millrace.sources.tables import table_path


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timestamps as epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the result rows as tuples in a deterministic order."""
    return sort_rows(
        zip(
            *(column.to_pylist() for column in to_arrow_table(result).columns),
            strict=True,
        )
    )


def read_feed_rows(data_dir: Path | str, table: str) -> list[dict]:
    """The rows of a feed in arrival order."""
    return (
        to_arrow_table(pq.read_table(table_path(str(data_dir), table)))
        .sort_by("seq")
        .to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, placing nulls and NaNs last."""
    return sorted(
        rows,
        key=lambda row: [
            (1, repr(value)) if _is_missing(value) else (0, value) for value in row
        ],
    )


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both results have the same column names, types and rows."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows(actual, to_sorted_tuples(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _is_missing(value: object) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
