"""Apply a Python function to each group's sorted rows without loading the whole group into memory."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GroupScanFn = Callable[[tuple, Iterator[tuple]], Iterable[tuple]]

_OUTPUT_BATCH_ROWS = 10_000


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, like ``to_pylist()`` but much faster for common types by using NumPy."""
    if pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if not (
        pa.types.is_integer(column.type)
        or pa.types.is_floating(column.type)
        or pa.types.is_boolean(column.type)
    ):
        return column.to_pylist()
    values = np.full(len(column), None)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = (
        column.drop_null().to_numpy(zero_copy_only=False)
    )
    return values.tolist()


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scan_fn: GroupScanFn,
    schema: StructType,
) -> DataFrame:
    """Call ``scan_fn(key, rows)`` for each group and return the tuples it yields as a DataFrame with ``schema``.

    Spark does the sorting and may spill to disk. ``rows`` streams named tuples one Arrow batch at a time, so, unlike
    with ``applyInPandas``, memory use doesn't grow with group size and small groups add no call overhead.
    """
    columns = [*keys, *(name for name in df.columns if name not in keys)]
    key_count = len(keys)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", columns)
        rows = chain.from_iterable(
            map(record_type, *map(python_values, batch.columns)) for batch in batches
        )
        results = chain.from_iterable(
            scan_fn(key, group)
            for key, group in groupby(rows, lambda row: row[:key_count])
        )
        for chunk in batched(results, _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk, strict=True)],
                schema=arrow_schema,
            )

    return (
        df.select(*columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(scan_partition, schema)
    )
