"""Feedback loops in which each row iterates independently.

Rows never interact, so running each pass through Spark would cost one job per pass for no benefit. Instead, each Arrow
batch is iterated in the task that reads it, one vectorized pass at a time: one scan, no shuffle and no iteration limit.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PASS_NO = "pass_no"


def iterate(
    df: DataFrame,
    variables: Sequence[str],
    body: Callable[..., Mapping[str, np.ndarray]],
    feed_back: Callable[..., np.ndarray],
    *,
    every_pass: bool,
) -> DataFrame:
    """Apply ``body`` to every row, then repeat while ``feed_back`` is true for that row. Supports streaming.

    Args:
        variables: The numeric, non-null columns that the loop updates. All other columns pass through unchanged.
        body: Takes the variables as NumPy array keyword arguments and returns their new values by name.
        feed_back: Takes the new values in the same way and returns a boolean mask of the rows that need another pass.
        every_pass: Emit each row after every pass instead of only after its last. ``pass_no`` starts at 1.
    """
    passthrough_cols = [name for name in df.columns if name not in variables]
    schema = StructType([*df.select(*passthrough_cols, *variables).schema]).add(
        PASS_NO, "integer"
    )
    arrow_schema = to_arrow_schema(schema)

    def iterate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        values = {name: batch[name].to_numpy() for name in variables}
        active_indices = np.arange(batch.num_rows)
        pass_no = 0
        while active_indices.size:
            pass_no += 1
            values |= body(**values)
            continue_mask = feed_back(**values)
            emit_selector = slice(None) if every_pass else ~continue_mask
            emit_indices = active_indices[emit_selector]
            if emit_indices.size:
                columns = [
                    batch[name].take(emit_indices) for name in passthrough_cols
                ] + [values[name][emit_selector] for name in variables]
                yield pa.record_batch(
                    [*columns, np.full(emit_indices.size, pass_no)], schema=arrow_schema
                )
            active_indices = active_indices[continue_mask]
            values = {name: column[continue_mask] for name, column in values.items()}

    def iterate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from iterate_batch(batch)

    return df.mapInArrow(iterate_partition, schema)
