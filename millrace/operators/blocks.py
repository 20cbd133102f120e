"""Ordered processing of skewed keys that are too large for a single task.

``Window.partitionBy(key).orderBy(...)`` sends all rows of a key to one task, or the whole table if there is no key.
This module sorts a sample of the rows by key hash and order to detect hot keys and range-partition them into blocks of
roughly equal size. Rows are processed per key and block, and a split key carries one summary row from each block to
the next. All other keys stay in a single block and incur no extra cost.

Block boundaries are literals in the query plan, so a retried task assigns every row to the same block. They affect
only load balancing, never the result.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    expr,
    from_json,
    get,
    lead,
    lit,
    shiftleft,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from millrace.operators.measures import Measures, to_partial_columns, merge_partials
from millrace.operators.unions import union_all
from millrace.session import get_shuffle_partitions

BLOCK = "block_no"
TASK = "task_no"
ENDS_BLOCK = "ends_block"

# Input too small for two blocks is not split, which saves four stages.
MIN_BLOCK_ROWS_CONF = "spark.millrace.minBlockRows"
_MIN_BLOCK_ROWS = 1000

_MIN_TASK_ROWS = 10_000
_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 32

_PLACE = "_place"
_IS_INPUT = "_is_input"
_GROUP_HASH = "_group_hash"


@dataclass(frozen=True)
class BlockPartitioner:
    """Partitions the rows of a DataFrame, or of one derived from it, into blocks.

    Attributes:
        cuts: Block boundaries in ascending order, each the key hash and ``order`` values at which a block starts.
        tasks: The number of tasks the blocks are distributed across.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[dict] = ()
    tasks: int = 1

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> Self:
        """Choose block boundaries by counting and sampling ``df``. The sample size depends only on the block count."""
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        min_rows = int(spark.conf.get(MIN_BLOCK_ROWS_CONF, str(_MIN_BLOCK_ROWS)))
        partitions = get_shuffle_partitions(spark)
        block_count = min(
            _BLOCKS_PER_TASK * partitions, _MAX_BLOCKS, row_count // min_rows
        )
        # Unsplit keys can use all tasks, regardless of the block count.
        tasks = min(
            max(
                math.ceil(block_count / _BLOCKS_PER_TASK),
                row_count // _MIN_TASK_ROWS,
                1,
            ),
            partitions,
        )
        if block_count < 2:
            return cls(keys, order, tasks=tasks)

        fraction = min(block_count * _SAMPLES_PER_BLOCK / row_count, 1.0)
        sampled = df.sample(fraction=fraction, seed=0).select(
            _place(df, keys, order).alias(_PLACE)
        )
        sort_keys = json.loads(
            sampled.agg(to_json(sort_array(collect_list(_PLACE)))).first()[0]
        )
        ranks = {
            len(sort_keys) * block_no // block_count
            for block_no in range(1, block_count)
        }
        candidates = [
            sort_key for rank, sort_key in enumerate(sort_keys) if rank in ranks
        ]
        # Every candidate boundary falls within some key. Only keys that span a whole block are worth splitting.
        candidate_counts = Counter(sort_key["key_hash"] for sort_key in candidates)
        boundaries = [
            sort_key
            for sort_key in candidates
            if candidate_counts[sort_key["key_hash"]] > 1
        ]
        return cls(keys, order, boundaries, tasks)

    @property
    def group(self) -> list[str]:
        """The columns that identify a key's block after ``distribute``. Grouping by them needs no further shuffle."""
        return [*self.keys, BLOCK, TASK]

    @property
    def is_split(self) -> Column:
        """True for rows whose key is split into multiple blocks."""
        hashes = ", ".join({str(boundary["key_hash"]) for boundary in self.cuts})
        return (
            expr(f"{_key_hash_sql(self.keys)} IN ({hashes})")
            if self.cuts
            else lit(False)
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's block number, using a binary search that is unrolled so it stays in generated code."""
        df = df.withColumn(BLOCK, lit(0))
        if not self.cuts:
            return df
        sort_key = _place(df, self.keys, self.order)
        sort_key_type = df.select(sort_key).schema[0].dataType.toNullable()
        df = df.withColumn(_PLACE, when(self.is_split, sort_key.cast(sort_key_type)))
        # Each step appends one bit to the block number and embeds only the boundaries reachable at that level.
        for bit in reversed(range(len(self.cuts).bit_length())):
            level = from_json(
                lit(json.dumps(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])),
                ArrayType(sort_key_type),
            )
            is_past_boundary = col(_PLACE) >= get(level, BLOCK)
            df = df.withColumn(
                BLOCK, shiftleft(BLOCK, 1) + when(is_past_boundary, 1).otherwise(0)
            )
        return df.drop(_PLACE)

    def distribute(self, assigned: DataFrame) -> DataFrame:
        """Shuffle rows by key and block. A key's blocks go to tasks round-robin, as hashing would be uneven."""
        task = expr(
            f"int((pmod({_key_hash_sql(self.keys)}, {self.tasks}) + {BLOCK}) % {self.tasks})"
        )
        return assigned.withColumn(TASK, task).repartitionById(self.tasks, TASK)

    def running(
        self,
        df: DataFrame,
        *scans: Measures,
        start: DataFrame | None = None,
        exclusive: bool = False,
        mark_ends: bool = False,
    ) -> DataFrame:
        """Add the running aggregate of each measure per key; see ``rolling.running``.

        Each of ``scans`` may use the results of earlier scans; ``start`` applies to the first. The aggregate of a
        block's predecessors is injected as a carry row that sorts first, so rows are shuffled only once and no join is
        needed. ``mark_ends`` adds ``ends_block``, which is true for a key's last row in each of its blocks.
        """
        rows = union_all(
            df.withColumns({**to_partial_columns(scans[0]), _IS_INPUT: lit(True)}),
            start,
        )
        carry_rows = (
            self._brought_forward(rows.filter(self.is_split), scans, exclusive)
            if self.cuts
            else []
        )
        scanned = self._scan_each_block(
            union_all(self.assign(rows), *carry_rows), scans, exclusive
        )
        if mark_ends:
            scanned = scanned.withColumn(
                ENDS_BLOCK, lead(_IS_INPUT).over(self._within_block).isNull()
            )
        return scanned.filter(_IS_INPUT).drop(BLOCK, TASK, _IS_INPUT, _GROUP_HASH)

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(_GROUP_HASH, *self.group).orderBy(
            asc_nulls_first(_IS_INPUT), *self.order
        )

    def _brought_forward(
        self, split_rows: DataFrame, scans: Sequence[Measures], exclusive: bool
    ) -> list[DataFrame]:
        """Build the carry rows for each scan. Later scans require running the earlier ones over the split keys."""
        split_rows = self.assign(split_rows)
        carry_rows = [self._earlier_blocks(split_rows, scans[0])]
        for scan_index, measures in enumerate(scans[1:], start=1):
            scanned = self._scan_each_block(
                union_all(split_rows, *carry_rows), scans[:scan_index], exclusive
            )
            carry_rows.append(
                self._earlier_blocks(_with_contributions(scanned, measures), measures)
            )
        return carry_rows

    def _scan_each_block(
        self, rows: DataFrame, scans: Sequence[Measures], exclusive: bool
    ) -> DataFrame:
        # Spark sorts fastest on a leading 64-bit value, regardless of the key types.
        rows = self.distribute(rows).withColumn(_GROUP_HASH, xxhash64(*self.group))
        frame = self._within_block.rowsBetween(
            Window.unboundedPreceding, -1 if exclusive else Window.currentRow
        )
        rows = rows.withColumns(_merge_over_window(frame, scans[0]))
        for measures in scans[1:]:
            rows = _with_contributions(rows, measures).withColumns(
                _merge_over_window(frame, measures)
            )
        return rows

    def _earlier_blocks(self, partials: DataFrame, measures: Measures) -> DataFrame:
        """Aggregate the preceding blocks for each block of a split key, giving fewer than two rows per boundary."""
        summaries = merge_partials(partials, [*self.keys, BLOCK], measures)
        # Without keys, partition by an always-true condition to avoid Spark's single-partition warning on every run.
        partition_cols = self.keys or [col(BLOCK) >= 0]
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return summaries.withColumns(_merge_over_window(preceding, measures))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0"


def _place(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a sort key from the key hash and order columns. Timestamps become integers to round-trip through JSON."""
    types = dict(df.dtypes)
    order_cols = [
        unix_micros(name).alias(name) if types[name] == "timestamp" else name
        for name in order
    ]
    return struct(expr(_key_hash_sql(keys)).alias("key_hash"), *order_cols)


def _with_contributions(rows: DataFrame, measures: Measures) -> DataFrame:
    """Add partial aggregate columns to the input rows, preserving the existing values of carry rows."""
    return rows.withColumns(
        {
            name: when(col(_IS_INPUT), value).otherwise(
                col(name) if name in rows.columns else None
            )
            for name, value in to_partial_columns(measures).items()
        }
    )


def _merge_over_window(frame: WindowSpec, measures: Measures) -> dict[str, Column]:
    return {
        name: measure.merge(col(name)).over(frame) for name, measure in measures.items()
    }
