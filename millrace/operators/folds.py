"""Running left folds (prefix scans) with any combine function written as a column expression, evaluated in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    lag,
    lit,
    posexplode,
    reduce,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from millrace.functions.numbers import floor_div
from millrace.operators.measures import row_count
from millrace.operators.ranking import RANK, top_k
from millrace.operators.rolling import running
from millrace.operators.skew import broadcast_if_small, join_on_group
from millrace.session import materialize

CombineFn = Callable[[Column, Column], Column]

ROWS_PER_RUN = 16_384

# Appending to an array copies it, so each run's results are accumulated in small chunks.
_CHUNK_ROWS = 64
_SPECULATIVE_PASSES = 2


def rolling_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    combine: CombineFn,
    *,
    result: str,
    associative: bool = False,
    run_rows: int = ROWS_PER_RUN,
) -> DataFrame:
    """Add ``result``, the running left fold of ``value`` per key. ``combine`` must return its input type.

    Each key is split into runs of ``run_rows`` rows, which are folded in parallel once their initial values are known.
    For an ``associative`` function this takes one pass. Otherwise each run is refolded from the previous run's latest
    final value until the results converge. A function in which old rows lose influence, such as exponential smoothing,
    converges immediately. Any other non-associative function is inherently sequential and advances by one run per key
    per pass.
    """
    run_keys = [*keys, "_run_no"]
    numbered_df = running(df, keys, order, {"_row_no": row_count()})
    sorted_rows = sort_array(collect_list(struct("_row_no", *df.columns))).alias(
        "_rows"
    )
    runs = materialize(
        numbered_df.groupBy(
            *keys, floor_div(col("_row_no") - 1, run_rows).alias("_run_no")
        ).agg(sorted_rows)
    )

    values = col("_rows")[value]
    initial = F.slice(values, 1, 0)
    full_runs = runs.filter(size("_rows") == run_rows).select(
        *run_keys, values.alias("_values"), initial.alias("_opening")
    )
    if not full_runs.isEmpty():
        final_values_df = (
            _fold_run_totals if associative else _fold_runs_until_converged
        )(full_runs, keys, combine)
        initial_values_df = final_values_df.select(
            *keys, (col("_run_no") + 1).alias("_run_no"), "_closing"
        )
        runs = join_on_group(
            runs, broadcast_if_small(initial_values_df), run_keys, "left"
        )
        initial = coalesce("_closing", initial)
    folded_df = runs.select(
        inline(arrays_zip("_rows", _scan_left(values, initial, combine).alias(result)))
    )
    return folded_df.select("_rows.*", result).drop("_row_no")


def _fold_run_totals(
    runs: DataFrame, keys: Sequence[str], combine: CombineFn
) -> DataFrame:
    """Compute the final value of each run with a prefix scan over the per-run totals."""
    total = _fold_left(col("_values"), col("_opening"), combine)[0].alias("total")
    totals_df = runs.groupBy(*keys).agg(
        sort_array(collect_list(struct("_run_no", total)))["total"].alias("_totals")
    )
    final_values = posexplode(
        _scan_left(col("_totals"), F.slice("_totals", 1, 0), combine)
    ).alias("_run_no", "_value")
    return materialize(
        totals_df.select(*keys, final_values).withColumn("_closing", array("_value"))
    )


def _fold_runs_until_converged(
    runs: DataFrame, keys: Sequence[str], combine: CombineFn
) -> DataFrame:
    """Compute the final value of each run iteratively, refolding only the runs whose initial value is stale."""
    run_keys = [*keys, "_run_no"]
    final_value = _fold_left(col("_values"), col("_opening"), combine).alias("_closing")
    final_values_df = materialize(runs.select(*run_keys, "_opening", final_value))
    num_passes = 0
    while True:
        previous_final_value = lag("_closing").over(
            Window.partitionBy(*keys).orderBy("_run_no")
        )
        stale_df = final_values_df.withColumn("_due", previous_final_value).filter(
            "_due != _opening"
        )
        stale_df = stale_df.select(*run_keys, col("_due").alias("_opening"))
        if num_passes >= _SPECULATIVE_PASSES:
            stale_df = top_k(stale_df, keys, [asc("_run_no")], 1).drop(RANK)
        if (stale_df := materialize(stale_df)).isEmpty():
            return final_values_df
        stale_df = broadcast_if_small(stale_df)
        refolded_df = join_on_group(runs.drop("_opening"), stale_df, run_keys).select(
            *run_keys, "_opening", final_value
        )
        final_values_df = materialize(
            join_on_group(final_values_df, stale_df, run_keys, "left_anti").union(
                refolded_df
            )
        )
        num_passes = num_passes + 1


def _next_value(acc: Column, value: Column, combine: CombineFn) -> Column:
    return when(size(acc) == 0, value).otherwise(combine(element_at(acc, -1), value))


def _fold_left(values: Column, initial: Column, combine: CombineFn) -> Column:
    """Return the final value of a left fold. Both ``initial`` and the result are arrays of at most one element."""
    return reduce(
        values, initial, lambda acc, value: array(_next_value(acc, value, combine))
    )


def _scan_left(values: Column, initial: Column, combine: CombineFn) -> Column:
    """Return the intermediate result of a left fold after each value."""

    def append_chunk(chunks: Column, start: Column) -> Column:
        carry = F.slice(element_at(chunks, -1), -1, 1)
        chunk = reduce(
            F.slice(values, start, _CHUNK_ROWS),
            carry,
            lambda acc, value: array_append(acc, _next_value(acc, value, combine)),
        )
        return array_append(chunks, F.slice(chunk, size(carry) + 1, _CHUNK_ROWS))

    chunks = reduce(
        sequence(lit(1), size(values), lit(_CHUNK_ROWS)), array(initial), append_chunk
    )
    return F.slice(flatten(chunks), size(initial) + 1, size(values))
