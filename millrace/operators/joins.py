"""Joins on key and time.

Each is an equi-join or an ordered scan that splits hot keys by time or arrival order. Joins that pair rows return the
join keys and both full rows as the structs ``left`` and ``right``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace.functions.numbers import floor_div
from millrace.functions.times import duration_to_micros
from millrace.operators.blocks import ENDS_BLOCK, BlockPartitioner
from millrace.operators.measures import first_row, max_measure, last_row, row_count
from millrace.operators.rolling import running
from millrace.operators.sessions import (
    SESSION_BOUNDS,
    label_sessions,
    with_initial_session_bounds,
)
from millrace.operators.skew import broadcast_if_small, tiled_join
from millrace.operators.unions import INPUT, connect, union_all
from millrace.operators.windows import (
    WINDOW_BOUNDS,
    assign_windows,
    flatten_window,
    result_time,
    with_window,
)
from millrace.session import materialize


def window_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], windows: Column
) -> DataFrame:
    """Join rows once per shared window, adding the window bounds and ``result_time``. Supports streaming."""

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        return with_window(df, windows).select(
            *keys, "window", _row_as_struct(df).alias(name)
        )

    pairs_df = tiled_join(
        prepare_side(left, "left"), prepare_side(right, "right"), [*keys, "window"]
    )
    return flatten_window(pairs_df).withColumn("result_time", result_time())


def session_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, gap: str
) -> DataFrame:
    """Join rows in the same session, adding the session bounds. Rows from either side extend a session."""
    connected_df = connect([*keys, time], left=left, right=right).dropna(
        subset=list(keys)
    )
    sessionized_df = materialize(
        label_sessions(with_initial_session_bounds(connected_df, time, gap), keys)
    )
    return join_connected_inputs(sessionized_df, [*keys, *SESSION_BOUNDS])


def join_connected_inputs(connected_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Join the ``left`` and ``right`` inputs of a ``connect`` result on the ``group`` columns."""
    left, right = (
        connected_df.filter(col(INPUT) == name).select(*group, name)
        for name in ("left", "right")
    )
    return tiled_join(left, right, group)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    lower: str,
    upper: str,
    *,
    include_lower: bool = True,
    include_upper: bool = True,
) -> DataFrame:
    """Join rows where the right timestamp is between ``lower`` and ``upper`` after the left timestamp.

    Either bound may be negative. ``result_time`` is the later of the two timestamps. Time is bucketed by the interval
    length, so each left row is compared only with the right rows in two buckets. Supports streaming, where watermarks
    on both inputs let Spark evict rows that can no longer match.
    """
    if duration_to_micros(lower) > duration_to_micros(upper):
        raise ValueError(
            f"The lower bound {lower!r} lies above the upper bound {upper!r}"
        )
    lower_micros = duration_to_micros(lower) + (0 if include_lower else 1)
    upper_micros = duration_to_micros(upper) - (0 if include_upper else 1)

    def time_bucket(offset_micros: int) -> Column:
        return floor_div(
            unix_micros(time) + offset_micros, max(upper_micros - lower_micros, 1)
        )

    def prepare_side(df: DataFrame, name: str, buckets: Column) -> DataFrame:
        non_null_df = df.filter(col(time).isNotNull())
        return non_null_df.select(
            *keys,
            col(time).alias(f"_{name}_time"),
            _row_as_struct(df).alias(name),
            buckets.alias("_slot"),
        )

    def left_time_plus(offset_micros: int) -> Column:
        return col("_left_time") + expr(
            f"make_interval(0, 0, 0, 0, 0, 0, {offset_micros} * 0.000001)"
        )

    candidate_buckets = explode(
        sequence(time_bucket(lower_micros), time_bucket(upper_micros))
    )
    candidates_df = tiled_join(
        prepare_side(left, "left", candidate_buckets),
        prepare_side(right, "right", time_bucket(0)),
        [*keys, "_slot"],
    )
    pairs_df = candidates_df.filter(
        col("_right_time").between(
            left_time_plus(lower_micros), left_time_plus(upper_micros)
        )
    )
    return pairs_df.select(
        *keys,
        "left",
        "right",
        greatest("_left_time", "_right_time").alias("result_time"),
    )


def cogroup_windows(
    keys: Sequence[str], windows: Column, **inputs: DataFrame
) -> DataFrame:
    """Union several inputs under shared key and window columns, using the ``connect`` schema.

    Aggregate the result by key and window to compare the inputs, including windows in which one of them is empty.
    """
    return connect(
        [*keys, *WINDOW_BOUNDS],
        **{name: assign_windows(df, windows) for name, df in inputs.items()},
    )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: str,
) -> DataFrame:
    """Add a ``version`` struct to each event: the latest version of its key at or before the event time, or null.

    Timestamp ties between versions go to the highest ``order``. Both inputs are unioned into one timeline and the
    latest version is forward-filled, which avoids comparing each event with its key's full history.
    """
    payload_cols = [
        name for name in versions_df.columns if name not in (*keys, time, order)
    ]
    changes_df = versions_df.dropna(subset=[*keys, time]).select(
        *keys, time, order, struct(time, order, *payload_cols).alias("version")
    )
    timeline_df = union_all(
        events_df.withColumn("_is_event", lit(True)),
        changes_df.withColumn("_is_event", lit(False)),
    )
    filled_df = running(
        timeline_df,
        keys,
        [time, "_is_event", order],
        {"version": max_measure("version")},
    )
    return filled_df.filter("_is_event").drop("_is_event")


def pair_one_to_one(
    connected_df: DataFrame,
    keys: Sequence[str],
    order: str,
    first: str,
    second: str,
    *,
    row_total: int | None = None,
) -> DataFrame:
    """Pair the rows of two connected inputs one to one, regardless of which side arrives first.

    A row pairs with the pending row of the other input, consuming both. If there is none, it becomes pending and
    replaces any pending row of its own input. On equal ``order``, the input named by ``first`` sorts first. All rows
    are returned; a row that completes a pair has ``is_pair`` set and both input structs populated. Pass an approximate
    row count as ``row_total`` to avoid counting the rows.
    """
    is_pair = col("is_pair")
    previous = col("previous")
    paired_structs = {
        name: coalesce(name, when(is_pair, previous[name])) for name in (first, second)
    }
    flagged_df = flag_pairs(
        connected_df, keys, order, first, second, row_total=row_total
    )
    return flagged_df.withColumns(paired_structs).select(
        *connected_df.columns, "is_pair"
    )


def flag_pairs(
    connected_df: DataFrame,
    keys: Sequence[str],
    order: str,
    first: str,
    second: str,
    *,
    row_total: int | None = None,
) -> DataFrame:
    """Add the key's ``previous`` row and the ``is_pair`` flag to each row, following the ``pair_one_to_one`` rules.

    Only the immediately preceding row can be pending. So while the inputs alternate, every second row completes a pair,
    counting from the last time an input repeated, and no key needs a row-by-row replay. ``is_leading`` marks the rows
    before the first repeat, and ``opening_input`` is the input of the key's first row. ``ends_block`` marks the key's
    last row and, if the key is split across tasks (``is_split``), the last row of each of its blocks.
    """
    tagged_df = connected_df.withColumn("_is_second", col(INPUT) == second)
    position = coalesce("_position", lit(0))
    is_alternating = coalesce(
        col("previous")["_is_second"] != col("_is_second"), lit(False)
    )
    partitioner = BlockPartitioner.sample(
        tagged_df, keys, [order, "_is_second"], row_total
    )
    scanned_df = partitioner.running(
        tagged_df,
        {
            "previous": last_row(order, "_is_second", first, second),
            "_opening": first_row(order, "_is_second"),
            "_position": row_count(),
        },
        {"_last_repeat": max_measure(when(is_alternating, 0).otherwise(position))},
        exclusive=True,
        mark_ends=True,
    )
    run_start = when(is_alternating, col("_last_repeat")).otherwise(position)
    is_pair = (position - run_start) % 2 == 1
    opening_input = when(
        coalesce("_opening._is_second", "_is_second"), second
    ).otherwise(first)
    new_columns = {
        "is_pair": is_pair,
        "is_leading": run_start == 0,
        "opening_input": opening_input,
        "is_split": partitioner.is_split,
    }
    return scanned_df.withColumns(new_columns).select(
        *connected_df.columns, "previous", ENDS_BLOCK, *new_columns
    )


def drop_blocked(
    df: DataFrame, controls_df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Drop rows whose key appeared strictly earlier in ``controls_df``. Blocking is permanent and not retroactive."""
    blocklist_df = controls_df.groupBy(*keys).agg(F.min(order).alias("_blocked_after"))
    joined_df = df.join(broadcast_if_small(blocklist_df), list(keys), "left")
    is_allowed = col("_blocked_after").isNull() | (col(order) <= col("_blocked_after"))
    return joined_df.filter(is_allowed).select(*df.columns)


def _row_as_struct(df: DataFrame) -> Column:
    """Pack a row into a struct, copying timestamps by value: a stream join allows one watermarked column per side."""
    timestamp_copies = {
        name: timestamp_micros(unix_micros(name))
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    return struct(
        *(timestamp_copies.get(name, col(name)).alias(name) for name in df.columns)
    )
