"""Split each key's rows into episodes that stateful logic can process independently."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from millrace.functions.times import plus
from millrace.operators.blocks import BlockPartitioner
from millrace.operators.measures import max_measure, min_measure, row_count

EPISODE_NO = "episode_no"
CLOSES_EPISODE = "closes_episode"


class EpisodeSpec(NamedTuple):
    """Declares that a key with no state ignores all rows except ``opens``, and that a ``closes`` row clears its state.

    ``decided_after`` additionally declares that once an episode has lasted that long, only its closing row is relevant.
    """

    opens: Column
    closes: Column
    decided_after: str | None = None


def split_episodes(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    order: Sequence[str],
    spec: EpisodeSpec | None,
    *,
    resumes: bool
) -> DataFrame:
    """Drop rows that cannot affect the result, and assign each complete episode its own ``episode_no``.

    The number is 0 for episodes that need the key's stored state: the first, which may have started earlier if ``df``
    continues a stream (``resumes``), and the last if it is still open.
    """
    if spec is None:
        return df.withColumns({EPISODE_NO: lit(0), CLOSES_EPISODE: lit(False)})
    flagged = df.withColumn(CLOSES_EPISODE, spec.closes)
    transition = when(
        spec.opens | spec.closes, struct(*order, spec.opens.alias("opened"))
    )
    was_open = col("_last_turn.opened")
    numbered = BlockPartitioner.sample(flagged, keys, order).running(
        flagged,
        {
            EPISODE_NO: row_count(spec.closes),
            "_last_turn": max_measure(transition),
            "_first_time": min_measure(time_column),
        },
        {
            "_opened_at": max_measure(
                when(spec.opens & ~coalesce(was_open, lit(False)), col(time_column))
            )
        },
        exclusive=True,
    )
    undecided = lit(True)
    if spec.decided_after is not None:
        start_time = coalesce("_opened_at", "_first_time", time_column)
        undecided = spec.closes | (
            col(time_column) <= plus(start_time, spec.decided_after)
        )
    is_relevant = when(was_open, undecided).otherwise(
        spec.opens | (isnull("_last_turn") & undecided & resumes)
    )
    relevant = (
        numbered.filter(is_relevant)
        .drop("_last_turn", "_first_time", "_opened_at")
        .fillna({EPISODE_NO: 0})
    )
    is_complete = F.max(CLOSES_EPISODE).over(Window.partitionBy(*keys, EPISODE_NO))
    return relevant.withColumn(
        EPISODE_NO, when(is_complete, col(EPISODE_NO)).otherwise(0)
    )
