"""Stream-stream as-of join that keeps events and versions in Spark's state store.

A state store call from Python costs far more than matching an event, so keys are hashed into buckets and each bucket's
rows are written and read in pages.
"""

import json
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, chain, compress
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState, TimerValues

from millrace.operators.unions import union_all
from millrace.streaming.packing import serialize_columns, deserialize_columns

NUM_STRIPES = 8
NUM_BUCKETS = 2048

_PAGE_ROWS = 512
_OUTPUT_ROWS = 10_000

# Replaces a null time or order value, which would make pandas cast the column to float. Sorts before all other values.
_NULL_SENTINEL = -(2**63)


def stream_as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_col: str,
    num_stripes: int = NUM_STRIPES,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute the ``as_of_join`` of two streams. The result must be run in update mode.

    Each event is emitted immediately with the best known version, and re-emitted if a better match arrives later, so
    events are never delayed or dropped as late. To split hot keys, events are salted across ``num_stripes`` stripes and
    versions are replicated to every stripe. A micro-batch reads all versions in each bucket it touches, so choose
    ``num_buckets`` to keep at most a few thousand versions per bucket. Neither count may change when a job is resumed.
    """
    versions = versions.dropna(subset=[*keys, time_col])
    version_payload_df = versions.select(
        time_col, order_col, *versions.drop(*keys, time_col, order_col).columns
    )

    def to_state_entries(
        df: DataFrame, payload_cols: Sequence[str], *, is_event: bool
    ) -> DataFrame:
        return df.select(
            serialize_columns(*keys).alias("key"),
            coalesce(unix_micros(time_col), lit(_NULL_SENTINEL)).alias("time"),
            coalesce(col(order_col).cast("long"), lit(_NULL_SENTINEL)).alias("order"),
            serialize_columns(*payload_cols).alias("row"),
            lit(is_event).alias("is_event"),
        )

    event_stripe = pmod(F.hash("order"), lit(num_stripes))
    all_stripes = explode(sequence(lit(0), lit(num_stripes - 1)))
    combined_df = union_all(
        to_state_entries(events, events.columns, is_event=True).withColumn(
            "stripe", event_stripe
        ),
        to_state_entries(
            versions, version_payload_df.columns, is_event=False
        ).withColumn("stripe", all_stripes),
    )
    grouped = combined_df.withColumn(
        "bucket", pmod(xxhash64("key"), lit(num_buckets))
    ).groupBy("bucket", "stripe")
    joined_df = grouped.transformWithStateInPandas(
        _AsOfJoinProcessor(), "event STRING, version STRING", "update", "None"
    )
    deserialized_cols = deserialize_columns("event", events.schema).alias(
        "event"
    ), deserialize_columns("version", version_payload_df.schema).alias("version")
    return joined_df.select(*deserialized_cols).select("event.*", "version")


class _PagedRowState:
    """An append-only row list stored as compressed pages in map state. Unlike list state, it supports partial reads."""

    def __init__(self, pages: MapState, count: int):
        self._pages = pages
        self.count = count

    def extend(self, rows: list[tuple]) -> None:
        if rows:
            first_page = self.count // _PAGE_ROWS
            partial_page = list(self.read(first_page * _PAGE_ROWS))
            for page_index, page in enumerate(
                batched(chain(partial_page, rows), _PAGE_ROWS), first_page
            ):
                self._pages.updateValue(
                    (page_index,), (zlib.compress(json.dumps(page).encode(), level=1),)
                )
            self.count += len(rows)

    def read(self, start: int = 0) -> Iterator[list]:
        while start < self.count:
            page_index, offset = divmod(start, _PAGE_ROWS)
            yield from json.loads(
                zlib.decompress(self._pages.getValue((page_index,))[0])
            )[offset:]
            start += _PAGE_ROWS - offset


class _AsOfJoinProcessor(StatefulProcessor):
    """Match events to versions. Event state is append-only and is rescanned only when a backdated version arrives.

    New events are also read back from state once all versions are loaded, so a hot key's events never accumulate in
    memory.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._versions = handle.getMapState("versions", "page BIGINT", "rows BINARY")
        self._events = handle.getMapState("events", "page BIGINT", "rows BINARY")
        self._totals = handle.getValueState(
            "totals", "event_cnt BIGINT, version_cnt BIGINT, latest_event BIGINT"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        event_cnt, version_cnt, previous_max_event_time = self._totals.get() or (
            0,
            0,
            _NULL_SENTINEL,
        )
        events = _PagedRowState(self._events, event_cnt)
        versions = _PagedRowState(self._versions, version_cnt)
        stored_versions = set(map(tuple, versions.read()))
        incoming_versions = set()
        max_event_time = previous_max_event_time
        for chunk in rows:
            entries = list(
                zip(
                    *(chunk[name].tolist() for name in ("key", "time", "order", "row")),
                    strict=True,
                )
            )
            is_event = chunk["is_event"].to_numpy()
            events.extend(list(compress(entries, is_event)))
            incoming_versions.update(compress(entries, ~is_event))
            max_event_time = int(
                chunk["time"].to_numpy()[is_event].max(initial=max_event_time)
            )
        new_versions = incoming_versions - stored_versions
        versions.extend(list(new_versions))
        self._totals.update((events.count, versions.count, max_event_time))

        versions_by_key = defaultdict(list)
        for version in sorted(stored_versions | new_versions):
            versions_by_key[version[0]].append(version)

        def match_events(start: int) -> Iterator[tuple[str, str | None]]:
            for position, (serialized_key, time, _, row) in enumerate(
                events.read(start), start
            ):
                history = versions_by_key.get(serialized_key, ())
                num_candidates = bisect_right(history, time, key=itemgetter(1))
                match = history[num_candidates - 1] if num_candidates else None
                if position >= event_cnt or match in new_versions:
                    yield row, match and match[-1]

        has_backdated_version = any(
            time <= previous_max_event_time for _, time, _, _ in new_versions
        )
        for output in batched(
            match_events(0 if has_backdated_version else event_cnt), _OUTPUT_ROWS
        ):
            yield pd.DataFrame(output, columns=["event", "version"], dtype=object)
