"""Asynchronous row enrichment from an external service, with many concurrent requests per task.

A retried task resends its requests, so lookups must be free of side effects.
"""

import asyncio
from collections import deque
from collections.abc import AsyncIterator, Awaitable, Callable, Iterable, Iterator
from contextlib import AbstractAsyncContextManager
from dataclasses import dataclass
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from millrace.functions.times import duration_to_micros

LookupFn = Callable[[Any], Awaitable[Any]]
TimeoutHandler = Callable[[Any], Iterable[Any]]

# Responses buffered behind a slow request have a separate limit, so that one timeout doesn't stall all requests.
_MAX_BUFFERED_RESPONSES = 50_000


@dataclass(frozen=True)
class Service:
    """Connection, concurrency and timeout settings for an external service.

    Attributes:
        connect: Opens a client, once per task. Its context manager yields the coroutine function that looks up one key.
        answer_type: The Spark data type of a response.
        capacity: The maximum number of in-flight requests per task.
        timeout: How long to wait after sending a request before cancelling it.
    """

    connect: Callable[[], AbstractAsyncContextManager[LookupFn]]
    answer_type: str = "string"
    capacity: int = 100
    timeout: str = "1 second"


def async_lookup(
    df: DataFrame,
    key: str,
    service: Service,
    *,
    ordered: bool = False,
    on_timeout: TimeoutHandler | None = None,
) -> DataFrame:
    """Look up each row's key in the service. Supports streaming.

    Adds ``answer``, ``timed_out``, ``slice_no`` (the row's partition ID) and ``emit_no`` (its 1-based position in that
    partition's output).

    Args:
        ordered: Emit each partition's rows in input order instead of completion order.
        on_timeout: Takes the key of a timed-out request and returns fallback responses; an empty result drops the
            row. Without a handler, a timeout fails the job.
    """
    schema = (
        StructType([*df.schema])
        .add("answer", DataType.fromDDL(service.answer_type))
        .add("timed_out", "boolean")
    )
    schema = schema.add("slice_no", "integer").add("emit_no", "long")
    arrow_schema = to_arrow_schema(schema)
    timeout_seconds = duration_to_micros(service.timeout) / 1e6

    async def execute_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> AsyncIterator[list[_Request]]:
        async with service.connect() as lookup_fn:
            request_queue = _RequestQueue(
                lookup_fn, service.capacity, timeout_seconds, ordered
            )
            for batch in batches:
                for row_index, key_value in enumerate(batch[key].to_pylist()):
                    await request_queue.send(batch, row_index, key_value)
                yield await request_queue.take_finished(
                    max_left=_MAX_BUFFERED_RESPONSES
                )
            yield await request_queue.take_finished(max_left=0)

    def enrich_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_no = TaskContext.get().partitionId()
        emitted_count = 0
        with asyncio.Runner() as runner:
            chunks = execute_requests(batches)
            while (finished := runner.run(_next_chunk(chunks))) is not None:
                for columns in _build_response_columns(finished, on_timeout):
                    emit_nos = emitted_count + 1 + np.arange(len(columns[-1]))
                    emitted_count += emit_nos.size
                    yield pa.record_batch(
                        [*columns, np.full(emit_nos.size, slice_no), emit_nos],
                        schema=arrow_schema,
                    )

    return df.mapInArrow(enrich_partition, schema)


class _Request(NamedTuple):
    batch: pa.RecordBatch
    row: int
    key: Any
    call: asyncio.Future


class _RequestQueue:
    """Tracks one task's requests from when they are sent until they are emitted."""

    def __init__(
        self, lookup_fn: LookupFn, capacity: int, timeout_seconds: float, ordered: bool
    ):
        self._ask = lookup_fn
        self._slots = asyncio.Semaphore(capacity)
        self._timeout_seconds = timeout_seconds
        self._ordered = ordered
        self._to_emit: deque[_Request] = deque()
        self._left = 0
        self._one_finished = asyncio.Event()

    async def send(self, batch: pa.RecordBatch, row_index: int, key: Any) -> None:
        await self._slots.acquire()
        request = _Request(batch, row_index, key, asyncio.ensure_future(self._ask(key)))
        asyncio.get_running_loop().call_soon(self._watch, request)
        self._left += 1
        if self._ordered:
            self._to_emit.append(request)

    def _watch(self, request: _Request) -> None:
        """Start the timeout timer and register the completion callback for a request that was just sent."""
        loop = asyncio.get_running_loop()
        # The event loop is paused while Spark consumes a batch. Deferring cancellation by one loop iteration lets a
        # response that arrived during the pause take precedence over the timeout.
        timeout_handle = loop.call_later(
            self._timeout_seconds, loop.call_soon, request.call.cancel
        )

        def on_done(_: asyncio.Future) -> None:
            timeout_handle.cancel()
            self._slots.release()
            if not self._ordered:
                self._to_emit.append(request)
            self._one_finished.set()

        request.call.add_done_callback(on_done)

    async def take_finished(self, max_left: int) -> list[_Request]:
        """Dequeue and return the requests that are ready to emit, waiting until at most ``max_left`` others remain."""
        await asyncio.sleep(0)
        finished = []
        while True:
            while self._to_emit and self._to_emit[0].call.done():
                finished.append(self._to_emit.popleft())
                self._left -= 1
            if self._left <= max_left:
                return finished
            self._one_finished.clear()
            await self._one_finished.wait()


async def _next_chunk(chunks: AsyncIterator[list[_Request]]) -> list[_Request] | None:
    return await anext(chunks, None)


def _build_response_columns(
    finished: list[_Request], on_timeout: TimeoutHandler | None
) -> Iterator[list]:
    """Yield the input columns, responses and timeout flags for each group of consecutive requests from one batch."""
    for _, batch_requests in groupby(finished, lambda request: id(request.batch)):
        results = [
            (request, response)
            for request in batch_requests
            for response in _get_responses(request, on_timeout)
        ]
        if results:
            requests, responses = zip(*results, strict=True)
            input_rows = requests[0].batch.take([request.row for request in requests])
            yield [
                *input_rows.columns,
                list(responses),
                [request.call.cancelled() for request in requests],
            ]


def _get_responses(
    request: _Request, on_timeout: TimeoutHandler | None
) -> Iterable[Any]:
    if not request.call.cancelled():
        return [request.call.result()]
    if on_timeout is None:
        raise TimeoutError(f"The lookup of {request.key!r} timed out")
    return on_timeout(request.key)
