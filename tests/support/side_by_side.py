"""Helpers for running slow tests concurrently. Small Spark jobs mostly wait, so several can share one session."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``work(name)`` for each selected test that uses the requesting fixture and is parametrized by ``name``."""
    with _thread_pool() as pool:
        names = dict.fromkeys(
            item.callspec.params["name"] for item in _get_tests_using_fixture(request)
        )
        yield {name: pool.submit(work, name) for name in names}


def scenario(test: Callable[..., None]) -> Callable[..., None]:
    """Mark a test whose only parameter is ``feeds`` to run concurrently with the other scenarios in its module."""

    def await_result(
        request: pytest.FixtureRequest, scenarios: dict[str, Future]
    ) -> None:
        scenarios[request.node.name].result()

    await_result.play = test
    return await_result


@contextmanager
def started_scenarios(
    request: pytest.FixtureRequest, new_feeds: Callable[[], object]
) -> Iterator[dict[str, Future]]:
    """Submit each selected scenario in the requesting module, each with its own feed harness."""
    with _thread_pool() as pool:
        yield {
            item.name: pool.submit(item.function.play, new_feeds())
            for item in _get_tests_using_fixture(request)
        }


def _get_tests_using_fixture(request: pytest.FixtureRequest) -> list[pytest.Item]:
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    return [item for item in module_items if request.fixturename in item.fixturenames]


@contextmanager
def _thread_pool() -> Iterator[ThreadPoolExecutor]:
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield pool
    finally:
        pool.shutdown(cancel_futures=True)
