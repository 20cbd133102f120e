"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from concurrent.futures import Future
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.operators.blocks import MIN_BLOCK_ROWS_CONF
from millrace.session import build_session
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.feeds import FeedHarness
from tests.support.side_by_side import started_scenarios


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Local session that splits even tiny inputs into blocks, with an unusual time zone to expose dependence on it."""
    spark_conf = {
        MIN_BLOCK_ROWS_CONF: "1",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT, but do benefit from sharing generated code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Path to the smallest sample dataset."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Small edge-case tables with many ties, boundary values and invalid records."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def jumbled_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Edge-case tables in which the log timestamps are also frequently out of order."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("jumbled"), seed=2, steady_log_clock=False
    )


@pytest.fixture
def feeds(spark: SparkSession, tmp_path: Path) -> FeedHarness:
    """Harness with empty input feeds and a working directory for a job that is resumed on them."""
    return FeedHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def scenarios(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[str, Future]]:
    """Futures for the results of the module's tests that are marked ``scenario``."""
    with started_scenarios(
        request, lambda: FeedHarness(spark, tmp_path_factory.mktemp("feeds"))
    ) as futures:
        yield futures
