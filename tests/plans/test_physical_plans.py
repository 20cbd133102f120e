"""Tests for physical plan properties that affect scalability but are not visible in job results."""

import pytest

from millrace.plans.catalog import discover_jobs
from tests.support.events import get_physical_plan


@pytest.fixture(scope="module")
def plan(spark, sample_data):
    """Return a function that gets a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    no_broadcast_session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_physical_plan(
        discover_jobs()[name](no_broadcast_session, str(sample_data))
    )


@pytest.mark.parametrize(
    "name",
    [
        "apply_rules",
        "district_flows",
        "evict_after",
        "fire_on_watermark",
        "join_interval",
        "join_latest_profile",
        "join_sliding",
        "route_cell_traffic",
        "window_outliers",
        "window_reduce",
        "window_session_dynamic",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(plan, name):
    plan_text = plan(name)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoop", "EvalPython", "MapIn")
        if node in plan_text
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("fares_time_bounded", "LessThan(start_time,"),
        ("cell_heatmap", "EqualTo(is_start,true)"),
        ("cell_heatmap", "GreaterThanOrEqual(start_lat,40.5)"),
        ("window_min_max", "EqualTo(kind,temperature)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("watermark_monotonic", "tip:float"),
        ("cogroup_rides_fares", "end_lon:float"),
        ("fire_on_count", "tolls:float"),
    ],
)
def test_unused_columns_are_pruned(plan, name, unused):
    assert unused not in plan(name)


@pytest.mark.parametrize(
    "name", ["window_sum", "window_min_max_by", "window_all", "window_calendar_month"]
)
def test_window_aggregate_uses_partial_aggregation_and_single_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange") == 1 and plan_text.index(
        "Exchange"
    ) < plan_text.index("partial_")
