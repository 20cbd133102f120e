from pyspark.sql.functions import lit

from millrace.operators.rules import join_active_rules, build_validity_periods
from tests.support.awkward_tables import SECOND
from tests.support.events import events, select_in_seconds, table
from tests.support.results import assert_rows


def _join_active_revisions(spark, event_times, revisions):
    rows = [
        (revision_no, rule, valid_from * SECOND)
        for revision_no, (rule, valid_from) in enumerate(revisions)
    ]
    history_df = table(spark, "revision INT, rule STRING, valid_from TIMESTAMP", rows)
    periods_df = build_validity_periods(history_df, "rule", "revision")
    return select_in_seconds(
        join_active_rules(events(spark, event_times), periods_df, "time", lit(True)),
        "time",
        "revision",
    )


def test_revision_is_valid_until_superseded_and_latest_revision_wins_ties(spark):
    revisions = [("a", 20), ("a", 20), ("a", 10), ("b", 15)]
    expected = [(10, 2), (19, 2), (19, 3), (20, 1), (20, 3), (10**9, 1), (10**9, 3)]
    assert_rows(
        _join_active_revisions(spark, [None, 9, 10, 19, 20, 10**9], revisions), expected
    )


def test_joins_both_static_and_frequently_updated_rules(spark):
    revisions = [("restless", second) for second in range(500)] + [("steady", -1000)]
    assert_rows(
        _join_active_revisions(spark, [-5, 250.5], revisions),
        [(-5, 500), (250.5, 250), (250.5, 500)],
    )
