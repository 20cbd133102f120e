from millrace.operators.ranking import RANK, exact_median, descending_order, top_k
from tests.support.events import events, get_physical_plan
from tests.support.results import assert_rows


def test_top_k_breaks_ties_by_ascending_key_with_nulls_last(spark):
    df = events(spark, [0, 0, 0, 0], values=[5, 5, 5, 1], keys=[None, "b", "a", "c"])
    ranked_df = top_k(df, ["time"], descending_order("value", "key"), 3)
    assert_rows(ranked_df.select(RANK, "key"), [(1, "a"), (2, "b"), (3, None)])


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k(events(spark, range(9)), ["key"], descending_order("value", "seq"), 3)
    )
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_exact_median_of_odd_even_and_tied_groups(spark):
    groups = {"odd": [9, 1, 4], "even": [7, None, 1, 2, 100], None: [3] * 40 + [50]}
    keys, values = zip(
        *(
            (key, value)
            for key, group_values in groups.items()
            for value in group_values
        ),
        strict=True
    )
    medians_df = exact_median(
        events(spark, [0] * len(keys), values, keys), ["key"], "value", "seq"
    )
    assert_rows(medians_df, [("odd", 3, 4.0), ("even", 4, 4.5), (None, 41, 3.0)])
