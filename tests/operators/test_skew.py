from millrace.operators.eviction import flag_within_delta
from tests.support.events import get_physical_plan


def test_group_summary_join_uses_skew_join_for_hot_key(spark):
    low_threshold_session = spark.newSession()
    for config_key, value in {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }.items():
        low_threshold_session.conf.set(config_key, value)
    skewed_df = low_threshold_session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id DIV 9) AS key"
    )
    flagged_df = flag_within_delta(skewed_df, ["key"], "id", "id", 5)
    assert len(flagged_df.collect()) == 60_000 and "skew=true" in get_physical_plan(
        flagged_df
    )
