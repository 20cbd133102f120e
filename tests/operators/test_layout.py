import pytest
from pyspark.errors import SparkRuntimeException

from millrace.operators import layout
from millrace.operators.layout import PARTITION_NO, SLICE_NO
from tests.support.events import get_physical_plan
from tests.support.results import assert_rows, to_sorted_tuples


def test_partition_assignment_is_independent_of_input_partitioning(spark):
    for partition_fn in (
        lambda df: layout.partition_by_key(df, ["id"], 5),
        lambda df: layout.partition_randomly(df, "id", 5),
    ):
        assert_rows(
            partition_fn(spark.range(200, numPartitions=1)),
            to_sorted_tuples(partition_fn(spark.range(200, numPartitions=7))),
        )


def test_random_partitioning_depends_on_seed(spark):
    first_df, second_df = (
        layout.partition_randomly(spark.range(50), "id", 5, seed) for seed in (0, 1)
    )
    assert to_sorted_tuples(first_df) != to_sorted_tuples(second_df)


def test_rescale_maps_slices_to_local_partitions_without_shuffle(spark):
    partitioned_df = layout.rescale_partitions(
        spark.range(24, numPartitions=4), fan_out=3, fan_in=2
    )
    expected = [
        (slice_no, slice_no // 2 * 3 + offset, 2)
        for slice_no in range(4)
        for offset in range(3)
    ]
    assert_rows(partitioned_df.groupBy(SLICE_NO, PARTITION_NO).count(), expected)
    assert "Exchange" not in get_physical_plan(partitioned_df)


@pytest.mark.parametrize("splits", [1, 3])
def test_slicing_is_consistent_across_input_sizes(spark, splits):
    partitioned_df = layout.rescale_partitions(
        spark.range(12 * splits, numPartitions=splits), fan_out=2, slices_per_split=2
    )
    expected = [
        (partition_no // 2, partition_no, 3) for partition_no in range(4 * splits)
    ]
    assert_rows(partitioned_df.groupBy(SLICE_NO, PARTITION_NO).count(), expected)
    assert "Exchange" not in get_physical_plan(partitioned_df)


def test_round_robin_starts_each_slice_at_different_partition(spark):
    partitioned_df = layout.partition_round_robin(spark.range(4, numPartitions=4), 4)
    assert_rows(partitioned_df.select(PARTITION_NO), [(0,), (1,), (2,), (3,)])


def test_custom_partitioner_fails_on_out_of_range_partition(spark):
    with pytest.raises(SparkRuntimeException, match="chose partition 3"):
        layout.partition_custom(
            spark.range(4), "id", lambda key, partitions: key, 3
        ).collect()
