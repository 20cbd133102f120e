import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from millrace.operators import layout
from millrace.sources.parquet_folders import write_partitions, write_sorted
from millrace.sources.sliced import READER_NO, read_sliced
from millrace.sources.tables import number_range
from tests.support.results import assert_rows


def test_number_range_is_inclusive(spark):
    assert_rows(number_range(spark, -1, 1, "n"), [(-1,), (0,), (1,)])


def test_slices_cover_uneven_files_and_row_groups_exactly_once(spark, tmp_path):
    for name, ids in {
        "a": range(1),
        "b": range(1, 1),
        "c": range(1, 900),
        "_hidden": range(5),
    }.items():
        rows = pa.table(
            {"other": pa.nulls(len(ids), pa.string()), "id": pa.array(ids, pa.int64())}
        )
        pq.write_table(rows, tmp_path / f"{name}.parquet", row_group_size=250)
    rows = read_sliced(
        spark, str(tmp_path), "id BIGINT", min_readers=2, max_slice_bytes=1500
    ).collect()
    assert sorted(row.id for row in rows) == list(range(900))
    assert len({row[READER_NO] for row in rows}) > 2


def test_sliced_source_is_reusable_across_spark_sessions(spark, tmp_path):
    pq.write_table(pa.table({"id": [1, 2]}), tmp_path / "a.parquet")
    for session in (spark, spark.newSession(), spark):
        assert (
            read_sliced(session, str(tmp_path), "id BIGINT", min_readers=1).count() == 2
        )


def test_write_sorted_preserves_global_order_across_files(spark, tmp_path):
    small_files_session = spark.newSession()
    small_files_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    small_files_session.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    written_df = write_sorted(
        small_files_session.range(100), [desc("id")], str(tmp_path), "position"
    )
    assert_rows(written_df, [(100 - position, position) for position in range(1, 101)])
    files = sorted(tmp_path.glob("part-*"))
    assert len(files) > 10
    assert [
        value for file in files for value in pq.read_table(file)["id"].to_pylist()
    ] == list(range(99, -1, -1))


@pytest.mark.parametrize("partitions", [3, 20])
def test_writes_one_directory_per_partition_and_overwrites_previous_output(
    spark, tmp_path, partitions
):
    for num_partitions in (partitions + 1, partitions):
        partitioned_df = layout.partition_custom(
            spark.range(60, numPartitions=2),
            "id",
            lambda key, n: key % n,
            num_partitions,
        )
        write_partitions(partitioned_df, str(tmp_path), num_partitions)
    partition_dirs = tmp_path.glob("partition_no=*")
    ids_by_partition = {
        path.name: sorted(pq.read_table(path)["id"].to_pylist())
        for path in partition_dirs
    }
    assert ids_by_partition == {
        f"partition_no={index}": list(range(index, 60, partitions))
        for index in range(partitions)
    }
