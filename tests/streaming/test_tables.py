import random

from pyspark.sql.functions import col

from millrace.streaming.tables import IS_DELETED, AppendTable, UpsertTable
from tests.support.events import table
from tests.support.results import assert_rows


def _rows(spark, *rows):
    return table(spark, "key BIGINT, value BIGINT", rows)


def _list_batch_ids(directory):
    return sorted(int(path.name.removeprefix("batch=")) for path in directory.iterdir())


def test_append_overwrites_retried_batch_and_ignores_uncommitted_batch(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path))
    assert append_table.read() is None
    for batch_id in (0, 1, 1, 2):
        append_table.write(_rows(spark, (batch_id, 0)), batch_id)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert_rows(AppendTable(spark, str(tmp_path)).read(), [(0, 0), (1, 0)])


def test_apply_keeps_latest_change_per_key_and_is_idempotent(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"])
    upsert_table.write(_rows(spark, (None, 5), (1, 1)), 0)
    changes = _rows(spark, (None, 6), (None, 7), (1, 3), (1, 4)).withColumn(
        IS_DELETED, col("value") % 2 == 0
    )
    for _ in range(2):
        upsert_table.apply(changes, 1, col("value"))
    assert_rows(upsert_table.read(), [(None, 7)])
    assert_rows(
        upsert_table.read(
            before=1, matching=_rows(spark, (None, 0), (2, 0)).select("key")
        ),
        [(None, 5)],
    )


def test_replacing_deletes_missing_keys_and_writes_only_changed_rows(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"])
    upsert_table.write(_rows(spark, (1, None), (2, 20), (None, 30)), 0)
    upsert_table.write(
        _rows(spark, (1, None), (2, 21), (4, 40)),
        1,
        replacing=upsert_table.read(before=1),
    )
    assert_rows(
        UpsertTable.open(spark, str(tmp_path)).read(), [(1, None), (2, 21), (4, 40)]
    )
    assert_rows(upsert_table.written_by(1), [(2, 21), (4, 40)])


def test_snapshots_preserve_contents_and_clean_up_only_current_run_files(
    spark, tmp_path
):
    rng, expected = random.Random(0), {}
    for batch_ids in (range(2), range(2, 11)):
        upsert_table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=3)
        for batch_id in batch_ids:
            old_rows = dict(rng.sample(sorted(expected.items()), len(expected) // 3))
            new_rows = dict.fromkeys(rng.sample(range(12), 4), batch_id)
            upsert_table.write(
                _rows(spark, *new_rows.items()),
                batch_id,
                replacing=_rows(spark, *old_rows.items()),
            )
            expected = {
                key: value for key, value in expected.items() if key not in old_rows
            } | new_rows
        assert_rows(upsert_table.read(), expected.items())
    assert _list_batch_ids(tmp_path / "snapshots") == [5, 8]
    assert _list_batch_ids(tmp_path / "changes") == [0, 1, 5, 6, 7, 8, 9, 10]


def test_large_table_is_not_rewritten_for_few_changes(spark, tmp_path):
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=1)
    upsert_table.write(spark.range(25).selectExpr("id AS key", "id AS value"), 0)
    for batch_id in range(1, 5):
        previous_df = upsert_table.read(before=batch_id)
        upsert_table.write(_rows(spark, (0, batch_id)), batch_id)
        assert previous_df.count() == 25
    assert _list_batch_ids(tmp_path / "snapshots") == [0, 3]
