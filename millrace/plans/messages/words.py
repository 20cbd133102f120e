"""Word count and filtering jobs for the message stream. Words are matched exactly, without normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, when

from millrace.functions.text import words
from millrace.operators.joins import drop_blocked
from millrace.operators.measures import (
    aggregate,
    min_measure,
    merge_partials,
    row_count,
)
from millrace.operators.unions import union_all
from millrace.operators.windows import START, aggregate_windows, tumbling
from millrace.streaming.arrival import (
    update_running_max,
    validate_arrival_order,
    latest_time,
    repartition_for_reuse,
)
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch
from millrace.streaming.rolling import update_running_totals
from millrace.streaming.tables import IS_DELETED
from millrace.streaming.windows import close_windows


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per word, with a zero-based ``word_pos`` and the other input columns."""
    return lines.select("*", posexplode(words("line")).alias("word_pos", "word")).drop(
        "line"
    )


def running_word_count(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Write each word occurrence in the stream with that word's running count."""
    job = StreamJob(spark, "running_word_count", run)
    counts_table = job.append_table("counts")
    measures = {"running_count": row_count()}

    def process_batch(batch: MicroBatch) -> None:
        counts_table.write(
            update_running_totals(
                batch,
                validate_arrival_order(batch),
                ["word"],
                ["seq", "word_pos"],
                measures,
            ),
            batch.id,
        )

    word_rows = explode_words(
        repartition_for_reuse(job.read(data_dir, "text_lines").select("seq", "line"))
    )
    job.each_batch(
        word_rows, process_batch, state=aggregate(word_rows, ["word"], measures)
    )
    return counts_table.read()


def window_word_count(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, size: str = "5 seconds"
) -> DataFrame:
    """Count words per arrival-time window and write each window's counts when it closes.

    If the log's arrival time moves backwards into a closed window, the late lines update the stored counts.
    """
    job = StreamJob(spark, "window_word_count", run)
    keys = [START, "word"]
    measures = {"word_cnt": row_count()}

    def emit_closed_windows(batch: MicroBatch) -> DataFrame:
        max_arrival_time = latest_time(batch, "arrived_at")
        partials = aggregate_windows(
            explode_words(batch.rows), ["word"], tumbling("arrived_at", size), measures
        )
        return close_windows(batch, partials, ["word"], measures, max_arrival_time)

    closed_windows = job.relay(
        job.read(data_dir, "text_lines").drop("seq"), emit_closed_windows, closes=True
    )
    return job.upsert(merge_partials(closed_windows, keys, measures), "counts", keys)


def control_word_filter(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE
) -> DataFrame:
    """Write the stream's words, excluding those the control stream had blocked by the time their line arrived.

    The control stream is often idle, so words are not buffered to wait for it. If a control file is ingested after
    lines that it should have blocked, the affected words are retroactively deleted from the table.
    """
    job = StreamJob(spark, "control_word_filter", run)
    words_table = job.upsert_table("words", ["seq", "word_pos"])
    is_control = col("word_pos").isNull()

    def process_batch(batch: MicroBatch) -> None:
        max_written_seq = batch.marks.get("written_through")
        update_running_max(batch, "written_through", when(~is_control, col("seq")))
        batch_controls = batch.rows.filter(is_control)
        changes = drop_blocked(
            batch.rows.filter(~is_control), batch.state, ["word"], "seq"
        )
        min_control_seq = batch_controls.agg(F.min("seq")).first()[0]
        if (
            None not in (min_control_seq, max_written_seq)
            and min_control_seq < max_written_seq
        ):
            rows_to_recheck = words_table.read(before=batch.id).filter(
                col("seq") > min_control_seq
            )
            rows_to_delete = rows_to_recheck.exceptAll(
                drop_blocked(rows_to_recheck, batch_controls, ["word"], "seq")
            )
            changes = union_all(
                changes, rows_to_delete.withColumn(IS_DELETED, lit(True))
            ).fillna({IS_DELETED: False})
        words_table.write(changes, batch.id)

    lines = job.read(data_dir, "text_lines")
    controls = job.read(data_dir, "control_words")
    combined_stream = union_all(explode_words(lines), controls).drop("arrived_at")
    blocklist = aggregate(
        combined_stream, ["word"], {"seq": min_measure(when(is_control, col("seq")))}
    )
    job.each_batch(
        combined_stream, process_batch, state=blocklist.filter(col("seq").isNotNull())
    )
    return words_table.read()
