"""A tip regression model trained incrementally on the fare stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from millrace.functions.numbers import is_finite
from millrace.functions.times import instant
from millrace.operators.regression import (
    compute_cumulative_fits,
    compute_period_moments,
    compute_prior_errors,
)
from millrace.operators.windows import START, assign_windows, tumbling
from millrace.streaming.job import RUN_ONCE, Run, StreamJob
from millrace.streaming.micro_batch import MicroBatch


def tip_model_updates(
    spark: SparkSession, data_dir: str, run: Run = RUN_ONCE, *, period: str = "1 hour"
) -> DataFrame:
    """Fit a linear regression of card tips on the pre-tip fare, and store one model version per arrival-time period.

    Each version is trained on all fares up to the end of its period. Its ``prior_error`` is the previous version's
    out-of-sample mean absolute error on this period's fares. A micro-batch refits only from the earliest period it
    contains; older periods contribute through their stored moments.
    """
    job = StreamJob(spark, "tip_model_updates", run)
    samples = job.append_table("samples")
    moments = job.upsert_table("moments", [START])
    versions = job.upsert_table("versions", [START])

    def process_batch(batch: MicroBatch) -> None:
        samples.write(batch.rows, batch.id)
        min_start_micros = batch.rows.agg(F.min(unix_micros(START))).first()[0]
        recent_samples = samples.read(before=batch.id + 1).filter(
            col(START) >= instant(min_start_micros)
        )
        moments.write(compute_period_moments(recent_samples, START), batch.id)
        fits = batch.cache(
            compute_cumulative_fits(moments.read(before=batch.id + 1), START)
        )
        versions.write(
            fits.drop("prior").join(
                compute_prior_errors(recent_samples, fits, START), START
            ),
            batch.id,
        )

    is_valid_sample = (
        (col("payment_type") == "CARD") & is_finite("tip") & is_finite("total_fare")
    )
    fares = assign_windows(
        job.read(data_dir, "taxi_fares").filter(is_valid_sample),
        tumbling("arrived_at", period),
    )
    tip = col("tip").cast("double")
    total_fare = col("total_fare").cast("double")
    job.each_batch(
        fares.select(START, (total_fare - tip).alias("x"), tip.alias("y")),
        process_batch,
    )
    return versions.read()
