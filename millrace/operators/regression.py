"""Expanding-window least-squares regression, refitted after every period on all samples so far.

Samples have the columns ``x`` and ``y``. They are aggregated to one row of moments per period, and every fit is
computed from those rows alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, min_by, regr_sxx, regr_sxy, try_divide, when

from millrace.operators.blocks import BlockPartitioner
from millrace.operators.measures import max_measure, last_row, min_measure, total
from millrace.operators.skew import broadcast_if_small


def compute_period_moments(samples: DataFrame, period: str) -> DataFrame:
    """Compute the count, means, centred sums of products and range of ``x`` for each period."""
    return samples.groupBy(period).agg(
        F.count("*").alias("sample_cnt"),
        avg("x").alias("mean_x"),
        avg("y").alias("mean_y"),
        regr_sxx("y", "x").alias("sxx"),
        regr_sxy("y", "x").alias("sxy"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
    )


def compute_cumulative_fits(moments: DataFrame, period: str) -> DataFrame:
    """Return each period's cumulative ``train_cnt``, ``intercept`` and ``slope``, with the previous fit in ``prior``.

    The coefficients are null while all ``x`` are equal. Sums are centred on the first period's means to avoid losing
    precision when the samples share a large offset.
    """
    origin = moments.agg(min_by("mean_x", period), min_by("mean_y", period)).first()
    origin_x, origin_y = (mean or 0.0 for mean in origin)
    sample_count = col("sample_cnt")
    dx = col("mean_x") - origin_x
    dy = col("mean_y") - origin_y
    cumulative_measures = {
        "train_cnt": total(sample_count),
        "sum_x": total(sample_count * dx),
        "sum_y": total(sample_count * dy),
        "sum_xx": total(col("sxx") + sample_count * dx * dx),
        "sum_xy": total(col("sxy") + sample_count * dx * dy),
        "min_x": min_measure("min_x"),
        "max_x": max_measure("max_x"),
    }
    partitioner = BlockPartitioner.sample(moments, [], [period])

    count = col("train_cnt")
    sum_x = col("sum_x")
    sum_y = col("sum_y")
    slope = try_divide(
        col("sum_xy") - sum_x * sum_y / count, col("sum_xx") - sum_x * sum_x / count
    )
    fits = (
        partitioner.running(moments, cumulative_measures)
        .withColumn("slope", when(col("min_x") < col("max_x"), slope))
        .withColumn(
            "intercept",
            origin_y + sum_y / count - col("slope") * (origin_x + sum_x / count),
        )
        .select(period, "train_cnt", "intercept", "slope")
    )
    return partitioner.running(
        fits, {"prior": last_row(period, "intercept", "slope")}, exclusive=True
    )


def compute_prior_errors(samples: DataFrame, fits: DataFrame, period: str) -> DataFrame:
    """Compute each period's ``prior_error``: the mean absolute error of the previous period's fit on its samples."""
    predicted = col("prior.intercept") + col("prior.slope") * col("x")
    with_prior_fit = samples.join(
        broadcast_if_small(fits.select(period, "prior")), period
    )
    return with_prior_fit.groupBy(period).agg(
        avg(F.abs(col("y") - predicted)).alias("prior_error")
    )
