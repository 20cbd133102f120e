import numpy as np
import pytest

from millrace.functions.geo import CITY_GRID, point_from_columns
from millrace.operators.clustering import find_clusters
from millrace.operators.regression import (
    compute_cumulative_fits,
    compute_period_moments,
    compute_prior_errors,
)
from tests.support.awkward_tables import NAN
from tests.support.events import table
from tests.support.results import assert_rows, to_sorted_tuples


def _cluster_points(spark, points, n_clusters):
    return find_clusters(
        table(spark, "p_lon DOUBLE, p_lat DOUBLE", points),
        point_from_columns("p"),
        CITY_GRID,
        n_clusters,
        tolerance=1e-7,
    )


def test_clustering_recovers_true_centroids(spark):
    centroids = np.array([(-74.0, 40.6), (-73.9, 40.9), (-73.75, 40.7)])
    points = np.repeat(centroids, [300, 100, 50], axis=0) + np.random.default_rng(
        0
    ).normal(0, 0.005, (450, 2))
    clusters = to_sorted_tuples(
        _cluster_points(
            spark, [*points.tolist(), (NAN, 40.7), (None, None), (0.0, 0.0)], 3
        )
    )
    assert [cluster[3] for cluster in clusters] == [300, 100, 50]
    assert np.array(clusters)[:, 1:3] == pytest.approx(centroids, abs=0.002)


def test_few_nearby_distinct_points_each_get_a_centroid(spark):
    points = (
        [(-73.90001, 40.701)] * 50 + [(-73.90002, 40.701)] * 3 + [(-73.90002, 40.70101)]
    )
    expected = [
        (0, -73.90002, 40.701, 3),
        (1, -73.90002, 40.70101, 1),
        (2, -73.90001, 40.701, 50),
    ]
    assert_rows(_cluster_points(spark, points, 8), expected)


def test_regression_fits_are_cumulative_and_evaluated_on_next_period(spark):
    samples_df = table(
        spark,
        "period INT, x DOUBLE, y DOUBLE",
        [(1, 2, 4), (1, 2, 6), (2, 4, 9), (7, 0, 2), (7, 6, 10)],
    )
    fits_df = compute_cumulative_fits(
        compute_period_moments(samples_df, "period"), "period"
    )
    slope, intercept = np.polyfit([2, 2, 4, 0, 6], [4, 6, 9, 2, 10], 1)
    assert_rows(
        fits_df.drop("prior"),
        [(1, 2, None, None), (2, 3, 1.0, 2.0), (7, 5, intercept, slope)],
    )
    assert_rows(
        compute_prior_errors(samples_df, fits_df, "period"),
        [(1, None), (2, None), (7, 2.0)],
    )


def test_regression_is_numerically_stable_with_large_offset(spark):
    samples_df = table(
        spark,
        "period INT, x DOUBLE, y DOUBLE",
        [(n // 2, 1e9 + n, 3.0 * n) for n in range(8)],
    )
    assert_rows(
        compute_cumulative_fits(
            compute_period_moments(samples_df, "period"), "period"
        ).select("slope"),
        [(3.0,)] * 4,
    )
