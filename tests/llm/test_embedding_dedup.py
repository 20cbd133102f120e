from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.embedding_dedup import (
    VoronoiCells,
    find_similar_vectors,
    quantize_unit_vectors,
)
from tests.llm.corpus import smallest_reachable, with_conflicting_columns
from tests.support.awkward_tables import INF, NAN
from tests.support.events import table
from tests.support.results import assert_rows


def _make_vectors_df(spark, rows):
    return table(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)


def _normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _assert_matches_brute_force(spark, vectors, block_vectors):
    adjacency = (
        _normalize_vectors(vectors) @ _normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    groups = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    result_df = find_similar_vectors(
        _make_vectors_df(spark, enumerate(vectors.tolist())),
        block_vectors=block_vectors,
    )
    assert_rows(
        result_df,
        [
            (vec_id, adjacency[vec_id].sum(), group, vec_id == group)
            for vec_id, group in groups.items()
        ],
    )


@pytest.mark.parametrize("block_vectors", [4096, 24])
def test_neighbor_counts_and_groups_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(400, 5))
    dense_cluster = scattered[0] + 0.2 * rng.normal(size=(150, 5))
    vectors = rng.permutation(
        np.vstack([scattered, dense_cluster, scattered[[1] * 40], 3 * scattered[:9]])
    )
    _assert_matches_brute_force(spark, vectors, block_vectors)


def test_symmetric_pairs_across_cell_boundary_are_counted_once(spark):
    lattice = np.array(
        [point for point in product(range(-3, 4), repeat=3) if any(point)], float
    )
    _assert_matches_brute_force(spark, lattice, block_vectors=16)


def test_invalid_vectors_are_unmatched_and_extreme_values_match_normally(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 0.0]] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (22, [1e-320, -0.0]),
        (22, [1e-320, -0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (30, [1.0, 0.0, 0.0]),
        (31, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = find_similar_vectors(
        with_conflicting_columns(
            _make_vectors_df(spark, rows), "vector", "content", "kept"
        ),
        block_vectors=2,
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 30, 31, None)
    ]
    assert_rows(
        result_df,
        [*singletons, *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in valid_rows)],
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    vectors_df = _make_vectors_df(
        spark, enumerate([[1.0, 0.0], [4.0, 3.0], [4.0, -3.0000001]])
    )
    assert_rows(
        find_similar_vectors(vectors_df, 0.8),
        [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)],
    )


def test_handles_empty_input(spark):
    assert_rows(find_similar_vectors(_make_vectors_df(spark, [])), [])


def test_replicates_only_vectors_within_half_radius_of_cell_boundary():
    # The cell boundary is the diagonal. The vectors' distances to it are 0.17, 0.17, 0.05 and 0.05.
    unit_vectors = quantize_unit_vectors(
        pa.array([[1, 0.7], [0.7, 1], [1, 0.9], [0.9, 1]]), 2
    )
    assignments = VoronoiCells(np.eye(2), radius=0.2).place(unit_vectors)
    assert assignments.field("home").to_pylist() == [0, 1, 0, 1]
    assert assignments.field("cells").to_pylist() == [[0], [1], [0, 1], [0, 1]]
