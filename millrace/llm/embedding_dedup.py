"""Embedding deduplication using an exact range join on the unit sphere (Wang, Metwally and Parthasarathy, 2013).

Pivots partition the vectors into Voronoi cells; a vector's home cell is that of its nearest pivot. By the triangle
inequality, the distances from two matching vectors to the boundary between their home cells sum to at most the search
radius. The vector closer to the boundary is therefore within half that radius of it, and only such vectors are
replicated to the other cell ("guests", as opposed to that cell's own "hosts"). A pair is counted in the cell where
the closer vector is the replica, so each match is found in exactly one cell and cells can be joined independently.
Oversized cells are split into tiles, which return match counts and a spanning forest rather than the pairs.

Pruning efficiency depends on the data: clustered vectors are rarely replicated, while vectors spread uniformly over
many dimensions are replicated to a fraction of the cells that shrinks only slowly as pivots are added.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    lit,
    size,
    when,
    xxhash64,
)

from millrace.llm.columns import with_struct_fields
from millrace.llm.components import connected_components, merge_labels
from millrace.llm.tiles import compare_in_tiles
from millrace.llm.words import lengths_to_offsets
from millrace.operators.skew import broadcast_if_small
from millrace.session import materialize

DEFAULT_COSINE_THRESHOLD = 0.95
VECTORS_PER_BLOCK = 4096
MAX_PIVOTS = 4096

# At this step, unit-vector dot products are exact in doubles, so all tasks agree on which is closer to a boundary.
_QUANTIZATION_STEP = 2.0**-24
_MATMUL_BATCH_ROWS = 512


@dataclass(frozen=True)
class VoronoiCells:
    """A Voronoi partition of the unit sphere by pivot. All vectors must come from :func:`quantize_unit_vectors`."""

    pivots: np.ndarray
    radius: float

    @property
    def width(self) -> int:
        return self.pivots.shape[1]

    def place(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return each vector's ``home`` cell and all the ``cells`` it is assigned to."""
        similarities = unit_vectors @ self.pivots.T
        home_cells = similarities.argmax(axis=1)
        squared_norms = np.square(self.pivots).sum(axis=1)
        pivot_distances = np.sqrt(
            squared_norms[home_cells, None]
            + squared_norms
            - 2 * self.pivots[home_cells] @ self.pivots.T
        )
        max_distance = self.radius / 2 + _QUANTIZATION_STEP * math.sqrt(self.width)
        # The distance to the boundary between two cells is the similarity difference divided by the pivot distance.
        rows, cell_ids = np.nonzero(
            similarities.max(axis=1)[:, None] - similarities
            <= max_distance * pivot_distances
        )
        cells = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(home_cells))),
            cell_ids.astype(np.int32),
        )
        return pa.record_batch(
            {"home": home_cells.astype(np.int32), "cells": cells}
        ).to_struct_array()

    def margins(
        self, unit_vectors: np.ndarray, home_cells: np.ndarray, other_cells: np.ndarray
    ) -> np.ndarray:
        """Return each vector's similarity to its home pivot minus its similarity to each pivot in ``other_cells``."""
        unique_cells, inverse = np.unique(other_cells, return_inverse=True)
        home_similarities = (unit_vectors * self.pivots[home_cells]).sum(axis=1)
        return (
            home_similarities[:, None] - unit_vectors @ self.pivots[unique_cells].T
        )[:, inverse]

    def claims(
        self,
        cell: int,
        unit_vectors: np.ndarray,
        home_cells: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the pairs of ``rows`` and ``columns`` that are counted in ``cell``.

        A pair is counted in the home cell of the vector farther from their boundary. Ties go to the lower cell id.
        """
        row_margins = self.margins(
            unit_vectors[rows], home_cells[rows], home_cells[columns]
        )
        column_margins = self.margins(
            unit_vectors[columns], home_cells[columns], home_cells[rows]
        ).T
        use_row_cell = (row_margins > column_margins) | (
            row_margins == column_margins
        ) & (home_cells[rows, None] < home_cells[columns])
        return np.where(
            use_row_cell, home_cells[rows, None] == cell, home_cells[columns] == cell
        )


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = DEFAULT_COSINE_THRESHOLD,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_vectors: int = VECTORS_PER_BLOCK,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` per input row.

    Two rows match if their cosine similarity, in double precision, is at least ``threshold``. ``n_links`` counts a
    row's direct matches, ``component_id`` is the smallest id in its connected component, and ``kept`` flags the row
    with that id. ``block_vectors`` and ``max_pivots`` only affect performance, never the result.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. A row with a null id
    also matches nothing, has no component and is kept. Vectors of different dimensions never match. Duplicate rows
    count as matches of each other. Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    df = vectors.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    df = df.withColumn("content", _content_hash())
    grouped = df.filter("content IS NOT NULL").groupBy("content", "vector")
    distinct_df = materialize(
        grouped.agg(F.min("id").alias("id"), count("*").alias("n_rows"))
    )

    matches_df = materialize(
        _range_join(distinct_df, threshold, block_vectors, max_pivots)
    )
    counts_df = matches_df.groupBy("content").agg(F.sum("n_links").alias("n_near"))
    n_links = (col("n_rows") - 1 + coalesce("n_near", lit(0))).alias("n_links")
    canonical_df = distinct_df.join(counts_df, "content", "left").select(
        "content", col("id").alias("original"), n_links
    )
    df = materialize(
        df.join(canonical_df, "content", "left").select("id", "original", "n_links")
    )
    components_df = connected_components(
        df.select("id", "original").union(matches_df.select("id", "linked_id"))
    )
    return df.join(components_df, "id", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the vector, or null if the row is not eligible for matching."""
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return when(
        is_valid,
        concat_ws(":", *(F.hex(xxhash64(lit(seed), "vector")) for seed in range(2))),
    )


def _range_join(
    distinct_df: DataFrame, threshold: float, block_vectors: int, max_pivots: int
) -> DataFrame:
    """Return one row per tile and matched vector, with its count of matching rows and an id in the same component."""
    n_pivots = min(math.ceil(2 * distinct_df.count() / block_vectors), max_pivots)
    pivots = (
        distinct_df.orderBy("content")
        .limit(n_pivots)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    width = max(pivots.value_lengths().to_pylist(), default=1)
    cells = VoronoiCells(
        quantize_unit_vectors(pivots, width), radius=math.sqrt(2 - 2 * threshold)
    )

    @arrow_udf("home int, cells array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + _MATMUL_BATCH_ROWS]
            for start in range(0, len(vectors), _MATMUL_BATCH_ROWS)
        )
        return pa.concat_arrays(
            [cells.place(quantize_unit_vectors(batch, width)) for batch in batches]
        )

    cell_key = ["length", "cell"]
    assigned_df = materialize(
        with_struct_fields(
            distinct_df.withColumn("length", size("vector")), assign_cells("vector")
        )
    )
    members_df = (
        assigned_df.withColumn("cell", explode("cells"))
        .withColumn("is_host", expr("cell = home"))
        .drop("cells")
    )
    block_counts_df = members_df.groupBy(cell_key).agg(
        ceil(count_if("is_host") / block_vectors).alias("host_blocks"),
        ceil(count_if(~col("is_host")) / block_vectors).alias("guest_blocks"),
    )
    output_schema = "content string, id long, n_links long, linked_id long"
    members_df = members_df.join(
        broadcast_if_small(materialize(block_counts_df)), cell_key
    )
    return compare_in_tiles(
        members_df, cell_key, partial(_join_tile, cells, threshold), output_schema
    )


def quantize_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalize vectors, truncate or pad to ``width`` dimensions, and quantize. Truncation only shrinks distances."""
    matrix = _to_padded_matrix(vectors, width)
    # Unlike a plain sum, a cumulative sum rounds identically regardless of how much the batch is padded.
    norms = np.sqrt(np.square(matrix).cumsum(axis=1)[:, -1:])
    return np.round(matrix[:, :width] / norms / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def _to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix. Power-of-two row scaling is exact and keeps squares finite."""
    lengths = vectors.value_lengths().to_numpy()
    has_value = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _join_tile(
    cells: VoronoiCells, threshold: float, tile: pa.Table, is_alone: bool
) -> pa.Table:
    """Count matches and label components in a tile. Pairs are prefiltered in float32 and verified in float64."""
    vectors = tile["vector"].chunk(0)
    cell = tile["cell"][0].as_py()
    ids, n_rows, home_cells, is_left = (
        tile[name].to_numpy() for name in ("id", "n_rows", "home", "is_left")
    )
    matrix = _to_padded_matrix(vectors)
    unit_vectors = quantize_unit_vectors(vectors, cells.width)
    norms = np.linalg.norm(matrix, axis=1)
    normalized_f32 = (matrix / norms[:, None]).astype(np.float32)
    prefilter_threshold = threshold - (matrix.shape[1] + 2) * np.finfo(np.float32).eps
    left_indices = np.flatnonzero(is_left)
    right_indices = np.flatnonzero(is_left == is_alone)
    right_f32 = normalized_f32[right_indices].T
    n_links = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for start in range(0, len(left_indices), _MATMUL_BATCH_ROWS):
        rows = left_indices[start : start + _MATMUL_BATCH_ROWS]
        is_candidate = normalized_f32[rows] @ right_f32 >= prefilter_threshold
        if is_alone:
            is_candidate &= rows[:, None] < right_indices
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = right_indices[column_mask]
        is_match = is_candidate[row_mask][:, column_mask]
        is_match &= (
            matrix[rows] @ matrix[columns].T / (norms[rows, None] * norms[columns])
            >= threshold
        )
        is_match &= cells.claims(cell, unit_vectors, home_cells, rows, columns)
        for i in np.flatnonzero(is_match.any(axis=1)):
            row, neighbours = rows[i], columns[is_match[i]]
            n_links[row] += n_rows[neighbours].sum()
            n_links[neighbours] += n_rows[row]
            merge_labels(labels, np.append(neighbours, row))
    result = pa.table(
        {
            "content": tile["content"],
            "id": ids,
            "n_links": n_links,
            "linked_id": ids[labels],
        }
    )
    return result.filter(n_links > 0)
