"""Near-duplicate document detection using bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

1. Hash all word shingles with one hash function; a document's sketch is its ``sketch_size`` smallest hashes.
   Documents with identical shingle sets are collapsed to one representative for the remaining steps.
2. Generate candidates from an inverted index of the sketch hashes. Similar documents share many hashes, so each
   document can be omitted from its longest posting lists, which come from boilerplate (prefix filtering).
3. Estimate each pair's similarity from the sketch of its union, and prune pairs far below the threshold.
4. Verify each remaining pair with the Jaccard similarity of the full shingle sets.

Steps 3 and 4 run in tiles of bounded size, which return a spanning forest instead of all pairs. A long posting list
is first linked block by block; then only members outside its largest component are compared with the rest. A cluster
of near duplicates therefore takes linear work regardless of its size, and no posting list is truncated.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.llm.columns import unique_column_name
from millrace.llm.components import connected_components, merge_labels
from millrace.llm.tiles import compare_in_tiles
from millrace.llm.words import Words, lengths_to_offsets, make_text_udf
from millrace.operators.skew import broadcast_if_small, join_on_group
from millrace.session import materialize

_HASH_DTYPE = np.dtype("<i8")
_HASH_SENTINEL = np.iinfo(_HASH_DTYPE).max
_SHINGLES_PER_SLOT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_probability`` bounds the false negative rate of the sketches for a pair exactly at the threshold. A block
    holds about ``block_documents`` documents, or fewer if they are long; this affects performance but not results.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-9
    block_documents: int = 384

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    def fewest_shared(self, sample_size: int) -> int:
        """Return the minimum overlap two similar documents have, with high probability, in a sample of their union."""
        p, tail_probability = self.threshold, 0.0
        for overlap in range(sample_size):
            tail_probability += (
                math.comb(sample_size, overlap)
                * p**overlap
                * (1 - p) ** (sample_size - overlap)
            )
            if tail_probability > self.miss_probability:
                return max(overlap, 1)
        return sample_size


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are compared as sets of word shingles, with A-Z lowercased; a text shorter than a shingle forms a single
    shingle. ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same id are treated as one
    document, with the matches of all its texts. A row with a null id matches nothing, has a null component and is
    kept. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    sketch_udf = make_text_udf(
        partial(_compute_sketches, similarity),
        "n_shingles long, set_hash binary, sketch array<long>",
    )
    sketches = materialize(
        texts.select("id", sketch_udf("text").alias("facts")).select("id", "facts.*")
    )

    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    duplicate_sets = valid_sketches.groupBy("set_hash").agg(
        F.min("id").alias("original"), F.max("id").alias("last")
    )
    duplicate_sets = broadcast_if_small(
        materialize(duplicate_sets.filter("original < last").drop("last"))
    )
    with_representative = valid_sketches.join(duplicate_sets, "set_hash", "left")
    exact_edges = with_representative.filter("id > original").select("id", "original")
    representatives = with_representative.filter("original IS NULL OR id = original")

    near_edges = _link_similar_documents(
        texts, _find_candidate_groups(representatives, similarity), similarity
    )
    components = connected_components(exact_edges.union(near_edges))
    return sketches.join(components, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("component_id", "id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` flags as ``kept``, with all their columns."""
    duplicates = find_near_duplicates(docs, similarity, id_column, text_column).filter(
        "NOT kept"
    )
    join_column = unique_column_name(docs, "dropped")
    duplicates = broadcast_if_small(
        materialize(duplicates.select(col(id_column).alias(join_column)))
    )
    return docs.join(duplicates, col(id_column) == col(join_column), "left_anti")


def _compute_shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, so that the sketch is a prefix of the set."""
    words = Words.of(pc.ascii_lower(texts))
    starts, hashes = words.windows(similarity.shingle_words, keep_short=True)
    shingle_sets = []
    for values in np.split(
        hashes.view(_HASH_DTYPE),
        np.searchsorted(words.rows[starts], np.arange(1, len(texts))),
    ):
        values.sort()
        shingle_sets.append(
            np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        )
    return shingle_sets


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = _compute_shingle_sets(similarity, texts)
    fields = {
        "n_shingles": pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
        "set_hash": pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets], pa.binary()
        ),
        "sketch": pa.array(
            [hashes[: similarity.sketch_size] for hashes in shingle_sets],
            pa.list_(pa.int64()),
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _serialize_shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    return pa.array(
        [hashes.tobytes() for hashes in _compute_shingle_sets(similarity, texts)],
        pa.binary(),
    )


def _find_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows of ``hub``, ``id`` and ``slots`` (block capacity used), such that similar documents share a hub.

    Uses prefix filtering: if two sketches share ``n`` hashes, the rarest of them is not among the ``n - 1`` most
    frequent hashes of either, so those are left out of the inverted index. A posting list's hub is the member with the
    highest total frequency of shared hashes. Lists with the same hub are merged, so near duplicates are not compared
    once per shared hash.
    """
    min_overlap_by_size = lit(
        [similarity.fewest_shared(size) for size in range(similarity.sketch_size + 1)]
    )
    slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT)
    doc_stats = sketches.withColumns(
        {"needed": min_overlap_by_size[F.size("sketch")], "slots": slots}
    )
    sketch_hashes = sketches.select("id", explode("sketch").alias("value"))
    frequencies = (
        sketch_hashes.groupBy("value")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_hashes = join_on_group(
        sketch_hashes, frequencies.hint("shuffle_hash"), ["value"]
    ).groupBy("id")
    shared_hashes = shared_hashes.agg(
        sort_array(collect_set(struct("frequency", "value")))["value"].alias(
            "rarest_first"
        ),
        F.sum("frequency").alias("typicality"),
    ).join(doc_stats.select("id", "needed", "slots"), "id")
    prefix = F.slice(
        "rarest_first", 1, greatest(F.size("rarest_first") - col("needed") + 1, lit(0))
    )
    postings = materialize(
        shared_hashes.select("id", "slots", "typicality", prefix.alias("values"))
    )
    postings = postings.withColumn("value", explode("values"))
    hub_id = max_by("id", struct("typicality", "id"))
    hubs = (
        postings.groupBy("value")
        .agg(hub_id.alias("hub"), count("*").alias("n"))
        .filter("n > 1")
    )
    return materialize(
        join_on_group(postings, hubs, ["value"]).select("hub", "id", "slots").distinct()
    )


def _link_similar_documents(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges that connect all similar members of each candidate group."""

    def count_blocks(slots: Column) -> Column:
        return ceil(slots / similarity.block_documents)

    def find_edges(tiled_members: DataFrame, group_columns: list[str]) -> DataFrame:
        with_shingles = shingle_sets.join(
            broadcast_if_small(materialize(tiled_members)), "id"
        )
        return compare_in_tiles(
            with_shingles, group_columns, link_tile, "id long, linked_id long"
        )

    min_overlap_by_size = np.array(
        [
            similarity.fewest_shared(size)
            for size in range(2 * similarity.sketch_size + 1)
        ]
    )
    link_tile = partial(_link_tile, similarity, min_overlap_by_size)
    candidates = texts.join(broadcast_if_small(members.select("id")), "id", "left_semi")
    shingles_udf = make_text_udf(partial(_serialize_shingle_sets, similarity), "binary")
    shingle_sets = materialize(
        candidates.select("id", shingles_udf("text").alias("shingles"))
    )

    partition_counts = members.groupBy("hub").agg(
        count_blocks(F.sum("slots")).alias("n_parts")
    )
    members = materialize(join_on_group(members, partition_counts, ["hub"]))
    hash_partition = array(pmod(xxhash64("id"), col("n_parts")))
    partitions = when(
        col("id") == col("hub"), sequence(lit(0), col("n_parts") - 1)
    ).otherwise(hash_partition)
    partitioned = members.select(
        "hub", "id", col("id").alias("component_id"), explode(partitions).alias("part")
    )
    single_block_layout = {
        "is_host": lit(True),
        "host_blocks": lit(1),
        "guest_blocks": lit(0),
    }
    initial_edges = find_edges(
        partitioned.withColumns(single_block_layout), ["hub", "part"]
    )

    large_groups = members.filter("n_parts > 1")
    if large_groups.isEmpty():
        return initial_edges
    initial_components = connected_components(initial_edges)
    with_components = large_groups.join(initial_components, "id", "left")
    large_groups = materialize(
        with_components.withColumn("component_id", coalesce("component_id", "id"))
    )
    layouts = (
        large_groups.groupBy("hub", "component_id")
        .agg(F.sum("slots").alias("slots"))
        .groupBy("hub")
    )
    layouts = layouts.agg(
        max_by("component_id", struct("slots", "component_id")).alias("largest"),
        count_blocks(F.sum("slots") - F.max("slots")).alias("host_blocks"),
        count_blocks(F.max("slots")).alias("guest_blocks"),
    )
    unresolved = join_on_group(large_groups, layouts.filter("host_blocks > 0"), ["hub"])
    unresolved = unresolved.withColumn("is_host", col("component_id") != col("largest"))
    return initial_components.union(
        find_edges(unresolved.drop("slots", "n_parts", "largest"), ["hub"])
    )


def _link_tile(
    similarity: SimilarityConfig, needed: np.ndarray, tile: pa.Table, is_alone: bool
) -> pa.Table:
    """Return a spanning forest of the similar pairs in a tile, skipping pairs that are already connected."""
    ids = tile["id"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    shingle_sets = [
        np.frombuffer(serialized.as_buffer(), _HASH_DTYPE)
        for serialized in tile["shingles"]
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    sketches = _TileSketches(shingle_sets, similarity.sketch_size)
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    _, first_members, components = np.unique(
        tile["component_id"].to_numpy(), return_index=True, return_inverse=True
    )
    labels = first_members[components]

    def meets_threshold(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    for row in np.flatnonzero(is_left):
        is_candidate = np.arange(len(ids)) > row if is_alone else ~is_left
        passes_size_filter = meets_threshold(
            np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
        )
        candidates = np.flatnonzero(
            is_candidate & passes_size_filter & (labels != labels[row])
        )
        if len(candidates):
            overlaps, sample_sizes = sketches.sample_unions(row, candidates)
            candidates = candidates[overlaps >= needed[sample_sizes]]
        if len(candidates):
            intersections = _intersection_sizes(
                shingle_sets[row], [shingle_sets[candidate] for candidate in candidates]
            )
            matches = candidates[
                meets_threshold(
                    intersections, sizes[row] + sizes[candidates] - intersections
                )
            ]
            merge_labels(labels, np.append(matches, row))
    is_relabeled = labels != first_members[components]
    return pa.table({"id": ids[is_relabeled], "linked_id": ids[labels[is_relabeled]]})


class _TileSketches:
    """The sketches in a tile, with each hash replaced by its dense rank within the tile."""

    def __init__(self, shingle_sets: list[np.ndarray], sketch_size: int) -> None:
        values = np.full((len(shingle_sets), sketch_size), _HASH_SENTINEL)
        for row, hashes in enumerate(shingle_sets):
            values[row, : len(hashes)] = hashes[:sketch_size]
        self.is_value = values != _HASH_SENTINEL
        self.ranks = np.unique(values, return_inverse=True)[1].reshape(values.shape)

    def sample_unions(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the overlap and the size of the union sketch for ``row`` paired with each candidate.

        The union sketch holds all hashes up to the lower of the two sketch cutoffs, a uniform sample of the union.
        """
        query_ranks = self.ranks[row][self.is_value[row]]
        candidate_ranks = self.ranks[candidates]
        in_query = np.zeros(self.ranks.size, bool)
        in_query[query_ranks] = True
        overlaps = in_query[candidate_ranks].sum(axis=1)
        n_candidate_hashes = (
            (candidate_ranks <= self.ranks[row, -1]) & self.is_value[candidates]
        ).sum(axis=1)
        return (
            overlaps,
            np.searchsorted(query_ranks, candidate_ranks[:, -1], "right")
            + n_candidate_hashes
            - overlaps,
        )


def _intersection_sizes(
    query_set: np.ndarray, candidate_sets: list[np.ndarray]
) -> np.ndarray:
    hashes = np.concatenate(candidate_sets)
    in_query = query_set.take(np.searchsorted(query_set, hashes), mode="clip") == hashes
    return np.add.reduceat(
        in_query,
        lengths_to_offsets([len(candidate) for candidate in candidate_sets])[:-1],
        dtype=np.int64,
    )
