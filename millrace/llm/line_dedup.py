"""Incremental, reversible line-level deduplication across documents.

A :class:`LineIndex` keeps an exact count of the documents that contain each line. Sharded cuckoo filters of the
currently shared lines prefilter lookups, so only those lines and a few false positives are joined to the count table.
Unlike a Bloom filter, a cuckoo filter supports deletion. When documents are deleted, lines that are no longer shared
are removed from the filter and ownership moves to the next smallest id, as if those documents had never been indexed.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.columns import left_join_as_struct, unique_column_name
from millrace.llm.cuckoo import CuckooFilter, FilterFullError
from millrace.llm.words import lengths_to_offsets, make_text_udf
from millrace.operators.measures import aggregate, min_measure, total
from millrace.operators.skew import broadcast_if_small
from millrace.session import materialize, get_shuffle_partitions

MIN_KEY_CHARS = 10

# The two 64-bit halves of the 128-bit hash of a line's key.
_KEY_COLUMNS = ["key_high", "key_low"]
_INDEX_TABLES = ("references", "counts", "filters")
_FILTER_SCHEMA = "shard int, buckets binary"
_KEYS_PER_SHARD = 1_000_000
_MAX_PROBES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of lines to documents. Each update returns a new index and leaves the old one usable.

    Updates are layered on top of the tables without rewriting them; :meth:`save` compacts the layers.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased; keys shorter than ``min_chars`` code
    points are ignored. ``references`` has one row per indexed line, ``counts`` holds each key's ``n_documents`` and
    ``owner`` (the smallest document id), and ``filters`` holds one cuckoo filter per shard.

    Rows with the same id are treated as one document. Rows with a null id are neither indexed nor deduplicated.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_chars: int
    id_column: str
    text_column: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        n_shards: int | None = None,
        min_chars: int = MIN_KEY_CHARS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "LineIndex":
        """Index ``docs``. The shard count is fixed, so set ``n_shards`` if the index is expected to grow substantially."""
        references = materialize(_lines(docs, min_chars, id_column, text_column))
        counts = materialize(_count_documents_per_key(references))
        if n_shards is None:
            n_shared = counts.filter("n_documents > 1").count()
            n_shards = max(
                get_shuffle_partitions(docs.sparkSession), n_shared // _KEYS_PER_SHARD
            )
        filters = materialize(_build_filters(counts, n_shards))
        return cls(
            references, counts, filters, n_shards, min_chars, id_column, text_column
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        tables = {name: spark.read.parquet(f"{path}/{name}") for name in _INDEX_TABLES}
        return cls(**tables, **spark.read.parquet(f"{path}/settings").first().asDict())

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write can't be loaded."""
        for name in _INDEX_TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = (
            lit(value).alias(name)
            for name, value in vars(self).items()
            if name not in _INDEX_TABLES
        )
        self.counts.sparkSession.range(1).select(*settings).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with ``docs`` upserted, replacing any indexed documents with the same id."""
        new_references = materialize(
            _lines(docs, self.min_chars, self.id_column, self.text_column)
        )
        return self._change(docs, new_references)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Return a new index without the ids in ``docs``. The text column is not required; unknown ids are ignored."""
        return self._change(docs, self.references.filter("false"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop lines owned by another document from indexed documents, and add ``n_lines`` and ``n_dropped``.

        Pass the original texts: any text that was not indexed is returned unchanged. Lines are split on ``\\n``, and a
        null or empty text counts as one empty line and is left as is. Existing columns with the two new names are
        overwritten, all other columns are passed through, and empty input gives an empty result.
        """
        shared_keys = self.counts.filter("n_documents > 1").select(
            *_KEY_COLUMNS, "owner"
        )
        duplicates = self._probe().join(shared_keys, _KEY_COLUMNS).filter("id != owner")
        duplicates = duplicates.groupBy(struct("id", "version").alias("key")).agg(
            collect_set("line").alias("lines")
        )
        joined, lookup_column = left_join_as_struct(
            docs,
            _document_fingerprint(self.id_column, self.text_column),
            _prepare_lookup_table(duplicates),
        )

        text = col(self.text_column)
        drop_indices = col(lookup_column)["lines"]
        lines = col(lines_column := unique_column_name(joined, "lines"))
        retained_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), drop_indices),
            lambda i: lines[i],
        )
        output_columns = {
            self.text_column: when(drop_indices.isNull(), text).otherwise(
                array_join(retained_lines, "\n")
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(array_size(drop_indices), lit(0)).cast("long"),
        }
        with_lines = joined.withColumn(
            lines_column, split(coalesce(text, lit("")), "\n")
        )
        return with_lines.withColumns(output_columns).drop(lookup_column, lines_column)

    def _probe(self) -> DataFrame:
        """Return the references that pass their shard's filter. Hot shards are salted and their filters replicated."""
        probes = self.references.withColumn("shard", _shard_id(self.n_shards))
        probes_per_task = least(
            avg("count").over(Window.partitionBy(lit(0))), lit(_MAX_PROBES_PER_TASK)
        )
        n_replicas = (
            greatest(F.round(col("count") / probes_per_task), lit(1))
            .cast("int")
            .alias("n_copies")
        )
        replica_counts = broadcast(
            materialize(probes.groupBy("shard").count().select("shard", n_replicas))
        )
        salt = pmod(xxhash64("id", "line"), col("n_copies")).cast("int")
        probes = (
            probes.join(replica_counts, "shard")
            .withColumn("copy", salt)
            .drop("n_copies")
        )
        all_salts = explode(sequence(lit(0), col("n_copies") - 1)).alias("copy")
        filters = self.filters.join(replica_counts, "shard").select(
            "shard", all_salts, "buckets"
        )
        columns = self.references.columns

        def apply_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
            if not len(stored) or not len(lines):
                return lines.select(columns).slice(0, 0)
            may_be_shared = CuckooFilter(stored["buckets"][0].as_py()).may_contain(
                lines["key_low"].to_numpy()
            )
            return lines.select(columns).filter(may_be_shared)

        cogrouped = probes.groupBy("shard", "copy").cogroup(
            filters.groupBy("shard", "copy")
        )
        return cogrouped.applyInArrow(apply_filter, self.references.schema)

    def _change(
        self, removed_docs: DataFrame, new_references: DataFrame
    ) -> "LineIndex":
        """Remove the references of ``removed_docs`` and add ``new_references``, rewriting only the affected counts."""
        removed_ids = _prepare_lookup_table(
            removed_docs.select(col(self.id_column).cast("long").alias("id"))
        )
        retained = self.references.join(removed_ids, "id", "left_anti")
        decremented_keys = _prepare_lookup_table(
            self.references.join(removed_ids, "id", "left_semi")
            .select(_KEY_COLUMNS)
            .distinct()
        )
        affected_keys = _prepare_lookup_table(
            decremented_keys.union(new_references.select(_KEY_COLUMNS)).distinct()
        )
        old_counts = materialize(
            self.counts.join(affected_keys, _KEY_COLUMNS, "left_semi")
        )
        # A removed document may have been a key's owner, so recount those keys. All others are updated incrementally.
        base_counts = old_counts.join(
            decremented_keys, _KEY_COLUMNS, "left_anti"
        ).union(
            _count_documents_per_key(
                retained.join(decremented_keys, _KEY_COLUMNS, "left_semi")
            )
        )
        measures = {"n_documents": total("n_documents"), "owner": min_measure("owner")}
        new_counts = materialize(
            aggregate(
                base_counts.union(_count_documents_per_key(new_references)),
                _KEY_COLUMNS,
                measures,
            )
        )
        references = retained.unionByName(new_references)
        counts = self.counts.join(affected_keys, _KEY_COLUMNS, "left_anti").union(
            new_counts
        )

        old_shared = old_counts.filter("n_documents > 1").select(
            *_KEY_COLUMNS, lit(-1).alias("change")
        )
        new_shared = new_counts.filter("n_documents > 1").select(
            *_KEY_COLUMNS, lit(1).alias("change")
        )
        changes = (
            old_shared.union(new_shared)
            .groupBy(_KEY_COLUMNS)
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )
        changes_by_shard = changes.withColumn(
            "shard", _shard_id(self.n_shards)
        ).groupBy("shard")
        updated_filters = changes_by_shard.cogroup(
            self.filters.groupBy("shard")
        ).applyInArrow(_update_filter, _FILTER_SCHEMA)
        updated_filters = materialize(updated_filters)
        shards_to_rebuild = broadcast(
            updated_filters.filter("buckets IS NULL").select("shard")
        )
        rebuilt_filters = _build_filters(
            counts.join(
                shards_to_rebuild, _shard_id(self.n_shards) == col("shard"), "semi"
            ),
            self.n_shards,
        )
        filters = materialize(
            updated_filters.filter("buckets IS NOT NULL").union(rebuilt_filters)
        )
        return replace(self, references=references, counts=counts, filters=filters)


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_KEY_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, keeping each shared line only in the document with the smallest id.

    Indexes ``docs`` and applies :meth:`LineIndex.deduplicate`; see that method for output columns and edge cases.
    """
    return LineIndex.build(docs, None, min_chars, id_column, text_column).deduplicate(
        docs
    )


def _document_fingerprint(id_column: str, text_column: str) -> Column:
    """Return a join key of id and text hash, so line numbers match the right row even if an id has several texts."""
    return struct(
        col(id_column).cast("long").alias("id"), xxhash64(text_column).alias("version")
    )


def _prepare_lookup_table(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df))


def _shard_id(n_shards: int) -> Column:
    return pmod("key_high", lit(n_shards)).cast("int")


def _lines(
    docs: DataFrame, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    line_keys_udf = make_text_udf(
        partial(_compute_line_keys, min_chars),
        "array<struct<line: int, key_high: long, key_low: long>>",
    )
    docs_with_id = docs.filter(col(id_column).isNotNull())
    keyed = docs_with_id.select(
        _document_fingerprint(id_column, text_column).alias("row"),
        line_keys_udf(text_column).alias("keys"),
    )
    return keyed.select("row.*", inline_outer("keys")).filter("line IS NOT NULL")


def _compute_line_keys(min_chars: int, texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    row_indices = lines.value_parent_indices().to_numpy()[key_indices]
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.take(key_indices).cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    line_numbers = (key_indices - lines.offsets.to_numpy()[row_indices]).astype(
        np.int32
    )
    entries = pa.record_batch(
        {"line": line_numbers, "key_high": high, "key_low": low}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=len(texts))), entries
    )


def _count_documents_per_key(references: DataFrame) -> DataFrame:
    return references.groupBy(_KEY_COLUMNS).agg(
        count_distinct("id").alias("n_documents"), F.min("id").alias("owner")
    )


def _build_filters(counts: DataFrame, n_shards: int) -> DataFrame:
    def build_shard_filter(key: tuple[pa.Scalar, ...], line_keys: pa.Table) -> pa.Table:
        return _make_filter_row(
            key[0], CuckooFilter.of(line_keys["key_low"].to_numpy()).to_bytes()
        )

    shared_keys = counts.filter("n_documents > 1").select(
        _shard_id(n_shards).alias("shard"), "key_low"
    )
    return shared_keys.groupBy("shard").applyInArrow(build_shard_filter, _FILTER_SCHEMA)


def _update_filter(
    key: tuple[pa.Scalar, ...], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply ``changes`` to a shard's filter. Return null ``buckets`` if it must be rebuilt from the count table."""
    if not len(stored):
        return _make_filter_row(key[0], None)
    cuckoo_filter = CuckooFilter(stored["buckets"][0].as_py())
    hashes = changes["key_low"].to_numpy()
    is_insert = changes["change"].to_numpy() > 0
    cuckoo_filter.remove(hashes[~is_insert])
    try:
        cuckoo_filter.add(hashes[is_insert])
    except FilterFullError:
        return _make_filter_row(key[0], None)
    return _make_filter_row(key[0], cuckoo_filter.to_bytes())


def _make_filter_row(shard: pa.Scalar, buckets: bytes | None) -> pa.Table:
    return pa.table(
        {
            "shard": pa.array([shard.as_py()], pa.int32()),
            "buckets": pa.array([buckets], pa.binary()),
        }
    )
