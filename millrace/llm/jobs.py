"""Jobs that run the corpus operators on the stored tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    crc32,
    expr,
    lit,
    sha2,
    struct,
    xxhash64,
)

from millrace.llm.embedding_dedup import find_similar_vectors
from millrace.llm.line_dedup import deduplicate_lines
from millrace.llm.mixing import assign_cyclic_weights, mix_sources
from millrace.llm.near_duplicates import find_near_duplicates
from millrace.llm.quality import evaluate_quality
from millrace.llm.secret_scan import DEFAULT_DETECTORS, find_secrets, format_spans
from millrace.llm.sentence_pieces import load_transducer, round_trip_pieces
from millrace.llm.tables import read_corpus_table
from millrace.llm.toxicity import score_toxicity, train_toxicity
from millrace.llm.words import word_count
from millrace.operators.skew import join_on_group
from millrace.session import materialize

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOXICITY_THRESHOLD = 0.7


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and cluster, linking pairs with a cosine similarity of at least 0.95."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with at most two epochs per source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and check that the token ids decode to the original text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip_pieces(docs, load_transducer(model_path)).select(
        "doc_id",
        "token_ids",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
        col("decoded").eqNullSafe(col("text")).alias("round_trips"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails on those alone, and whether it passes all quality rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), report=metric_columns
    )
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias(
        "base_failed"
    )
    return evaluated.select("doc_id", *metric_columns, base_failed, "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and a hash of its remaining text."""
    deduplicated = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. A third of the labels are ``held_out`` for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, treating each source as an owner and each document as a repository.

    The per-kind counts and ``base_sha256`` cover findings confirmed by pattern matching alone. ``spans`` also includes
    tentative findings unique to one owner. Each row gets the spans of its own text, even if its id is null or duplicated.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "source", "text", struct("doc_id", xxhash64("text")).alias("version")
    )
    base_kinds = [
        detector.kind for detector in DEFAULT_DETECTORS if not detector.tentative
    ]
    kind_counts = {f"n_{kind}": count_if(col("kind") == kind) for kind in base_kinds}
    verdict_counts = {
        f"n_{verdict}": count_if(col("verdict") == verdict)
        for verdict in ("live", "example")
    }
    spans = {
        "base": format_spans(base_kinds),
        "spans": format_spans([detector.kind for detector in DEFAULT_DETECTORS]),
    }
    agg_exprs = (
        column.alias(name)
        for name, column in (kind_counts | verdict_counts | spans).items()
    )
    summaries = (
        find_secrets(docs, id_column="version").groupBy("version").agg(*agg_exprs)
    )
    report = join_on_group(
        docs.select("doc_id", "version"), summaries, ["version"], "left"
    )
    report = report.fillna(0, [*kind_counts, *verdict_counts]).fillna("")
    return report.select(
        "doc_id",
        *kind_counts,
        sha2("base", 256).alias("base_sha256"),
        "spans",
        *verdict_counts,
    )
