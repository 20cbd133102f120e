"""Pipeline that turns raw documents into a tokenized training mix.

Each stage reads the previous stage's output, which is persisted as Parquet in between. Every stage except the last
preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, struct

from millrace.llm.jobs import BUDGET_SHARE, MAX_EPOCHS, SOURCE_WEIGHTS
from millrace.llm.line_dedup import deduplicate_lines
from millrace.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality import drop_low_quality
from millrace.llm.sentence_pieces import encode_pieces, load_transducer
from millrace.llm.tables import read_corpus_table, write_and_reread
from millrace.llm.words import word_count
from millrace.session import resolve_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document and recompute ``n_chars``. Emptied rows are retained."""
    packed_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = deduplicate_lines(packed_df).select(
        col("row").withField("text", col("text")).alias("row")
    )
    return deduped_df.select("row.*").withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, preserving ids. Texts with no words are never sampled."""
    packed_df = docs.select(
        "doc_id", "source", word_count("text").alias("size"), struct("*").alias("row")
    )
    mixed_df = mix_sources(
        packed_df, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )
    return repeat_rows(mixed_df).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with SentencePiece token ids and a token count. Null text yields null ids and a count of 0."""
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long")
    return (
        encode_pieces(docs, load_transducer())
        .withColumn("n_tokens", n_tokens)
        .drop("text")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("piece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's table is persisted under ``output``, which defaults to a new subdirectory of the shared directory.
    """
    output_dir = resolve_output_dir(spark, "corpus", output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reread(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
