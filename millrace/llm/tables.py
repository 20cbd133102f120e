"""Read and write corpus tables, each stored as ``<data_dir>/<name>.parquet``.

========================  ==========================================
``documents``             doc_id, text, lang, source, n_chars
``labels``                doc_id, quality, toxic
``embeddings``            vec_id, embedding, label
``conversations``         conv_id, turn, role, text
``pages``                 page_id, url, html
========================  ==========================================
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back with the same schema."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
