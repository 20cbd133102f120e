"""Read and write plain UTF-8 text files, one row per line. LF, CR and CRLF are all line terminators.

A U+FEFF at the very start of a file is treated as a byte order mark (BOM), not as part of the first line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, when

from millrace.operators.layout import position_in_partition
from millrace.session import empty_dataframe
from millrace.sources import folders
from millrace.sources.tables import file_stream_reader

LINE = "line"
BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read lines from the files, or directories of part files, in ``folder`` that match a glob pattern."""
    if not folders.glob_paths(spark, f"{folder}/{pattern}"):
        return empty_dataframe(spark, f"{LINE} STRING")
    return spark.read.text(f"{folder}/{pattern}", recursiveFileLookup=True).toDF(LINE)


def watch_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines like ``read_lines``. Each file is read once, so it must be complete when its name first matches."""
    return (
        file_stream_reader(spark, files_per_batch)
        .text(f"{folder}/{pattern}", recursiveFileLookup=True)
        .toDF(LINE)
    )


def write_lines(df: DataFrame, folder: str) -> None:
    """Write the ``line`` column as text files, overwriting any previous export in the folder.

    If a file's first line starts with U+FEFF, a BOM is prepended so that the line is read back unchanged.
    """
    needs_bom = (position_in_partition() == 0) & col(LINE).startswith(BYTE_ORDER_MARK)
    lines_df = df.select(
        concat(when(needs_bom, BYTE_ORDER_MARK).otherwise(""), col(LINE))
    )
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(folder)
