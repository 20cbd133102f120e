"""File operations that Spark has no API for. They work on any Hadoop-compatible file system available to Spark."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is not a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    file_system, source = _resolve_hadoop_path(spark, path)
    if not file_system.rename(source, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


class OwnedDirectoryTracker:
    """Tracks the directories created by this run, so that cleanup never deletes any others."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: dict[str, int] = {}

    def claim(self, path: str, batch_id: int) -> str:
        """Register ``path`` as owned by the micro-batch about to write it, unless it already exists."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if not file_system.exists(hadoop_path):
            self._made[path] = batch_id
        return path

    def remove_before(self, batch_id: int) -> None:
        """Delete the directories owned by micro-batches earlier than ``batch_id``."""
        for path in [
            path
            for path, owner_batch_id in self._made.items()
            if owner_batch_id < batch_id
        ]:
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            del self._made[path]
