"""Custom parallel data sources in which each reader produces a disjoint slice of the data."""

import os
import re
from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from weakref import WeakSet

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

READER_NO = "reader_no"

_BATCH_ROWS = 65_536
_REGISTERED_SESSIONS: WeakSet[SparkSession] = WeakSet()


@dataclass
class Slice(InputPartition):
    """An input partition, defined by its zero-based reader index and the total number of readers."""

    reader_no: int
    reader_cnt: int


class SlicedReader(DataSourceReader):
    """Base class for readers that run as ``reader_cnt`` tasks and tag each row with its reader index."""

    def __init__(self, reader_cnt: int):
        self.reader_cnt = reader_cnt

    @abstractmethod
    def read_slice(self, reader_no: int, reader_cnt: int) -> Iterator[pa.RecordBatch]:
        """Read one slice. Slices must not overlap, and must be deterministic so that retries return the same rows."""

    def partitions(self) -> list[Slice]:
        return [
            Slice(reader_no, self.reader_cnt) for reader_no in range(self.reader_cnt)
        ]

    def read(self, partition: Slice) -> Iterator[pa.RecordBatch]:
        reader_no = pa.scalar(partition.reader_no, pa.int32())
        for batch in self.read_slice(partition.reader_no, partition.reader_cnt):
            yield batch.append_column(READER_NO, pa.repeat(reader_no, batch.num_rows))


class _FileInfo(NamedTuple):
    path: str
    size: int


@dataclass(frozen=True)
class _ScanConfig:
    """The file location, read schema and slicing limits of a scan."""

    file_system: pyarrow.fs.FileSystem
    root: str
    columns: pa.Schema
    min_readers: int
    max_slice_bytes: int

    def files(self) -> list[_FileInfo]:
        """List the non-empty files sorted by path, excluding those that Spark treats as hidden."""
        entries = [self.file_system.get_file_info(self.root)]
        if not entries[0].is_file:
            entries = self.file_system.get_file_info(
                pyarrow.fs.FileSelector(self.root, recursive=True)
            )
        visible_entries = (
            entry
            for entry in entries
            if not re.search("/[_.]", entry.path.removeprefix(self.root))
        )
        return sorted(
            _FileInfo(entry.path, entry.size) for entry in visible_entries if entry.size
        )


class ParquetSliceReader(SlicedReader):
    """Splits Parquet files into equal byte ranges, one per reader, even when the data is a single row group.

    The files are treated as one contiguous byte range. When a slice boundary falls inside a file, the file's rows are
    split proportionally, and each reader reads only the row groups that overlap its slice.
    """

    def __init__(self, table: _ScanConfig, files: list[_FileInfo]):
        self.table = table
        self.files = files
        self.total_bytes = sum(file.size for file in files)
        super().__init__(
            max(table.min_readers, self.total_bytes // table.max_slice_bytes + 1)
        )

    def read_slice(self, reader_no: int, reader_cnt: int) -> Iterator[pa.RecordBatch]:
        start_byte, end_byte = (
            self.total_bytes * index // reader_cnt
            for index in (reader_no, reader_no + 1)
        )
        for file in self.files:
            if start_byte < file.size and end_byte > 0:
                yield from self._read_share(file, start_byte, end_byte)
            start_byte = start_byte - file.size
            end_byte = end_byte - file.size

    def _read_share(
        self, file: _FileInfo, start_byte: int, end_byte: int
    ) -> Iterator[pa.RecordBatch]:
        schema = self.table.columns
        with pq.ParquetFile(
            file.path,
            filesystem=self.table.file_system,
            coerce_int96_timestamp_unit="us",
        ) as parquet:
            start_row, end_row = (
                parquet.metadata.num_rows * offset // file.size
                for offset in (start_byte, end_byte)
            )
            group_start = 0
            for group_index in range(parquet.num_row_groups):
                group_end = (
                    group_start + parquet.metadata.row_group(group_index).num_rows
                )
                start, end = max(start_row, group_start), min(end_row, group_end)
                if start < end:
                    row_group = parquet.read_row_group(
                        group_index, schema.names, use_threads=False
                    )
                    yield from row_group.slice(start - group_start, end - start).cast(
                        schema
                    ).to_batches(_BATCH_ROWS)
                group_start = group_end


class SlicedParquetDataSource(DataSource):
    """The Python data source used by ``read_sliced``."""

    @classmethod
    def name(cls) -> str:
        return "sliced_parquet"

    def schema(self) -> str:
        return f"{self.options['columns']}, {READER_NO} INT"

    def reader(self, schema: StructType) -> ParquetSliceReader:
        scan_config = self._table(schema)
        return ParquetSliceReader(scan_config, scan_config.files())

    def _table(self, schema: StructType) -> _ScanConfig:
        path = self.options["path"].rstrip("/")
        file_system, root = pyarrow.fs.FileSystem.from_uri(
            path if ":/" in path else os.path.abspath(path)
        )
        arrow_schema = to_arrow_schema(
            StructType([field for field in schema if field.name != READER_NO])
        )
        limits = int(self.options["min_readers"]), int(self.options["max_slice_bytes"])
        return _ScanConfig(file_system, root, arrow_schema, *limits)


def read_sliced(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    min_readers: int,
    max_slice_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Read the columns in ``schema_ddl`` from a Parquet file or directory in parallel, adding ``reader_no``."""
    # Spark resolves Python data sources in the thread's active session, regardless of which session issues the read.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    if spark not in _REGISTERED_SESSIONS:
        spark.dataSource.register(SlicedParquetDataSource)
        _REGISTERED_SESSIONS.add(spark)
    reader = spark.read.format(SlicedParquetDataSource.name())
    return reader.options(
        columns=schema_ddl, min_readers=min_readers, max_slice_bytes=max_slice_bytes
    ).load(path)
