"""dBASE tables as a Spark data source that reads files in ranges of records.

``spark.read.format("dbf").load(folder)`` gives the records of every ``.dbf`` file below a
folder.  The listing reads headers only; each task then seeks to its own range of records, so
a file of any size is read by as many tasks as it has ranges and no row holds a whole file.

Options: ``part`` is ``records`` (default) or ``headers``; ``rangeBytes`` is the size of a range.
Folders can be local or at any address that Arrow's file systems open, such as ``hdfs://``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from . import dbf

RANGE_BYTES = 32 << 20
_BLOCK_BYTES = 1 << 20

SCHEMAS = {
    "records": "path string, table_name string, recno long, deleted boolean, record binary",
    "headers": "path string, modification_time timestamp_ntz, length long, content binary",
}


@dataclass
class RecordRange(InputPartition):
    """Records ``first`` to ``first + count - 1`` of a file."""

    path: str
    start: int
    record_len: int
    first: int
    count: int


@dataclass
class HeaderOf(InputPartition):
    """The headers of some files."""

    paths: list[str]


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if path.startswith("file:"):
        path = path.removeprefix("file://" if path.startswith("file://") else "file:")
    return pafs.FileSystem.from_uri(path)


def table_files(fs: pafs.FileSystem, folder: str) -> list[pafs.FileInfo]:
    """The ``.dbf`` files in a folder and below it, or the file itself, by path."""
    at = fs.get_file_info(folder)
    found = [at] if at.type == pafs.FileType.File else fs.get_file_info(pafs.FileSelector(folder, recursive=True))
    return sorted((f for f in found if f.is_file and f.path.lower().endswith(".dbf")), key=lambda f: f.path)


def _number(content: bytes, at: int) -> int:
    return int.from_bytes(content[at : at + 2], "little")


class DbfReader(DataSourceReader):
    def __init__(self, folder: str, part: str, range_bytes: int):
        self.folder, self.part, self.range_bytes = folder, part, range_bytes

    def partitions(self) -> list[InputPartition]:
        fs, folder = open_folder(self.folder)
        files = table_files(fs, folder)
        if self.part == "headers":
            return [HeaderOf([f.path for f in files[i : i + 100]]) for i in range(0, len(files), 100)]
        ranges: list[InputPartition] = []
        for info in files:
            if info.size < dbf.HEADER_MIN:
                continue
            with fs.open_input_file(info.path) as file:
                head = file.read(dbf.HEADER_MIN)
            header_len, record_len = _number(head, 8), _number(head, 10)
            full = max(0, info.size - header_len) // record_len if record_len else 0
            step = max(1, self.range_bytes // max(1, record_len))
            ranges += [RecordRange(info.path, header_len + first * record_len, record_len, first, min(step, full - first))
                       for first in range(0, full, step)]
        return ranges

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without tables
            return
        fs, _ = open_folder(self.folder)
        if isinstance(partition, HeaderOf):
            for path in partition.paths:
                yield self._header(fs, path)
            return
        name, size = partition.path.rsplit("/", 1)[-1][:-4].lower(), partition.record_len
        with fs.open_input_file(partition.path) as file:
            file.seek(partition.start)
            done, step = 0, max(1, _BLOCK_BYTES // size)
            while done < partition.count:
                n = min(step, partition.count - done)
                data = file.read(n * size)
                records = pa.Array.from_buffers(pa.binary(), n, [None, pa.array(range(0, (n + 1) * size, size), pa.int32()).buffers()[1], pa.py_buffer(data)])
                first = partition.first + done
                yield pa.RecordBatch.from_arrays([
                    pa.array([partition.path] * n), pa.array([name] * n), pa.array(range(first, first + n), pa.int64()),
                    pa.array([flag == dbf.DELETED_FLAG[0] for flag in data[::size]]), records,
                ], ["path", "table_name", "recno", "deleted", "record"])
                done += n

    @staticmethod
    def _header(fs: pafs.FileSystem, path: str) -> pa.RecordBatch:
        info = fs.get_file_info(path)
        with fs.open_input_file(path) as file:
            head = file.read(dbf.HEADER_MIN)
            head += file.read(max(0, _number(head, 8) - len(head)))
        time = pa.array([info.mtime.replace(tzinfo=None)], pa.timestamp("us"))
        return pa.RecordBatch.from_arrays([pa.array([path]), time, pa.array([info.size], pa.int64()), pa.array([head], pa.binary())],
                                          ["path", "modification_time", "length", "content"])


class DbfSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self) -> str:
        return SCHEMAS[self.options.get("part", "records")]

    def reader(self, schema) -> DbfReader:
        return DbfReader(self.options["path"], self.options.get("part", "records"), int(self.options.get("rangeBytes", RANGE_BYTES)))


def scan_folder(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every full record of the tables below a folder, as ``dbf.scan`` gives for a file listing."""
    spark.dataSource.register(DbfSource)
    return spark.read.format("dbf").option("rangeBytes", range_bytes).load(folder)


def headers_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed headers of the tables below a folder (``dbf.headers``), read without their records."""
    spark.dataSource.register(DbfSource)
    return dbf.headers(spark.read.format("dbf").option("part", "headers").load(folder), keep_content=False)
