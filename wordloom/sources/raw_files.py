"""Read the few files that Spark's text reader mishandles as raw bytes, regardless of file name.

Spark's reader infers compression from a name such as ``notes.gz``, skips names ending in
``._COPYING_``, and returns no rows for an empty file. Executors read these files directly, from any
file system that Arrow supports: mounted folders, HDFS, S3, GCS and Azure. Paths must have a scheme.

Spark also assigns files to partitions by size, so files whose order matters are read here too.
"""

from __future__ import annotations

import gzip
import math
import os
import re
import sys
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 16 << 20
GZIP_MAGIC_BYTES = b"\x1f\x8b"

_PATH_PATTERN = re.compile(r"([^:/]+):(//[^/]*)?(.*)", re.DOTALL)
_LINE_END_PATTERN = re.compile(rb"\r?\n|\r(?=.)", re.DOTALL)
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Magic bytes for gzip, bzip2 and Zstandard.
_COMPRESSION_MAGIC_BYTES = (GZIP_MAGIC_BYTES, b"BZh", b"\x28\xb5\x2f\xfd")
# A compressed file up to this size may contain only headers and no data.
_HEADER_BYTES = 1 << 10
_PEEK_BYTES = 1 << 16
_FILES_PER_TASK = 100_000
_CHUNK_BYTES = 1 << 20
_LINES_PER_BATCH = 10_000


def can_open(path: str) -> bool:
    """Return whether Arrow can resolve the file system for ``path``."""
    try:
        _FileSystemResolver().locate(path)
    except (OSError, pa.ArrowException):
        return False
    return True


def can_read(path: str) -> bool:
    """Return whether Arrow can read the file at ``path``. It does not share Spark's credentials."""
    try:
        _FileSystemResolver().open(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def find_files(folders: DataFrame, suffix: str) -> DataFrame:
    """List the non-hidden files ending in ``suffix`` directly inside each folder.

    Both ``folders`` and the result have a ``path`` column.
    """

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = _FileSystemResolver()
        for folder in _iter_rows(batches):
            paths = [
                path
                for path, _ in resolver.documents(folder["path"])
                if path.endswith(suffix)
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return _repartition_by_all_columns(folders).mapInArrow(list_files, "path string")


def describe_files(files: DataFrame) -> DataFrame:
    """Return ``(path, size, is_packed)`` per ``path``, detecting compression from magic bytes."""

    def read_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = _FileSystemResolver()
        for row in _iter_rows(batches):
            with resolver.open(row["path"]) as file:
                metadata = {
                    "size": file.size(),
                    "is_packed": file.read(4).startswith(_COMPRESSION_MAGIC_BYTES),
                }
            yield pa.RecordBatch.from_pylist([row | metadata])

    schema = "path string, size bigint, is_packed boolean"
    return _repartition_by_all_columns(files.select("path")).mapInArrow(
        read_metadata, schema
    )


def read_lines(files: DataFrame, name_depth: int = 1) -> DataFrame:
    """Return ``(doc_id, text, start)`` for each line of every file in the ``path`` column.

    ``doc_id`` is the last ``name_depth`` segments of the path. Files are read in byte-range splits,
    and ``start`` is the offset of the line's split.
    """
    split_bytes = SPLIT_BYTES

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = _FileSystemResolver()
        for path, start in map(dict.values, _iter_rows(batches)):
            with resolver.open(path) as file:
                lines = pa.array(
                    _read_lines_in_range(file, start, start + split_bytes), pa.binary()
                )
            doc_id = "/".join(
                _PATH_PATTERN.fullmatch(path)[3].lstrip("/").split("/")[-name_depth:]
            )
            doc_ids, offsets = (pa.repeat(x, len(lines)) for x in (doc_id, start))
            yield pa.record_batch({"doc_id": doc_ids, "line": lines, "start": offsets})

    offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits = (
        describe_files(files)
        .where("size > 0")
        .select("path", F.explode(offsets).alias("start"))
    )
    lines = _repartition_by_all_columns(splits).mapInArrow(
        read_splits, "doc_id string, line binary, start bigint"
    )
    text = F.make_valid_utf8(F.col("line").cast("string")).alias("text")
    return lines.select("doc_id", text, "start")


def read_aligned_lines(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read equal-length lists of files into one column of lines per list, without a shuffle.

    Row ``j`` of partition ``i`` contains line ``j`` of each list's file ``i``, or null past the end
    of that file. Files that start with the gzip magic bytes are decompressed.
    """
    columns = list(files)
    file_groups = list(zip(*files.values(), strict=True))

    def iter_line_batches(
        resolver: _FileSystemResolver, path: str
    ) -> Iterator[list[bytes]]:
        with resolver.open(path) as file:
            if file.read(len(GZIP_MAGIC_BYTES)) == GZIP_MAGIC_BYTES:
                yield from _iter_gzip_line_batches(file)
            else:
                for start in range(0, file.size(), _CHUNK_BYTES):
                    yield _read_lines_in_range(file, start, start + _CHUNK_BYTES)

    def read_file_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = _FileSystemResolver()
        for row in _iter_rows(batches):
            readers = [
                chain.from_iterable(iter_line_batches(resolver, path))
                for path in file_groups[row["id"]]
            ]
            while any(
                line_batches := [
                    list(islice(reader, _LINES_PER_BATCH)) for reader in readers
                ]
            ):
                n_rows = max(map(len, line_batches))
                padded = [
                    lines + [None] * (n_rows - len(lines)) for lines in line_batches
                ]
                yield pa.record_batch(
                    [pa.array(lines, pa.binary()) for lines in padded], columns
                )

    group_ids = spark.range(0, len(file_groups), numPartitions=len(file_groups))
    lines = group_ids.mapInArrow(
        read_file_groups, ", ".join(f"{name} binary" for name in columns)
    )
    return lines.select(
        *(F.make_valid_utf8(F.col(c).cast("string")).alias(c) for c in columns)
    )


def read_unscanned_files_stream(
    spark: SparkSession, folder: str, misread: str, packed: str
) -> DataFrame:
    """Return a stream of ``(doc_id, raw_path)`` for the files that a folder's text stream omits.

    These are files whose names match the ``misread`` regex and, with a null ``raw_path``, files
    that are empty or that match the ``packed`` regex and may be empty once decompressed. Whenever
    such a file arrives, the next micro-batch emits all of them; other files trigger no tasks.
    """
    spark.dataSource.register(_UnscannedFilesDataSource)
    reader = spark.readStream.format(_UnscannedFilesDataSource.name())
    return reader.options(folder=folder, misread=misread, packed=packed).load()


class _UnscannedFilesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "wordloom_unscanned"

    def schema(self) -> str:
        return "doc_id string, raw_path string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _UnscannedFilesStreamReader(
            *(self.options[name] for name in ("folder", "misread", "packed"))
        )


class _UnscannedFilesStreamReader(DataSourceStreamReader):
    """Stream reader whose offset is the count of unscanned files and a checksum of their names."""

    def __init__(self, folder: str, misread: str, packed: str):
        self._folder = folder
        self._misread = re.compile(misread)
        self._packed = re.compile(packed)

    def initialOffset(self) -> dict:
        return {"files": 0, "checksum": 0}

    def latestOffset(self) -> dict:
        offset = self.initialOffset()
        for name, _ in self._files():
            offset["files"] += 1
            offset["checksum"] ^= _checksum(name)
        return offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        n_partitions = math.ceil(end["files"] / _FILES_PER_TASK)
        return [InputPartition((index, n_partitions)) for index in range(n_partitions)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, str | None]]:
        index, n_partitions = partition.value
        return (
            file for file in self._files() if _checksum(file[0]) % n_partitions == index
        )

    def _files(self) -> Iterator[tuple[str, str | None]]:
        resolver = _FileSystemResolver()
        for path, size in resolver.documents(self._folder):
            name = path.rpartition("/")[2]
            if size == len(_BYTE_ORDER_MARK):
                with resolver.open(path) as file:
                    size = len(file.read().removeprefix(_BYTE_ORDER_MARK))
            if size and self._misread.search(name):
                yield name, path
            elif size <= (_HEADER_BYTES if self._packed.search(name) else 0):
                yield name, None


class _FileSystemResolver:
    """Resolves Hadoop-style paths, which are not percent-encoded, to Arrow file systems."""

    def __init__(self) -> None:
        self._known: dict[str, tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, host, uri_path = _PATH_PATTERN.fullmatch(path).groups("")
        root = (
            "file:///" if scheme == "file" else f"{scheme.replace('s3a', 's3')}:{host}/"
        )
        if root not in self._known:
            self._known[root] = fs.FileSystem.from_uri(root)
        arrow_fs, base_path = self._known[root]
        return arrow_fs, base_path.rstrip("/") + uri_path

    def open(self, path: str) -> pa.NativeFile:
        arrow_fs, fs_path = self.locate(path)
        return arrow_fs.open_input_file(fs_path)

    def documents(self, folder: str) -> Iterator[tuple[str, int]]:
        """Return the path and size of each non-hidden file directly inside ``folder``."""
        arrow_fs, fs_path = self.locate(folder)
        if isinstance(arrow_fs, fs.LocalFileSystem):
            entries = (
                entry for entry in os.scandir(fs_path) if entry.name[0] not in "_."
            )
            files = (
                (entry.name, entry.stat().st_size)
                for entry in entries
                if entry.is_file()
            )
        else:
            entries = filter(
                lambda e: e.is_file, arrow_fs.get_file_info(fs.FileSelector(fs_path))
            )
            files = (
                (e.base_name, e.size) for e in entries if e.base_name[0] not in "_."
            )
        return ((f"{folder}/{name}", size) for name, size in files)


def _repartition_by_all_columns(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _checksum(name: str) -> int:
    return zlib.crc32(os.fsencode(name))


def _iter_gzip_line_batches(file: pa.NativeFile) -> Iterator[list[bytes]]:
    file.seek(0)
    with gzip.open(file) as gzip_file:
        yield gzip_file.readline().removeprefix(_BYTE_ORDER_MARK).splitlines()
        while data := gzip_file.read(_CHUNK_BYTES) + gzip_file.readline():
            yield data.splitlines()


def _read_lines_in_range(file: pa.NativeFile, start: int, stop: int) -> list[bytes]:
    start_offset = _find_next_line_start(file, start)
    end_offset = _find_next_line_start(file, stop)
    data = file.read_at(end_offset - start_offset, start_offset)
    return (data if start else data.removeprefix(_BYTE_ORDER_MARK)).splitlines()


def _find_next_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, else the file size."""
    if not position:
        return 0
    for offset in range(position - 1, file.size(), _PEEK_BYTES):
        if line_end := _LINE_END_PATTERN.search(file.read_at(_PEEK_BYTES + 1, offset)):
            return offset + line_end.end()
    return file.size()
