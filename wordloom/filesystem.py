"""File system utilities built on the Hadoop FileSystem API.

These handle only listings and marker files; Spark reads and writes the data itself.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from itertools import permutations
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Appended to a wildcard, this filters out files in the JVM so that only folders match.
# The dot is escaped because path normalisation would otherwise remove it.
_CURRENT_DIR_PATTERN = r"/\."
_PATHS_PER_TASK = 20_000


def join(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape wildcard characters in ``path`` for readers that accept glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, with its scheme and no trailing slash."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, join(escape_glob(folder), pattern))
    return len(fs.globStatus(hadoop_path) or ())


def count_files(spark: SparkSession, pattern: str, names: str) -> int:
    """Count files matching ``pattern`` whose base name matches the ``names`` glob."""
    return len(_glob(spark, pattern, names)) - len(
        list_matching_folders(spark, pattern, names)
    )


def list_matching_files(spark: SparkSession, pattern: str, names: str) -> list[str]:
    """List files matching ``pattern`` whose base name matches the ``names`` glob."""
    return [
        entry.getPath().toString()
        for entry in _glob(spark, pattern, names)
        if entry.isFile()
    ]


def list_matching_folders(
    spark: SparkSession, pattern: str, names: str = "*"
) -> list[str]:
    """List folders matching ``pattern`` whose base name matches the ``names`` glob."""
    entries = _glob(spark, pattern.rstrip("/") + _CURRENT_DIR_PATTERN, names)
    return sorted(
        {entry.getPath().toString() for entry in entries if entry.isDirectory()}
    )


def expand_glob_alternatives(spark: SparkSession, pattern: str) -> list[str]:
    """Expand brace groups that contain a slash into separate glob patterns."""
    return sorted(set(_get_hadoop_class(spark, "GlobExpander").expand(pattern)))


def glob_to_segment_regexes(spark: SparkSession, pattern: str) -> list[list[str]]:
    """Return a regex per path segment, root first, for each ``expand_glob_alternatives`` result."""
    paths = (
        re.sub(r"^[^/]*(//[^/]*)?", "", glob)
        for glob in expand_glob_alternatives(spark, pattern)
    )
    glob_cls = _get_hadoop_class(spark, "GlobPattern")
    return [
        [glob_cls.compile(part).pattern() for part in path.split("/") if part]
        for path in paths
    ]


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file Spark listed for ``df``, including empty files.

    Equivalent to ``df.inputFiles()`` as a DataFrame, but avoids fetching each path from the JVM.
    """
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    scala_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris)
    java_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_seq)
    uri_rdd = spark._jsc.parallelize(java_list, len(uris) // _PATHS_PER_TASK + 1).rdd()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    jdf = spark._jsparkSession.createDataset(uri_rdd, string_encoder).toDF()
    return DataFrame(jdf, spark).toDF("uri")


def may_overlap(spark: SparkSession, pattern: str, folder: str) -> bool:
    """Return whether ``pattern`` could match ``folder`` or one of its descendants or ancestors."""
    segments = qualify_path(spark, folder).split("/")
    glob_cls = _get_hadoop_class(spark, "GlobPattern")
    return any(
        all(
            glob_cls(part).matches(segment)
            for part, segment in zip(glob.split("/"), segments)
        )
        for glob in expand_glob_alternatives(spark, qualify_path(spark, pattern))
    )


def find_last_marked_folder(
    spark: SparkSession, parent: str, pattern: str, marker: str
) -> str | None:
    """Return the name of the last matching subfolder (by name) with a ``marker`` file, if any."""
    fs, hadoop_path = _resolve_path(spark, join(escape_glob(parent), pattern, marker))
    matches = fs.globStatus(hadoop_path)
    return (
        matches[len(matches) - 1].getPath().getParent().getName() if matches else None
    )


def starts_with(spark: SparkSession, path: str, start: bytes) -> bool:
    """Return whether the file at ``path`` begins with the byte prefix ``start``."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(len(start))) == start
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON marker file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create a JSON marker file atomically, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
    _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, sort_keys=True).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Reject equal or nested paths, because overwriting one would destroy another."""
    folders = [qualify_path(spark, path) + "/" for path in paths]
    for outer, inner in permutations(folders, 2):
        if inner.startswith(outer):
            raise ValueError(f"{inner} must lie outside {outer}")


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by ``remove()`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"wordloom-{uuid.uuid4().hex}")
        make_folder(spark, self.path)
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class ManagedFolder:
    """An output folder that can be deleted only if it did not exist when this object was created."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = qualify_path(spark, path)
        self._system, self._location = _resolve_path(spark, path)
        self._is_new = not self._system.exists(self._location)

    def remove(self) -> None:
        """Delete the folder unless it was pre-existing."""
        if self._is_new:
            self._system.delete(self._location, True)


def remove_managed_folders(
    folders: Sequence[ManagedFolder], paths_to_remove: Sequence[str]
) -> list[ManagedFolder]:
    """Remove the managed folders listed in ``paths_to_remove`` and return the rest."""
    paths = set(paths_to_remove)
    for folder in folders:
        if folder.path in paths:
            folder.remove()
    return [folder for folder in folders if folder.path not in paths]


def _glob(spark: SparkSession, pattern: str, names: str) -> Sequence[Any]:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return (
        fs.globStatus(hadoop_path, _get_hadoop_class(spark, "GlobFilter")(names)) or ()
    )


def _get_hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
