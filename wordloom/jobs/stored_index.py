"""Open a stored index for search, regardless of which job wrote it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom import filesystem
from wordloom.jobs.live_index import LiveIndex
from wordloom.operators.archives import get_latest_records
from wordloom.sources.folders import list_selected_folders
from wordloom.sources.outputs import require_complete
from wordloom.sources.records import read_archive, read_index

_PARQUET_PART_GLOB = "part-*.parquet"


def open_index(
    spark: SparkSession,
    path: str,
    lowercase_doc_id: bool = False,
    allow_missing_marker: bool = False,
    for_terms: DataFrame | None = None,
    decompress: bool | None = None,
) -> DataFrame:
    """Read ``(term, doc_id, tfidf)`` from a live index, a typed table or text records.

    For tables and text records, ``path`` may also be a part file or a glob. For text records,
    ``lowercase_doc_id`` lowercases document ids and ``decompress`` decompresses the part files.
    Incomplete output is rejected; set ``allow_missing_marker`` for a folder copied without its
    success marker. ``for_terms`` lets a live index skip computing weights for all other terms.
    """
    live_index = LiveIndex(spark, path)
    if live_index.exists():
        return live_index.weights(for_terms)
    table = _try_read_typed_table(spark, path, allow_missing_marker)
    return (
        read_index(spark, path, lowercase_doc_id, decompress)
        if table is None
        else table
    )


def open_deduplicated_index(
    spark: SparkSession,
    path: str,
    allow_missing_marker: bool = False,
    decompress: bool | None = None,
) -> DataFrame:
    """Read an index like ``open_index``, keeping the last text record per term and document."""
    live_index = LiveIndex(spark, path)
    table = (
        live_index.weights()
        if live_index.exists()
        else _try_read_typed_table(spark, path, allow_missing_marker)
    )
    if table is None:
        table = get_latest_records(read_archive(spark, path, decompress), "tfidf")
    return table.select("term", "doc_id", "tfidf")


def _try_read_typed_table(
    spark: SparkSession, path: str, allow_missing_marker: bool
) -> DataFrame | None:
    """Reject incomplete output, then read ``path`` as Parquet, or return None if it is text."""
    folders = list_selected_folders(spark, path)
    for folder in () if allow_missing_marker else folders:
        require_complete(spark, folder)
    pattern = filesystem.escape_glob(path) if filesystem.exists(spark, path) else path
    part_file_counts = (
        filesystem.count_glob_matches(spark, folder, _PARQUET_PART_GLOB)
        for folder in folders
    )
    if any(part_file_counts) or filesystem.count_files(
        spark, pattern, _PARQUET_PART_GLOB
    ):
        return spark.read.parquet(pattern)
    return None
