"""Overwrite job output safely and detect partial output left by failed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wordloom import filesystem

SUCCESS_MARKER = "_SUCCESS"

# Expected output entries other than marker files: part files, or one partition per collection.
_OUTPUT_ENTRIES_GLOB = "{part-*,collection=*}"


class IncompleteOutputError(RuntimeError):
    """Raised when reading the output folder of a job that has not completed."""


def create_output_writer(df: DataFrame, folder: str, mode: str) -> DataFrameWriter:
    """Return a writer for ``folder`` that writes a success marker regardless of cluster defaults.

    In overwrite mode, raise if the folder contains anything other than previous job output, so
    that a mistyped path cannot cause data loss.
    """
    spark = df.sparkSession
    n_visible = (
        filesystem.count_glob_matches(spark, folder, "[^_.]*")
        if mode == "overwrite"
        else 0
    )
    if n_visible and n_visible > filesystem.count_glob_matches(
        spark, folder, _OUTPUT_ENTRIES_GLOB
    ):
        raise ValueError(f"{folder} holds files that are not the output of a job")
    return df.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed job."""
    return filesystem.exists(spark, filesystem.join(folder, SUCCESS_MARKER))


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` has no success marker, since it may contain partial output."""
    if not is_complete(spark, folder):
        raise IncompleteOutputError(
            f"{folder} is missing or incomplete: no {SUCCESS_MARKER} file"
        )
