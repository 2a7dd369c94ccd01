"""Read and write typed Parquet tables, the native format for indexes and results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom import filesystem
from wordloom.sources.outputs import create_output_writer, require_complete


def write_table(table: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write a DataFrame as Parquet without repartitioning it."""
    create_output_writer(table, folder, mode).parquet(folder)


def write_by_term(table: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write a table sorted by term to enable row group pruning for term lookups.

    Range partitioning also uses ``doc_id``, so a very common term is split across files.
    """
    write_table(table.orderBy("term", "doc_id"), folder, mode)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet table, raising an error if the write has not completed."""
    require_complete(spark, folder)
    return spark.read.parquet(filesystem.escape_glob(folder))
