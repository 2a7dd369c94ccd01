"""Read the Parquet tables used by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom import filesystem


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, treating glob characters in ``path`` as literals."""
    return spark.read.parquet(filesystem.escape_glob(path))
