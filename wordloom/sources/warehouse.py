"""Warehouse tables for a search deployment, stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.scaling.joins import skew_join
from wordloom.sources.folders import UNLIMITED_FILE_AGE_OPTIONS

SCHEMAS = {
    "corpus_files": "file_name string, owner_name string, modified_at timestamp",
    "corpus_lines": "file_name string, line_offset bigint, line string",
    "documents": "doc_id bigint, text string",
    "drop_files": "path string, modified_at timestamp, content binary",
    "file_changes": (
        "change_id bigint, file_name string, action string, changed_at timestamp, "
        "received_at timestamp, body string"
    ),
    "file_subjects": "file_name string, subject string, held_out boolean",
    "index_records": "shard string, line_offset bigint, record string",
    "judgments": "query_id bigint, file_name string, grade int, held_out boolean",
    "saved_queries": "query_id bigint, query_text string",
    "search_log": (
        "request_id bigint, user_id bigint, asked_at timestamp, received_at timestamp, "
        "query_text string"
    ),
    "tf_records": "shard string, line_offset bigint, record string",
}

# Map source columns to the standard names that operators expect: `doc_id`, `query_id` and `text`.
_OPERATOR_COLUMN_NAMES = {
    "file_name": "doc_id",
    "request_id": "query_id",
    "line": "text",
    "body": "text",
    "query_text": "text",
}

# Low-order offset bits dropped to colocate nearby lines when a small corpus is repartitioned.
_OFFSET_BUCKET_BITS = 14


def read_table_stream(spark: SparkSession, name: str, input_folder: str) -> DataFrame:
    """Stream new rows of table ``name`` from Parquet files arriving in ``input_folder``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    return _with_operator_column_names(
        reader.parquet(filesystem.escape_glob(input_folder))
    )


class Warehouse:
    """Reads the tables in a folder and renames their columns to match what operators expect."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table defined in ``SCHEMAS``."""
        path = filesystem.escape_glob(filesystem.join(self.folder, f"{name}.parquet"))
        return _with_operator_column_names(
            self.spark.read.schema(SCHEMAS[name]).parquet(path)
        )

    @cached_property
    def files(self) -> DataFrame:
        """File metadata as ``(doc_id, owner_name, modified_at)``, including files with no text."""
        return self.table("corpus_files")

    @cached_property
    def n_docs(self) -> int:
        """The number of files, including files with no text."""
        return self.files.count()

    @cached_property
    def corpus(self) -> DataFrame:
        """All corpus lines as ``(doc_id, line_offset, text)``."""
        return self._on_all_cores(
            self.table("corpus_lines"), "doc_id", _line_offset_bucket()
        )

    @cached_property
    def listed_corpus(self) -> DataFrame:
        """``corpus`` filtered to lines whose ``doc_id`` exists in ``files``."""
        doc_ids = self.files.select("doc_id")
        return skew_join(
            self.corpus, doc_ids, "doc_id", "left_semi", spread_by="line_offset"
        )

    @cached_property
    def documents(self) -> DataFrame:
        """A separate corpus with one ``(doc_id, text)`` row per document."""
        return self._on_all_cores(self.table("documents"), "doc_id")

    @cached_property
    def saved_queries(self) -> DataFrame:
        """Users' saved queries as ``(query_id, text)``."""
        return self.table("saved_queries")

    @cached_property
    def requests(self) -> DataFrame:
        """The deduplicated search log as ``(query_id, user_id, asked_at, text)``."""
        return self.table("search_log").drop("received_at").distinct()

    def archive(self, name: str) -> DataFrame:
        """Read ``tf_records`` or ``index_records`` as ``(shard, line_offset, record)``."""
        return self._on_all_cores(self.table(name), "shard", _line_offset_bucket())

    def _on_all_cores(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Repartition by ``keys`` only if the table has too few row groups for good parallelism."""
        parallelism = self.spark.sparkContext.defaultParallelism
        n_partitions = df.rdd.getNumPartitions()
        if parallelism / 2 < n_partitions <= 2 * parallelism:
            # Input splits are byte ranges, so splits within a single row group can be empty.
            n_partitions = df.select(F.spark_partition_id()).distinct().count()
        return (
            df if n_partitions > parallelism / 2 else df.repartition(parallelism, *keys)
        )


def _with_operator_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(_OPERATOR_COLUMN_NAMES.get(name, name) for name in df.columns))


def _line_offset_bucket() -> Column:
    return F.shiftright("line_offset", _OFFSET_BUCKET_BITS)
