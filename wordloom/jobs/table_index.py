"""Build, import and search indexes stored as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import filesystem
from wordloom.jobs.stored_index import open_index
from wordloom.operators.archives import get_latest_records
from wordloom.operators.search import search_batch
from wordloom.operators.tokens import extract_distinct_terms
from wordloom.operators.weights import tfidf
from wordloom.scaling.scratch import scratch_scope
from wordloom.sources.folders import require_no_path_overlap
from wordloom.sources.records import get_invalid_records
from wordloom.sources.tables import write_by_term, write_table


def index_table(
    table: DataFrame,
    index_folder: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_docs: int | None = None,
) -> None:
    """Write the TF-IDF index of any table with id and text columns, preserving the id's type."""
    corpus = table.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    with scratch_scope(table.sparkSession):
        write_by_term(tfidf(corpus, n_docs), index_folder)


def run_search_batch(
    spark: SparkSession,
    index_folder: str,
    queries: DataFrame,
    output_folder: str,
    decompress: bool | None = None,
) -> None:
    """Run ``(query_id, text)`` queries against a stored index and write all matches."""
    require_no_path_overlap(spark, index_folder, output_folder)
    with scratch_scope(spark):
        terms = extract_distinct_terms(queries)
        index = open_index(spark, index_folder, for_terms=terms, decompress=decompress)
        write_table(search_batch(index, queries), output_folder)


def import_index(archive: DataFrame, index_folder: str, rejects_folder: str) -> None:
    """Convert a text index to a typed table, writing invalid records to ``rejects_folder``.

    Records are deduplicated by term and document, keeping the last one.
    """
    filesystem.require_disjoint_paths(
        archive.sparkSession, index_folder, rejects_folder
    )
    write_table(get_invalid_records(archive), rejects_folder)
    write_by_term(get_latest_records(archive, "tfidf"), index_folder)
