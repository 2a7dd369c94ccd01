"""Shared helpers for the predefined queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from wordloom.operators.search import extract_query_terms
from wordloom.operators.weights import build_index, doc_word_count, with_tfidf
from wordloom.scaling.scratch import new_scratch_path
from wordloom.sources.tables import read_table, write_table
from wordloom.sources.warehouse import Warehouse

# Default query text for single-query searches.
DEFAULT_QUERY = "Ul brathel, DORÉVI brathel!"


def select_with_file_name(table: DataFrame, *columns: Column | str) -> DataFrame:
    """Rename ``doc_id`` to ``file_name`` to match the warehouse schema, then select ``columns``."""
    return table.withColumnRenamed("doc_id", "file_name").select(*columns)


def build_full_index(warehouse: Warehouse) -> DataFrame:
    """Build the full corpus index for a query that reads it only once."""
    return with_tfidf(doc_word_count(warehouse.corpus), warehouse.n_docs)


def build_saved_query_index(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Build an index restricted to the saved queries' terms and return ``(index, query_terms)``."""
    query_terms = extract_query_terms(warehouse.saved_queries)
    return (
        build_index(warehouse.corpus, warehouse.n_docs, only_terms=query_terms),
        query_terms,
    )


def write_and_reload(
    table: DataFrame,
    folder: str | None,
    writer: Callable[[DataFrame, str], None] = write_table,
) -> DataFrame:
    """Overwrite the table in ``folder`` (a scratch folder by default) and read it back."""
    folder = folder or new_scratch_path(table.sparkSession, "result")
    writer(table, folder)
    return read_table(table.sparkSession, folder)
