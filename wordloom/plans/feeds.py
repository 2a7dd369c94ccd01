"""Factory functions that configure streaming jobs for a warehouse.

Each takes a state folder, writes any initial state the job needs before its first batch, and reuses
that state when the job is resumed.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from wordloom import filesystem
from wordloom.operators.tokens import extract_distinct_terms
from wordloom.plans.common import build_full_index
from wordloom.scaling.scratch import scratch_scope
from wordloom.sources.outputs import is_complete
from wordloom.sources.tables import read_table, write_by_term, write_table
from wordloom.sources.warehouse import Warehouse, read_table_stream
from wordloom.streaming.indexing import ChangeFeed, WordCounts
from wordloom.streaming.job import StreamJob
from wordloom.streaming.search import QueryAnswers, QueryAlerts
from wordloom.streaming.usage import SearchSessions, TrendingTerms


class Feed(NamedTuple):
    """A streaming job and the warehouse table whose new rows it consumes."""

    table: str
    job: StreamJob

    def source(self, input_folder: str) -> DataFrame:
        """Return the job's source stream, which reads Parquet files landing in ``input_folder``."""
        return read_table_stream(self.job.spark, self.table, input_folder)


def word_counts(warehouse: Warehouse, folder: str) -> Feed:
    """Create a feed that updates per-file term counts and frequencies as lines arrive."""
    return Feed("corpus_lines", WordCounts(warehouse.spark, folder))


def change_feed(warehouse: Warehouse, folder: str) -> Feed:
    """Create a feed that applies file upserts and deletes to the index and document frequencies."""
    job = ChangeFeed(warehouse.spark, folder)
    if not job.index.exists():
        job.index.create(warehouse.files, warehouse.listed_corpus)
    return Feed("file_changes", job)


def query_alerts(warehouse: Warehouse, folder: str) -> Feed:
    """Create a feed that alerts when a new file version contains all terms of a saved query."""
    return Feed(
        "file_changes", QueryAlerts(warehouse.spark, folder, warehouse.saved_queries)
    )


def answers(warehouse: Warehouse, folder: str) -> Feed:
    """Create a feed that finds the top-ranked file for each search using a stored corpus index."""
    spark = warehouse.spark
    index_folder = filesystem.join(folder, "index")
    if not is_complete(spark, index_folder):
        with scratch_scope(spark):
            write_by_term(
                build_full_index(warehouse).select("term", "doc_id", "tfidf"),
                index_folder,
            )
    return Feed(
        "search_log", QueryAnswers(spark, folder, read_table(spark, index_folder))
    )


def trending_terms(warehouse: Warehouse, folder: str) -> Feed:
    """Create a feed that tracks each day's most searched terms against the previous day."""
    return Feed("search_log", TrendingTerms(warehouse.spark, folder))


def search_sessions(warehouse: Warehouse, folder: str) -> Feed:
    """Create a feed that sessionizes each user's searches and counts those with no results."""
    spark = warehouse.spark
    terms_folder = filesystem.join(folder, "terms")
    if not is_complete(spark, terms_folder):
        write_table(extract_distinct_terms(warehouse.corpus), terms_folder)
    return Feed(
        "search_log", SearchSessions(spark, folder, read_table(spark, terms_folder))
    )


FEEDS: dict[str, Callable[[Warehouse, str], Feed]] = {
    factory.__name__: factory
    for factory in (
        word_counts,
        change_feed,
        query_alerts,
        answers,
        trending_terms,
        search_sessions,
    )
}
