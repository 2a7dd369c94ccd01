"""Search log analytics: document exposure, out-of-vocabulary terms and autocomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.operators.top_matches import DistinctQueries, search_top_k
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize


def compute_exposure(
    postings: DataFrame, queries: DistinctQueries, documents: DataFrame, k: int = 10
) -> DataFrame:
    """Count the requests that rank each document in the top ``k`` and in first place.

    Returns ``(doc_id, n_shown, n_first)`` for every row of ``documents``, even if never shown.
    """
    request_counts = queries.requests.groupBy("query_id").agg(
        F.count("*").alias("n_requests")
    )
    impressions = (
        search_top_k(postings, queries.terms, k)
        .join(request_counts, "query_id")
        .groupBy("doc_id")
        .agg(
            F.sum("n_requests").alias("n_shown"),
            F.sum(F.when(F.col("rank") == 1, F.col("n_requests"))).alias("n_first"),
        )
    )
    exposure = documents.select("doc_id").join(impressions, "doc_id", "left")
    return exposure.fillna(0, ["n_shown", "n_first"])


def extract_request_terms(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, with an ``is_known`` vocabulary flag.

    A request without terms keeps one row, with a null ``term`` and ``is_known`` set to false.
    """
    passthrough_cols = [name for name in requests.columns if name != "text"]
    request_terms = requests.select(
        *passthrough_cols,
        F.explode_outer(text.extract_distinct_terms("text")).alias("term"),
    )
    known_terms = materialize(vocabulary.select("term", F.lit(True).alias("is_known")))
    flagged = skew_join(
        request_terms, known_terms, "term", "left", spread_by="query_id"
    )
    return flagged.fillna(False, ["is_known"])


def find_unknown_terms(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(term, n_requests, n_users, n_unanswered, last_asked_at)`` for unindexed terms.

    ``n_unanswered`` counts the term's requests that contain no known terms.
    """
    is_answered = F.bool_or("is_known").over(Window.partitionBy("query_id"))
    return (
        extract_request_terms(requests, vocabulary)
        .withColumn("is_answered", is_answered)
        .where(F.col("term").isNotNull() & ~F.col("is_known"))
        .groupBy("term")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_if(~F.col("is_answered")).alias("n_unanswered"),
            F.max("asked_at").alias("last_asked_at"),
        )
    )


def count_requests_per_term(requests: DataFrame) -> DataFrame:
    """Return ``(term, n_requests)`` with the number of requests that contain each term."""
    request_terms = requests.select(
        F.explode(text.extract_distinct_terms("text")).alias("term")
    )
    return request_terms.groupBy("term").agg(F.count("*").alias("n_requests"))


def build_completions(
    request_counts: DataFrame, frequencies: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``(prefix, rank, term, n_requests, df)``: the most searched indexed terms per prefix.

    Ties go to the higher document frequency. Each partition keeps its local top ``k`` per prefix
    before the shuffle, which avoids skew on single-letter prefixes.
    """
    prefix_lengths = F.explode(F.sequence(F.lit(1), F.length("term"))).alias("length")
    candidates = request_counts.join(frequencies, "term").select("*", prefix_lengths)
    rank_window = Window.partitionBy("prefix").orderBy(
        F.desc("n_requests"), F.desc("df"), "term"
    )
    return (
        candidates.withColumn("prefix", F.left("term", "length"))
        .select(
            "prefix",
            F.row_number().over(rank_window).alias("rank"),
            "term",
            "n_requests",
            "df",
        )
        .where(F.col("rank") <= k)
    )
