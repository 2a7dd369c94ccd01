"""Keyword search: a document's score is the sum of its weights for a query's distinct terms.

A query is a set of whole words, any of which may match. Case, order, repetition and punctuation
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.scaling.joins import (
    Columns,
    to_column_list,
    fits_broadcast,
    skew_join,
    lookup_by_key,
)
from wordloom.scaling.ranking import top_k
from wordloom.scaling.scratch import materialize


def tokenize_query(spark: SparkSession, query: str) -> DataFrame:
    """Return one row per distinct ``term`` in the query."""
    return spark.sql("VALUES (0)").select(
        F.explode(text.extract_distinct_terms(F.lit(query))).alias("term")
    )


def match_postings(index: DataFrame, query: str) -> DataFrame:
    """Filter the index to the query's terms. The filter is pushed down to a stored index's scan."""
    terms = (
        index.sparkSession.sql("VALUES (0)")
        .select(text.extract_distinct_terms(F.lit(query)))
        .first()[0]
    )
    return index.where(text.is_one_of("term", terms))


def search(index: DataFrame, query: str) -> DataFrame:
    """Return ``(doc_id, score)`` for every document matching the query, in no particular order."""
    return (
        match_postings(index, query)
        .groupBy("doc_id")
        .agg(F.sum("tfidf").alias("score"))
    )


def explain_search(index: DataFrame, query: str) -> DataFrame:
    """Return matching postings with their ``share`` of the document score (null if it is 0)."""
    score = F.expr("sum(tfidf) OVER (PARTITION BY doc_id)")
    return match_postings(index, query).withColumn(
        "share", F.try_divide("tfidf", score)
    )


def search_batch(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, score)`` for every match of every query in ``queries``."""
    terms = extract_query_terms(queries)
    return score_terms(lookup_postings(index, terms), terms)


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return distinct ``(query_id, term)`` rows, materialized because searches reuse them."""
    return materialize(
        queries.select(
            "query_id", F.explode(text.extract_distinct_terms("text")).alias("term")
        )
    )


def lookup_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the rows of a stored index whose term is in ``terms``."""
    return lookup_by_key(index, terms, "term", spread_by="doc_id", reused=True)


def match_terms(index: DataFrame, terms: DataFrame, also_on: Columns = ()) -> DataFrame:
    """Join the index to ``terms`` on ``term`` and ``also_on``, for aggregation by document.

    When the queries can be broadcast, the matching postings are repartitioned by document once,
    before the join fans them out. Aggregating by query and document then needs no further shuffle.
    """
    join_keys = ["term", *to_column_list(also_on)]
    if not fits_broadcast(terms):
        return skew_join(
            index, terms, join_keys, spread_by="doc_id", spread_right_by="query_id"
        )
    postings = index.join(F.broadcast(terms), join_keys, "left_semi")
    return postings.repartition("doc_id").join(F.broadcast(terms), join_keys)


def score_terms(
    index: DataFrame, terms: DataFrame, weight: Column | str = "tfidf"
) -> DataFrame:
    """Return ``(query_id, doc_id, score)``, summing ``weight`` over the matching terms."""
    return (
        match_terms(index, terms)
        .groupBy("query_id", "doc_id")
        .agg(F.sum(weight).alias("score"))
    )


def top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` documents with their ``rank``, breaking ties by ``doc_id``."""
    return top_k(scores, "query_id", "score", "doc_id", k)


def ranked_search(index: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(query_id, doc_id, score, rank, n_matches)``: top hits and the total match count."""
    scores = score_terms(index, terms)
    # Counting ``score`` keeps both branches identical up to the shuffle, so Spark can reuse it.
    match_counts = scores.groupBy("query_id").agg(F.count("score").alias("n_matches"))
    return top_k_per_query(scores, k).join(match_counts, "query_id")
