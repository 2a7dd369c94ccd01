"""Evaluate rankings against relevance labels and compare them with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.weights import idf, rounded_score
from wordloom.operators.search import match_terms
from wordloom.scaling.joins import skew_join
from wordloom.scaling.ranking import top_k
from wordloom.scaling.scratch import materialize


def get_max_grades(judgments: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, grade)`` with the highest grade for each graded pair."""
    graded = judgments.where(F.col("grade").isNotNull())
    return graded.groupBy("query_id", "doc_id").agg(F.max("grade").alias("grade"))


def compute_ranking_metrics(
    hits: DataFrame, grades: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``(query_id, precision, recall, ndcg)`` at ``k`` for queries with a relevant document.

    ``hits`` holds each query's documents with their ``rank``. A document is relevant if its grade
    is above 0, and the grade is used as its gain. Ungraded documents count as irrelevant.
    """
    relevant = materialize(grades.where(F.col("grade") > 0))
    dcg = F.sum(F.col("grade") / F.log2(F.col("rank") + 1))
    top_hits = hits.where(F.col("rank") <= k).select("query_id", "doc_id", "rank")
    actual = (
        relevant.join(top_hits, ["query_id", "doc_id"], "left")
        .groupBy("query_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count("rank").alias("n_found"),
            dcg.alias("gain"),
        )
    )
    ideal = top_k(relevant, "query_id", "grade", "doc_id", k).groupBy("query_id")
    return actual.join(ideal.agg(dcg.alias("ideal_gain")), "query_id").select(
        "query_id",
        (F.col("n_found") / k).alias("precision"),
        (F.col("n_found") / F.col("n_relevant")).alias("recall"),
        (F.coalesce("gain", F.lit(0.0)) / F.col("ideal_gain")).alias("ndcg"),
    )


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, old_rank, new_rank)`` for every hit in either ranking."""
    join_keys = ["query_id", "doc_id"]
    old_ranks = old.select(*join_keys, F.col("rank").alias("old_rank"))
    return old_ranks.join(
        new.select(*join_keys, F.col("rank").alias("new_rank")), join_keys, "full"
    )


def compare_idf_division(
    index: DataFrame, terms: DataFrame, n_docs: int, k: int = 10
) -> DataFrame:
    """Compare search results with integer and floating-point division in the IDF.

    The output is ``(query_id, doc_id, score, real_score, rank, real_rank)`` for the documents in a
    query's top ``k`` under either variant. Ranks are relative to all matches and are computed by
    counting the matches that outrank each candidate, so no task needs all the matches of a query.
    ``index`` must include the ``tf`` and ``df`` columns.
    """
    real_weight = F.col("tf") * idf(F.col("df"), n_docs, integer_division=False)
    matches = materialize(
        match_terms(index, terms)
        .groupBy("query_id", "doc_id")
        .agg(F.sum("tfidf").alias("score"), F.sum(real_weight).alias("real_score"))
    )
    integer_hits, real_hits = (
        top_k(matches, "query_id", score_col, "doc_id", k)
        for score_col in ("score", "real_score")
    )
    candidates = materialize(integer_hits.union(real_hits).drop("rank").distinct())
    all_matches = matches.toDF("query_id", "rival", "rival_score", "rival_real_score")
    return (
        skew_join(all_matches, candidates, "query_id", spread_by="rival")
        .groupBy(*candidates.columns)
        .agg(_rank_by("score").alias("rank"), _rank_by("real_score").alias("real_rank"))
    )


def _rank_by(score_col: str) -> Column:
    score = rounded_score(score_col)
    other = rounded_score(f"rival_{score_col}")
    return 1 + F.count_if(
        (other > score) | ((other == score) & (F.col("rival") < F.col("doc_id")))
    )
