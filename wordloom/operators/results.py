"""Search result enrichment: facets, snippets and related terms for query refinement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.functions.weights import RANKING_PRECISION
from wordloom.operators.search import match_terms
from wordloom.operators.weights import document_frequency
from wordloom.scaling.joins import skew_join, join_broadcasting_hot_keys
from wordloom.scaling.ranking import top_k
from wordloom.scaling.scratch import materialize


def count_facets(scores: DataFrame, facets: DataFrame) -> DataFrame:
    """Compute ``n_files, best_score, mean_score`` per query and combination of facet values.

    ``facets`` has one row per ``doc_id``; each of its other columns is a facet.
    """
    facet_cols = [name for name in facets.columns if name != "doc_id"]
    return (
        skew_join(scores, facets, "doc_id", spread_by="query_id")
        .groupBy("query_id", *facet_cols)
        .agg(
            F.count("*").alias("n_files"),
            F.max("score").alias("best_score"),
            F.avg("score").alias("mean_score"),
        )
    )


def with_snippets(hits: DataFrame, corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``line_offset, text, n_terms`` from each hit's first line with the most query terms.

    Only the documents in ``hits`` are re-tokenised, and the text is joined back only for the
    selected lines.
    """
    hits = materialize(hits)
    hit_terms = materialize(hits.select("query_id", "doc_id").join(terms, "query_id"))
    lines = skew_join(
        corpus, hits, "doc_id", "left_semi", spread_by="line_offset", reused=True
    )
    line_terms = lines.select(
        "doc_id",
        "line_offset",
        F.explode(F.array_distinct(text.terms("text"))).alias("term"),
    )
    matches = skew_join(
        line_terms,
        hit_terms,
        ["doc_id", "term"],
        spread_by="line_offset",
        spread_right_by="query_id",
    )
    match_counts = matches.groupBy("query_id", "doc_id", "line_offset").agg(
        F.count("*").alias("n_terms")
    )
    best_lines = top_k(
        match_counts, ["query_id", "doc_id"], "n_terms", "line_offset", 1
    ).drop("rank")
    hits_with_offsets = materialize(hits.join(best_lines, ["query_id", "doc_id"]))
    return skew_join(
        lines,
        hits_with_offsets,
        ["doc_id", "line_offset"],
        spread_by=(),
        spread_right_by="query_id",
    )


def related_terms(counts: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(query_id, term, n_both, dice, rank)`` for each query's top co-occurring terms.

    ``dice`` is the Dice coefficient between the documents that match the query and those that
    contain the term; ``n_both`` is the size of their intersection. Query terms are excluded.

    A first pass over the most common terms sets a score threshold for each query. Terms too rare
    to reach it even if all their documents matched are pruned before counting, which skips most
    of the vocabulary without changing the result.
    """
    doc_terms = materialize(counts.select("term", "doc_id"))
    frequencies = materialize(document_frequency(doc_terms))
    matches = materialize(
        match_terms(doc_terms, terms).select("query_id", "doc_id").distinct()
    )
    match_counts = materialize(
        matches.groupBy("query_id").agg(F.count("*").alias("n_matches"))
    )

    def rank_candidates(candidates: DataFrame, thresholds: DataFrame) -> DataFrame:
        scored = (
            _prune_candidate_pairs(doc_terms, candidates, matches, thresholds)
            .where(
                _dice_coefficient(F.least("n_matches", "df"))
                >= F.col("bar") - RANKING_PRECISION
            )
            .groupBy("query_id", "term", "n_matches", "df")
            .agg(F.count("*").alias("n_both"))
            .select(
                "query_id",
                "term",
                "n_both",
                _dice_coefficient(F.col("n_both")).alias("dice"),
            )
            .join(terms, ["query_id", "term"], "left_anti")
        )
        return top_k(scored, "query_id", "dice", "term", k)

    common_terms = materialize(frequencies.orderBy(F.desc("df"), "term").limit(2 * k))
    first_pass = rank_candidates(
        common_terms, match_counts.withColumn("bar", F.lit(0.0))
    )
    kth_scores = first_pass.where(F.col("rank") == k).select(
        "query_id", F.col("dice").alias("bar")
    )
    thresholds = materialize(
        match_counts.join(kth_scores, "query_id", "left").fillna(0.0, ["bar"])
    )
    return rank_candidates(frequencies, thresholds)


def _prune_candidate_pairs(
    doc_terms: DataFrame,
    frequencies: DataFrame,
    matches: DataFrame,
    thresholds: DataFrame,
) -> DataFrame:
    """Join each query's matching documents to their terms that could reach the query's threshold.

    Only terms whose ``df`` lies within a certain range can reach it. The log2 bucket of ``df`` is
    part of the join key, so pairs outside that range are never generated.
    """
    threshold = F.greatest(F.col("bar") - 2 * RANKING_PRECISION, F.lit(0.0))
    min_tier = F.floor(
        F.log2(F.greatest(threshold * F.col("n_matches") / (2 - threshold), F.lit(1.0)))
    )
    tiered = frequencies.withColumn("tier", F.floor(F.log2("df")))
    max_tier = F.lit(tiered.agg(F.max("tier")).first()[0] or 0)
    candidates = materialize(
        tiered.where(F.col("tier") >= thresholds.agg(F.min(min_tier)).scalar())
    )
    postings = join_broadcasting_hot_keys(
        doc_terms, candidates, "term", "df", spread_by="doc_id", reused=True
    )
    matches_with_threshold = skew_join(
        matches, thresholds, "query_id", spread_by="doc_id", reused=True
    )
    match_tiers = matches_with_threshold.withColumn(
        "tier", F.explode(F.sequence(min_tier, max_tier))
    )
    return skew_join(
        postings,
        match_tiers,
        ["doc_id", "tier"],
        spread_by="term",
        spread_right_by="query_id",
    )


def _dice_coefficient(n_both: Column) -> Column:
    return 2 * n_both / (F.col("n_matches") + F.col("df"))
