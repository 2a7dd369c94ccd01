"""Semantic search using a similarity thesaurus (Qiu and Frei, 1993).

Each term is represented as a vector over documents, so terms that occur in the same documents are
similar. A query vector is the sum of its term vectors, so expansion terms must be similar to the
query as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.search import top_k_per_query, match_terms, score_terms
from wordloom.operators.vectors import unit_vectors
from wordloom.operators.weights import corpus_size
from wordloom.scaling.joins import skew_join, join_in_slices, join_broadcasting_hot_keys
from wordloom.scaling.ranking import top_k
from wordloom.scaling.scratch import materialize

N_SIMILAR = 60
MIN_SIMILARITY = 0.05


def find_similar_terms(
    vectors: DataFrame,
    terms: DataFrame,
    k: int | None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``(query_id, term, similarity)`` for the ``k`` terms most similar to each query.

    The query's own terms are excluded, and ``k=None`` removes the limit. ``vectors`` is the output
    of ``unit_vectors``. Cosine similarities below ``min_similarity`` are dropped as noise.
    ``similarity`` is the cosine, down-weighted if it is based on few documents or if the term is
    common (such as a stop word). Common terms are also down-weighted within the query.
    """
    doc_fraction = F.count("*") / (corpus_size(vectors).first().n_docs + 1)
    term_stats = materialize(
        vectors.groupBy("term").agg(
            F.count("*").alias("df"),
            F.expr("sqrt(sum(weight * weight)) AS length"),
            F.expr("sum(weight) / sqrt(sum(weight * weight)) AS all_parts"),
            ((1 - doc_fraction) ** 2).alias("focus"),
        )
    )

    def build_term_vectors(selected_stats: DataFrame) -> DataFrame:
        return join_broadcasting_hot_keys(
            vectors,
            materialize(selected_stats),
            "term",
            "df",
            spread_by="doc_id",
            reused=True,
        ).selectExpr("term", "doc_id", "weight / length AS part", "all_parts", "focus")

    term_vectors = build_term_vectors(
        term_stats.join(terms.select("term").distinct(), "term")
    )
    query_vectors = materialize(
        score_terms(term_vectors, terms, F.col("part") * F.col("focus"))
    )
    query_stats = materialize(
        query_vectors.groupBy("query_id").agg(
            F.expr("sqrt(sum(score * score)) AS norm"),
            F.expr("max(score) / sqrt(sum(score * score)) AS largest_part"),
        )
    )
    query_vectors = skew_join(
        query_vectors, query_stats, "query_id", spread_by="doc_id", reused=True
    )

    # Shuffle only the columns the aggregation needs. The upper bound is safe to round up, which
    # makes it compress well.
    candidates = build_term_vectors(
        _prune_candidate_terms(term_stats, query_stats, min_similarity)
    ).selectExpr("term", "doc_id", "part", "ceil(8 * all_parts) AS eighths")
    cosines = materialize(
        join_in_slices(candidates, query_vectors, "doc_id", slice_by="term")
        .where(F.col("eighths") / 8 * F.col("largest_part") >= min_similarity)
        .groupBy("query_id", "term")
        .agg(
            F.expr("sum(part * score / norm) AS cosine"), F.count("*").alias("n_shared")
        )
        .where(F.col("cosine") >= min_similarity)
        .join(terms, ["query_id", "term"], "left_anti")
    )
    similarity = "cosine * focus * n_shared / (n_shared + 2) AS similarity"
    with_focus = skew_join(
        cosines, term_stats.select("term", "focus"), "term", spread_by="query_id"
    )
    similarities = with_focus.selectExpr("query_id", "term", similarity)
    if k is None:
        return similarities
    return top_k(similarities, "query_id", "similarity", "term", k).drop("rank")


def semantic_search(
    index: DataFrame,
    terms: DataFrame,
    k: int = 10,
    n_similar: int | None = N_SIMILAR,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each query's top ``k`` documents among those that contain none of its terms.

    The output is ``(query_id, doc_id, rank, score, via_term)``. A document's score is the sum of
    weight times similarity over the query's ``n_similar`` most similar terms. ``via_term`` is the
    term that contributes the most. With ``n_similar=None`` and ``min_similarity=0``, every term
    that co-occurs with a query term is used.
    """
    hit_key = ["query_id", "doc_id"]
    contribution = F.col("weight") * F.col("similarity")
    vectors = materialize(unit_vectors(index).select("term", "doc_id", "weight"))
    similar_terms = materialize(
        find_similar_terms(vectors, terms, n_similar, min_similarity)
    )
    # The original query terms get a null similarity, which flags the documents to exclude.
    expanded_terms = similar_terms.unionByName(terms, allowMissingColumns=True)
    zero_weight = index.where(F.col("tfidf") == 0).select("term", "doc_id")
    scores = (
        match_terms(
            vectors.unionByName(zero_weight, allowMissingColumns=True), expanded_terms
        )
        .groupBy(*hit_key)
        .agg(
            F.sum(contribution).alias("score"),
            F.bool_or(F.isnull("similarity")).alias("is_literal"),
        )
        .where("score > 0 AND NOT is_literal")
    )
    hits = top_k_per_query(scores, k).join(similar_terms, "query_id")
    matches = skew_join(
        vectors,
        materialize(hits),
        ["term", "doc_id"],
        spread_by=(),
        spread_right_by="query_id",
    )
    top_terms = top_k(
        matches.withColumn("added", contribution),
        hit_key,
        "added",
        "term",
        1,
        name="order",
    )
    return top_terms.select(*hit_key, "rank", "score", F.col("term").alias("via_term"))


def _prune_candidate_terms(
    term_stats: DataFrame, query_stats: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep only the terms that could reach ``min_similarity`` for some query.

    The cosine is bounded by the sum of the term's normalized components times the query's largest
    normalized component. In a large corpus, few terms pass this filter.
    """
    max_component = query_stats.agg(F.max("largest_part")).scalar()
    return term_stats.where(F.col("all_parts") * max_component >= min_similarity)
