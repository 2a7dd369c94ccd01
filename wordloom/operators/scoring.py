"""Alternative ranking methods: cosine similarity, BM25 and pseudo-relevance feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.lists import collect_ordered
from wordloom.functions.weights import bm25
from wordloom.operators.search import top_k_per_query, score_terms
from wordloom.operators.vectors import document_norms, unit_vectors
from wordloom.operators.weights import (
    doc_word_count,
    document_frequency,
    weight_terms,
    with_tf,
)
from wordloom.scaling.joins import skew_join
from wordloom.scaling.ranking import top_k
from wordloom.scaling.scratch import materialize


def cosine_search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return ``(query_id, doc_id, score, rank)`` ranked by query-document cosine similarity.

    Queries are weighted like documents, using the corpus ``idf``, which ``index`` must include.
    Out-of-vocabulary query terms are dropped.
    """
    query_tf = materialize(
        with_tf(doc_word_count(queries.withColumnRenamed("query_id", "doc_id")))
    )
    postings = skew_join(
        index, query_tf, "term", "left_semi", spread_by="doc_id", reused=True
    )
    query_weights = weight_terms(
        query_tf, postings.select("term", "df", "idf").distinct()
    )
    norm = F.sqrt(
        F.sum(F.col("tfidf") * F.col("tfidf")).over(Window.partitionBy("doc_id"))
    )
    query_vectors = query_weights.where(F.col("tfidf") > 0).select(
        F.col("doc_id").alias("query_id"),
        "term",
        (F.col("tfidf") / norm).alias("query_weight"),
    )
    doc_vectors = unit_vectors(
        postings.select("term", "doc_id", "tfidf"), document_norms(index)
    )
    product = F.col("weight") * F.col("query_weight")
    return top_k_per_query(
        score_terms(doc_vectors, materialize(query_vectors), product), k
    )


def bm25_search(
    counts: DataFrame,
    doc_lengths: DataFrame,
    terms: DataFrame,
    n_docs: int,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return ``(query_id, doc_id, score, rank)`` ranked by BM25.

    ``counts`` and ``doc_lengths`` are the output of ``compute_counts_and_lengths``.
    """
    total_length = doc_lengths.agg(F.sum("length")).first()[0] or 1
    frequencies = materialize(document_frequency(counts))
    postings = skew_join(counts, frequencies, "term", spread_by="doc_id", reused=True)
    postings = skew_join(postings, doc_lengths, "doc_id", spread_by="term")
    relative_length = F.col("length") * (n_docs / total_length)
    weight = bm25(F.col("n"), F.col("df"), relative_length, n_docs, k1, b)
    weighted = postings.select("term", "doc_id", weight.alias("weight"))
    return top_k_per_query(score_terms(weighted, terms, "weight"), k)


def feedback_search(
    index: DataFrame,
    terms: DataFrame,
    k: int = 10,
    n_feedback_docs: int = 5,
    n_expansion_terms: int = 5,
) -> DataFrame:
    """Return ``(query_id, doc_id, score, rank, added_terms)`` after one round of query expansion.

    Each query is expanded with the ``n_expansion_terms`` highest-weighted new terms from its top
    ``n_feedback_docs`` documents and run again. ``added_terms`` is in descending weight order.
    """
    index = index.select("term", "doc_id", "tfidf")
    feedback_docs = top_k_per_query(score_terms(index, terms), n_feedback_docs).select(
        "query_id", "doc_id"
    )
    feedback_postings = skew_join(
        index,
        materialize(feedback_docs),
        "doc_id",
        spread_by="term",
        spread_right_by="query_id",
    )
    term_weights = feedback_postings.groupBy("query_id", "term").agg(
        F.sum("tfidf").alias("total")
    )
    candidates = term_weights.join(terms, ["query_id", "term"], "left_anti")
    expansion_terms = materialize(
        top_k(candidates, "query_id", "total", "term", n_expansion_terms)
    )
    expanded_queries = terms.unionByName(expansion_terms.select("query_id", "term"))
    added_terms = expansion_terms.groupBy("query_id").agg(
        collect_ordered("term", by="rank").alias("added_terms")
    )
    results = top_k_per_query(score_terms(index, expanded_queries), k).join(
        added_terms, "query_id", "left"
    )
    return results.withColumn("added_terms", F.coalesce("added_terms", F.array()))
