"""Boolean and prefix search using the ``+required``, ``-excluded`` and ``prefix*`` operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.operators.search import match_terms
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize


def parse_boolean_queries(queries: DataFrame) -> DataFrame:
    """Return ``(query_id, term, required, excluded, n_required)`` for each distinct query term.

    Queries are split into clauses on spaces and tabs. A leading operator applies to every term in
    its clause, so ``+re-use`` requires both ``re`` and ``use``.
    """
    clauses = queries.select(
        "query_id", F.explode(F.split("text", "[ \t]+")).alias("piece")
    )
    terms = (
        clauses.select(
            "query_id", "piece", F.explode(text.terms("piece")).alias("term")
        )
        .groupBy("query_id", "term")
        .agg(
            F.bool_or(F.col("piece").startswith("+")).alias("required"),
            F.bool_or(F.col("piece").startswith("-")).alias("excluded"),
        )
    )
    n_required = F.count_if("required").over(Window.partitionBy("query_id"))
    return materialize(terms.withColumn("n_required", n_required))


def boolean_search(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, score)`` for the output of ``parse_boolean_queries``.

    A document matches if it contains all required terms, no excluded terms and at least one query
    term.
    """
    is_match = (F.count_if("required") == F.max("n_required")) & ~F.bool_or("excluded")
    return (
        match_terms(index, terms)
        .groupBy("query_id", "doc_id")
        .agg(F.sum("tfidf").alias("score"), is_match.alias("allowed"))
        .where("allowed")
        .drop("allowed")
    )


def expand_prefixes(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Expand queries that contain a wildcard term into ``(query_id, term)`` rows.

    ``word*`` expands to every ``vocabulary`` term that starts with ``word``; other terms are kept
    unchanged. Vocabulary terms are truncated to each distinct prefix length, which makes the
    expansion an equi-join.
    """
    wildcard_queries = queries.where(F.size(text.extract_wildcard_terms("text")) > 0)
    distinct_prefixes = F.array_distinct(text.extract_wildcard_terms("text"))
    prefixes = materialize(
        wildcard_queries.select(
            "query_id", F.explode(distinct_prefixes).alias("prefix")
        )
    )
    prefix_lengths = prefixes.agg(F.collect_set(F.length("prefix"))).scalar()
    vocabulary_prefixes = (
        vocabulary.select("term", prefix_lengths.alias("lengths"))
        .select("term", F.explode_outer("lengths").alias("length"))
        .where(F.col("length") < F.length("term"))
        .select("term", F.left("term", "length").alias("prefix"))
    )
    expanded_terms = skew_join(
        vocabulary_prefixes,
        prefixes,
        "prefix",
        spread_by="term",
        spread_right_by="query_id",
    )
    query_terms = wildcard_queries.select(
        "query_id", F.explode(text.terms("text")).alias("term")
    )
    return materialize(
        query_terms.unionByName(expanded_terms.drop("prefix")).distinct()
    )


def prefix_search(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``(query_id, doc_id, n_terms, score)`` for the output of ``expand_prefixes``."""
    return (
        match_terms(index, terms)
        .groupBy("query_id", "doc_id")
        .agg(F.count("*").alias("n_terms"), F.sum("tfidf").alias("score"))
    )
