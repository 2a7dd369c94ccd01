"""Exact corpus and vocabulary statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions import text
from wordloom.functions.dates import utc_date
from wordloom.operators.weights import inverse_document_frequency
from wordloom.scaling.joins import skew_join
from wordloom.scaling.ordering import with_row_number
from wordloom.scaling.scratch import materialize


def term_statistics(counts: DataFrame) -> DataFrame:
    """Return each term's document frequency and total count as ``(term, df, n_occurrences)``."""
    return counts.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("n").alias("n_occurrences")
    )


def term_dictionary(
    counts: DataFrame, n_docs: int, min_df: int = 2, max_df_ratio: float = 0.5
) -> DataFrame:
    """Build a ``(term, df, idf, term_id)`` dictionary, filtered by document frequency.

    A term must occur in at least ``min_df`` and at most ``max_df_ratio * n_docs`` documents. IDs
    start at 0 and are assigned in descending order of document frequency.
    """
    idf_table = inverse_document_frequency(counts, n_docs)
    filtered_terms = idf_table.where(F.col("df").between(min_df, max_df_ratio * n_docs))
    return with_row_number(filtered_terms, [F.col("df").desc(), "term"], "term_id")


def summarize_corpus(documents: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return a single row of size statistics for a corpus and the index it would produce.

    ``n_docs`` counts all ``documents``, ``n_empty`` those with no rows in ``corpus`` and
    ``n_without_terms`` those with no terms. ``n_occurrences``, ``n_postings`` and ``n_terms`` count
    the term occurrences, distinct term-document pairs and distinct terms in ``corpus``.
    """
    # explode_outer emits a null term for rows without terms, so their documents don't look empty.
    occurrences = corpus.select(
        "doc_id", F.explode_outer(text.terms("text")).alias("term")
    )
    counts = materialize(
        occurrences.groupBy("term", "doc_id").agg(F.count("*").alias("n"))
    )
    terms_per_doc = counts.groupBy("doc_id").agg(F.count("term").alias("n_terms"))
    doc_stats = documents.join(terms_per_doc, "doc_id", "left").select(
        F.lit(1).alias("n_docs"),
        F.col("n_terms").isNull().cast("int").alias("n_empty"),
        (F.coalesce("n_terms", F.lit(0)) == 0).cast("int").alias("n_without_terms"),
    )
    term_stats = term_statistics(counts.where(F.col("term").isNotNull())).select(
        "n_occurrences", F.col("df").alias("n_postings"), F.lit(1).alias("n_terms")
    )
    return _sum_by_keys([doc_stats, term_stats], keys=[])


def vocabulary_growth(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """Return monthly ``(month_start, n_files, n_postings, n_new_terms, n_terms_so_far)`` rows.

    Documents are grouped by the UTC month of ``modified_at``; months with no files are omitted.
    A term counts as new in the earliest month with a document that contains it.
    """
    doc_months = documents.select(
        "doc_id", F.trunc(utc_date("modified_at"), "MM").alias("month_start")
    )
    postings = materialize(counts.select("term", "doc_id"))
    dated_postings = skew_join(
        postings, doc_months, "doc_id", spread_by="term", reused=True
    )
    first_seen = dated_postings.groupBy("term").agg(
        F.min("month_start").alias("month_start")
    )
    metric_sources = {
        "n_files": doc_months,
        "n_postings": dated_postings,
        "n_new_terms": first_seen,
    }
    monthly_counts = _sum_by_keys(
        [
            source.select("month_start", F.lit(1).alias(metric))
            for metric, source in metric_sources.items()
        ],
        keys=["month_start"],
    )
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_terms = F.sum("n_new_terms").over(Window.orderBy("month_start"))
    return monthly_counts.withColumn("n_terms_so_far", cumulative_terms)


def _sum_by_keys(tables: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union the tables and sum all non-key columns by ``keys``, treating missing columns as 0."""
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    value_columns = [name for name in combined.columns if name not in keys]
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in value_columns
    ]
    return combined.groupBy(*keys).agg(*sum_exprs)
