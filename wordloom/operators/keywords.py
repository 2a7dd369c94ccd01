"""Extract the keywords that best describe a document or a group of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.scaling.joins import skew_join
from wordloom.scaling.ranking import top_k


def extract_document_keywords(index: DataFrame, k: int = 10) -> DataFrame:
    """Return each document's top ``k`` index rows by TF-IDF, with their ``rank``."""
    return top_k(index, "doc_id", "tfidf", "term", k)


def extract_group_keywords(
    index: DataFrame, documents: DataFrame, group_col: str, k: int = 20
) -> DataFrame:
    """Return each group's top ``k`` terms by total TF-IDF.

    The output is ``(group_col, term, total_weight, n_files, rank)``. ``documents`` maps each
    ``doc_id`` to its ``group_col`` value; nulls form their own group.
    """
    totals = (
        skew_join(
            index, documents.select("doc_id", group_col), "doc_id", spread_by="term"
        )
        .groupBy(group_col, "term")
        .agg(F.sum("tfidf").alias("total_weight"), F.count("*").alias("n_files"))
    )
    return top_k(totals, group_col, "total_weight", "term", k)
