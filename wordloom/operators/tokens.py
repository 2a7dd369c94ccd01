"""Tokenise text into one row per token, term or bigram."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions import text


def tokenize(corpus: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per token, with ``term`` and 1-based in-row ``position``."""
    passthrough_cols = [name for name in corpus.columns if name != "text"]
    tokens = corpus.select(
        *passthrough_cols, F.posexplode(text.tokens("text")).alias("position", "term")
    )
    return tokens.withColumn("position", F.col("position") + 1)


def filter_terms(tokens: DataFrame) -> DataFrame:
    """Keep the tokens that belong in the index."""
    return tokens.where(text.is_term("term"))


def extract_term_occurrences(corpus: DataFrame) -> DataFrame:
    """Return ``(term, doc_id)`` per occurrence, combining ``tokenize`` and ``filter_terms``."""
    return corpus.select(F.explode(text.terms("text")).alias("term"), "doc_id")


def extract_distinct_terms(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` in the ``text`` column."""
    return texts.select(F.explode(text.terms("text")).alias("term")).distinct()


def extract_bigrams(corpus: DataFrame) -> DataFrame:
    """Return ``(doc_id, term, following)`` for each pair of adjacent terms within a row."""
    lines = corpus.select("doc_id", text.terms("text").alias("terms"))
    pairs = lines.select("doc_id", F.inline(zip_with_next(F.col("terms"))))
    return pairs.where(F.col("following").isNotNull())


def zip_with_next(terms: Column) -> Column:
    """Convert a term array to ``(term, following)`` structs; the last ``following`` is null."""
    shifted = F.slice(terms, 2, F.array_size(terms))
    return F.arrays_zip(terms, shifted).cast(
        "array<struct<term: string, following: string>>"
    )
