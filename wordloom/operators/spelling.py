"""Spelling suggestions: indexed terms at edit distance 1 from an out-of-vocabulary word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize

# Maximum number of segments per word, which keeps the cost linear in word length.
_MAX_PIECES = 32


def suggest_spellings(words: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Return ``(term, n_candidates, suggestion, df)`` for each unindexed ``term`` in ``words``.

    ``frequencies`` is the vocabulary, as ``(term, df)``. A candidate differs from the word by one
    character insertion, deletion or substitution. The suggestion is the candidate with the highest
    document frequency, with ties broken by byte order, or null if there are no candidates.
    """
    frequencies = materialize(frequencies)
    unknown_terms = materialize(
        words.select("term").distinct().join(frequencies, "term", "left_anti")
    )
    vocabulary_keys = _explode_gap_keys(frequencies).selectExpr(
        "gap_key", "term AS suggestion", "df"
    )
    unknown_keys = materialize(_explode_gap_keys(unknown_terms))
    candidates = (
        skew_join(
            vocabulary_keys,
            unknown_keys,
            "gap_key",
            spread_by="suggestion",
            spread_right_by="term",
        )
        .where("left(term, before) = left(suggestion, before)")
        .where("right(term, after) = right(suggestion, after)")
        .where(F.levenshtein(_gap("term"), _gap("suggestion"), 1) == 1)
        .select("term", "suggestion", "df")
        .distinct()
    )
    suggestions = candidates.groupBy("term").agg(
        F.count("*").alias("n_candidates"),
        F.min(F.struct(-F.col("df"), "suggestion"))["suggestion"].alias("suggestion"),
        F.max("df").alias("df"),
    )
    return unknown_terms.join(suggestions, "term", "left").fillna(0, ["n_candidates"])


def _explode_gap_keys(words: DataFrame) -> DataFrame:
    """Generate blocking keys, one row for each way to mask a segment of ``term``.

    ``before`` and ``after`` are the lengths of the prefix and suffix around the masked segment,
    and ``gap_key`` hashes that prefix and suffix.

    If two words are one edit apart, the edit falls within one segment of the longer word, and both
    share the prefix and suffix around it. Each word is therefore keyed as both the longer and the
    shorter word, so two words share a key only if they differ in a single segment.
    """
    n_segments = f"least(longer, {_MAX_PIECES})"
    return (
        words.selectExpr(
            "*", "explode(array(length(term), length(term) + 1L)) AS longer"
        )
        .selectExpr("*", f"explode(sequence(0L, {n_segments} - 1)) AS piece")
        .selectExpr(
            *words.columns,
            f"int(piece * longer div {n_segments}) AS before",
            f"int(longer - (piece + 1) * longer div {n_segments}) AS after",
            "xxhash64(longer, piece, left(term, before), right(term, after)) AS gap_key",
        )
    )


def _gap(col_name: str) -> Column:
    return F.expr(
        f"substr({col_name}, before + 1, length({col_name}) - before - after)"
    )
