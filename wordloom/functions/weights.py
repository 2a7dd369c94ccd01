"""Term weighting formulas.

``n`` is a term's number of occurrences in a document, ``df`` the number of documents containing it
and ``n_docs`` the number of documents in the corpus, including those with no terms.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

LogBase = Literal["e", 10]

# Scores that differ by less than this may be ranked as ties.
RANKING_PRECISION = 1e-6


def log_tf(n: Column, base: LogBase = 10) -> Column:
    """Return the log-scaled term frequency, ``1 + log(n)``. TF-IDF weights always use base 10."""
    if base not in ("e", 10):
        raise ValueError(f"base must be 'e' or 10, got {base!r}")
    return 1 + (F.ln(n) if base == "e" else F.log10(n))


def idf(df: Column, n_docs: Column | int, integer_division: bool = True) -> Column:
    """Return the inverse document frequency, ``log10(1 + n_docs / df)``.

    The quotient is rounded down unless ``integer_division`` is false. In both cases, a term that
    appears in every document has weight ``log10(2)``.
    """
    total_docs = F.lit(n_docs).cast("long")
    return F.log10(
        1
        + (
            F.call_function("div", total_docs, df)
            if integer_division
            else total_docs / df
        )
    )


def bm25(
    n: Column,
    df: Column,
    relative_length: Column,
    n_docs: int,
    k1: float = 1.2,
    b: float = 0.75,
) -> Column:
    """Return the Okapi BM25 weight. ``relative_length`` is document length over mean length."""
    idf_weight = F.ln(1 + (n_docs - df + 0.5) / (df + 0.5))
    return idf_weight * (k1 + 1) * n / (n + k1 * (1 - b + b * relative_length))


def rounded_score(score: Column | str) -> Column:
    """Scale a score by 1e6 and round it to the nearest integer.

    Rankings sort on this value so that nondeterministic floating-point summation order does not
    break ties between equal scores.
    """
    return F.floor((F.col(score) if isinstance(score, str) else score) * 1e6 + 0.5)
