"""Tokenization and term extraction expressions, shared by documents and queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token starts with a letter, digit or underscore; later characters may also be combining marks.
# The character classes are explicit because \w and \b behave differently across Java versions.
TOKEN_START = r"[\p{L}\p{Nd}_]"
TOKEN_PART = r"[\p{L}\p{Nd}\p{Mn}_]"
TOKEN = f"{TOKEN_START}{TOKEN_PART}*"

# A token is a term if it contains an ASCII letter: "mp3" and "café" are terms, "2018" is not.
TERM_LETTER = "[a-z]"


def tokens(text: Column | str) -> Column:
    """Extract lowercase tokens in order; return null for null input."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def is_term(token: Column | str) -> Column:
    """Return whether a lowercase token should be indexed."""
    return F.rlike(token, F.lit(TERM_LETTER))


def terms(text: Column | str) -> Column:
    """Extract terms in order, including duplicates; return null for null input."""
    return _extract_terms_with_suffix(text, "")


def extract_wildcard_terms(text: Column | str) -> Column:
    """Extract terms immediately followed by an asterisk, as in ``word*``."""
    return _extract_terms_with_suffix(text, r"\*")


def extract_distinct_terms(text: Column | str) -> Column:
    """Extract distinct terms sorted in byte order; return an empty array for null input."""
    return F.coalesce(F.sort_array(F.array_distinct(terms(text))), F.array())


def is_one_of(column: str, values: Sequence[str]) -> Column:
    """Build a string ``isin`` predicate as one SQL expression to avoid per-value JVM calls."""
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return F.expr(f"`{column}` IN ({literals})") if values else F.lit(False)


def _extract_terms_with_suffix(text: Column | str, suffix: str) -> Column:
    # Consume every token but capture only terms. Otherwise the regex engine would retry at each
    # character of a skipped token, which takes quadratic time on long runs of digits.
    pattern = f"(?={TOKEN_PART}*?{TERM_LETTER})({TOKEN}){suffix}|{TOKEN}"
    return F.array_remove(F.regexp_extract_all(F.lower(text), F.lit(pattern), 1), "")
