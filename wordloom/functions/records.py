"""Expressions for the ``term#####document<TAB>value`` text format used to exchange term tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field delimiters within a record.
KEY_SEPARATOR = "#####"
VALUE_SEPARATOR = "\t"

# Part file numbers have five digits; beyond this limit, the files no longer sort correctly by name.
MAX_PART_FILES = 100_000

# Control characters and spaces are trimmed from both ends of a record.
_PADDING_CHARS = "".join(map(chr, range(0x21)))
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def format_record(term: Column, doc_id: Column, value: Column) -> Column:
    """Format a text record. Doubles keep enough precision to round-trip exactly."""
    return F.concat(term, F.lit(KEY_SEPARATOR), format_score(doc_id, value))


def format_score(doc_id: Column, score: Column) -> Column:
    """Format a search result as ``document<TAB>score``."""
    return F.concat(doc_id.cast("string"), F.lit(VALUE_SEPARATOR), score.cast("string"))


def trim_record(record: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return F.btrim(record, F.lit(_PADDING_CHARS))


def is_blank(record: Column) -> Column:
    """Return whether a record is null or empty after trimming."""
    return F.coalesce(trim_record(record) == "", F.lit(True))


def parse_finite_number(text: Column) -> Column:
    """Parse a finite decimal number; return null for anything else, even if a cast accepts it."""
    value = text.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & text.rlike(_NUMBER_PATTERN), value)
