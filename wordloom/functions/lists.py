"""Ordered array aggregations. Each group is collected into one row, so groups must be small."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_ordered(column: str, by: str) -> Column:
    """Collect each group's ``column`` values into an array ordered by ``by``."""
    return F.sort_array(F.collect_list(F.struct(by, column)))[column]


def concat_ordered(column: str, by: str) -> Column:
    """Concatenate each group's arrays, ordered by ``by``, and keep the column name."""
    return F.flatten(collect_ordered(column, by)).alias(column)
