"""A point-in-interval range join, implemented as an equi-join on time buckets.

Joining on a key and then filtering by time produces the cross product of that key's periods and
instants. To avoid this, time is divided into buckets with power-of-two widths. Each period is
assigned the smallest width that is at least its length, so it overlaps one or two buckets. Each
instant probes its own bucket at every width in use. A period is longer than half a bucket, so an
instant joins to at most three periods per width from any series of non-overlapping periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.scaling.joins import Columns, to_column_list, skew_join
from wordloom.scaling.ordering import get_value_range
from wordloom.scaling.scratch import materialize

BUCKET_COLUMNS = ("width_bits", "bucket")
VALID_AT_INSTANT = "valid_from <= instant AND instant < valid_to"


def bucket_for_range_join(
    periods: DataFrame, instants: DataFrame, on: Columns
) -> tuple[DataFrame, DataFrame]:
    """Expand both inputs to one row per bucket, for a join on ``BUCKET_COLUMNS`` and ``on``.

    ``periods`` are half-open intervals ``[valid_from, valid_to)``, and ``instants`` has an
    ``instant`` column; all three columns are longs. The join matches a period exactly once with
    each instant it contains, and filtering on ``VALID_AT_INSTANT`` removes the few false
    positives. Both inputs are scanned twice.
    """
    keys, (low, high) = to_column_list(on), get_value_range(instants, "instant")
    first = f"greatest(valid_from, {low}L)"
    last = f"least(valid_to - 1, {high}L)"
    buckets_sql = (
        f"sequence(shiftright({first}, width_bits), shiftright({last}, width_bits))"
    )
    periods_with_width = periods.where(f"{first} <= {last}").withColumn(
        "width_bits", F.expr(f"length(bin({last} - {first}))")
    )
    widths = materialize(periods_with_width.select(*keys, "width_bits").distinct())
    probes = skew_join(instants, widths, keys, spread_by=instants.columns)
    return (
        periods_with_width.withColumn("bucket", F.explode(F.expr(buckets_sql))),
        materialize(
            probes.withColumn("bucket", F.expr("shiftright(instant, width_bits)"))
        ),
    )
