"""Row numbers and running aggregates over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.scaling.joins import Columns, to_column_list, skew_join
from wordloom.scaling.scratch import materialize

# A window never spans more than 2 ** BLOCK_BITS consecutive values of the ordering column.
BLOCK_BITS = 18


class Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MAX = Aggregator(F.max, F.greatest)
MIN = Aggregator(F.min, F.least)


def get_value_range(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the min and max of an integer column, or ``(0, 0)`` if it has no non-null values."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return low or 0, high or 0


def aggregate_preceding(
    df: DataFrame,
    by: Columns,
    order_col: str,
    value_col: str,
    aggregator: Aggregator,
    name: str,
    order_range: tuple[int, int],
) -> DataFrame:
    """Add column ``name`` with the aggregate of ``value_col`` over the group's preceding rows.

    The result is null for the first row of a group. ``order_col`` must be an integer column that
    is unique within a group and lies within ``order_range``; neither it nor ``by`` may be null.

    Each group is split into blocks of consecutive ``order_col`` values. Each block is aggregated
    in its own window and then combined with the aggregate of all preceding blocks, which is
    computed recursively on a DataFrame with one row per block.
    """
    keys, (low, high) = to_column_list(by), order_range

    def running_aggregate(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return aggregator.aggregate(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if high - low < 1 << BLOCK_BITS:
        return df.withColumn(name, running_aggregate(*keys))

    with_block = df.withColumn("_block", F.shiftright(order_col, BLOCK_BITS))
    totals = with_block.groupBy(*keys, F.col("_block").alias(order_col)).agg(
        aggregator.aggregate(value_col).alias("_total")
    )
    block_range = (low >> BLOCK_BITS, high >> BLOCK_BITS)
    prefix_aggs = aggregate_preceding(
        totals, keys, order_col, "_total", aggregator, "_carried", block_range
    )
    prefix_aggs = prefix_aggs.select(
        *keys, F.col(order_col).alias("_block"), F.col("_carried").alias("_in")
    )
    return (
        with_block.withColumn(name, running_aggregate(*keys, "_block"))
        .join(prefix_aggs.where(F.col("_in").isNotNull()), [*keys, "_block"], "left")
        .select(*df.columns, aggregator.combine(F.col("_in"), F.col(name)).alias(name))
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    start: int = 0,
    within: Columns = (),
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    If ``within`` is given, numbering restarts for each group. Those columns must be non-null.

    The data is range-partitioned and sorted, and rows are numbered within each partition. Only
    per-partition statistics are collected to the driver, to compute each partition's offset.
    """
    keys = to_column_list(within)
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_columns = {
        "_slice": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    materialized = materialize(sorted_df.withColumns(id_columns))
    numbered = materialized.join(
        F.broadcast(_partition_offsets(materialized, name)), "_slice"
    )
    row_index = F.col(name) + F.col("_shift")
    if keys:
        group_offsets = materialize(
            numbered.groupBy(*keys).agg(F.min(row_index).alias("_first"))
        )
        numbered = skew_join(numbered, group_offsets, keys, spread_by=name)
        row_index -= F.col("_first")
    return numbered.select(*df.columns, (row_index + start).alias(name))


def _partition_offsets(df: DataFrame, row_id_col: str) -> DataFrame:
    """Return, for each range partition, the offset that maps its row IDs to global row indexes."""
    partition_stats = (
        df.groupBy("_slice").agg(F.min(row_id_col), F.count("*")).collect()
    )
    partition_ids, offsets, rows_before = [], [], 0
    for partition_id, min_row_id, n_rows in sorted(partition_stats):
        partition_ids.append(partition_id)
        offsets.append(rows_before - min_row_id)
        rows_before += n_rows
    columns = {
        "_slice": pa.array(partition_ids, pa.int32()),
        "_shift": pa.array(offsets, pa.int64()),
    }
    return df.sparkSession.createDataFrame(pa.table(columns))
