"""Skew-resistant equi-joins.

Text data is skewed by term, document and query: a term can appear in nearly every document, one
document can be far larger than the rest, and one query can be repeated many times. Adaptive query
execution (AQE) splits a skewed join only when both sides come directly from a shuffle, and it
detects skew by input rather than output size, so joins on those keys use ``skew_join`` instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import is_one_of
from wordloom.scaling.scratch import (
    materialize,
    is_partition_coalescing_enabled,
    estimate_row_bytes,
    measure_table_size,
)

BROADCAST_BYTES_KEY = "spark.wordloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# A task can sort or aggregate this many narrow rows in about 100 MB of memory.
ROWS_PER_TASK = 750_000

# Hot keys are divided into splits this many times smaller than an average partition, so that
# splits hashing to the same partition do not create a straggler task.
_SPLITS_PER_PARTITION = 8
# Fraction of rows sampled to detect hot keys. The join itself still processes every row.
_SAMPLE_FRACTION = 0.05
# Maximum size of a key list that is inlined in the plan as a pushdown filter.
_MAX_PUSHDOWN_BYTES = 64 * 1024
_NUM_SLICES = 4
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT_COLUMNS = ("_left", "_right")

Columns = str | Sequence[str]


def to_column_list(columns: Columns) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(
    spark: SparkSession, amount: int, per_task: int | None = None
) -> int:
    """Return a partition count that keeps an even split of ``amount`` within ``per_task``.

    ``per_task`` defaults to ``ROWS_PER_TASK``. All cores are used unless that would create very
    small tasks.
    """
    per_task = per_task or ROWS_PER_TASK
    parallelism = min(spark.sparkContext.defaultParallelism, 32 * amount // per_task)
    return max(2, parallelism, math.ceil(amount / per_task))


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the measured size of ``table`` is within the broadcast budget."""
    return measure_table_size(table).bytes <= get_broadcast_budget(table.sparkSession)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Columns,
    how: str = "inner",
    *,
    spread_by: Columns,
    spread_right_by: Columns = (),
    reused: bool = False,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run ``left.join(right, on, how)``, broadcasting ``right`` if small and salting otherwise.

    A salted join distributes a hot key's left rows across salt buckets by hashing ``spread_by``
    (columns that distinguish those rows) and replicates its right rows to every bucket. For a
    many-to-many inner join, ``spread_right_by`` distributes the right rows too. Salts are hashes
    rather than random numbers, so task retries send every row to the same partition.

    Both sides may be read twice; materialize any that is expensive to compute. Set ``reused`` if
    the result will be read more than once: a salted join is then materialized to avoid repeating
    the shuffle. Disable ``may_broadcast`` if ``right`` is about as large as ``left``, since
    broadcasting would save little.
    """
    keys = to_column_list(on)
    if how not in _JOIN_TYPES or (spread_right_by and how != "inner"):
        raise ValueError(f"cannot spread a {how} join this way")
    budget = get_broadcast_budget(left.sparkSession)
    right_bytes = measure_table_size(right).bytes
    if right_bytes > budget and how in ("left_semi", "left_anti"):
        right = materialize(right.select(*keys).distinct())
        right_bytes = measure_table_size(right).bytes
    if right_bytes <= budget and may_broadcast:
        return left.join(F.broadcast(right), keys, how)

    key_hash = _key_hash(keys, left, right)
    hot_keys = _find_hot_keys(
        _count_rows_per_key(left, right if spread_right_by else None, key_hash)
    )
    salted_left = _add_salt(
        left, key_hash, hot_keys, to_column_list(spread_by), "_left", "_right"
    )
    salted_right = _add_salt(
        right, key_hash, hot_keys, to_column_list(spread_right_by), "_right", "_left"
    )
    # A shuffled hash join avoids the sort but cannot spill, so it needs balanced partitions that
    # each fit the budget.
    can_hash_join = (
        not spread_right_by
        and right_bytes <= budget * get_shuffle_partitions(left.sparkSession)
    )
    # A hash table is freed only when its task ends, so a task must not build several in sequence.
    join_hint = (
        "shuffle_hash"
        if can_hash_join and not is_partition_coalescing_enabled()
        else "merge"
    )
    joined = salted_left.join(
        salted_right.hint(join_hint), [*keys, *_SALT_COLUMNS], how
    ).drop(*_SALT_COLUMNS)
    return materialize(joined) if reused else joined


def join_broadcasting_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Columns,
    frequency_col: str,
    *,
    spread_by: Columns,
    reused: bool = False,
) -> DataFrame:
    """Inner-join by broadcasting the hot keys and using ``skew_join`` for the rest.

    ``frequency_col`` is the column of ``right`` that counts each key's left rows. If ``right`` is
    too large to broadcast in full, its most frequent keys are broadcast, up to the budget. Term
    frequencies are so skewed that these keys cover most postings, which then need no shuffle.
    """
    min_tier = (
        None if fits_broadcast(right) else _min_broadcastable_tier(right, frequency_col)
    )
    if min_tier is None:
        return skew_join(left, right, on, spread_by=spread_by, reused=reused)
    keys = to_column_list(on)
    is_hot = _frequency_tier(frequency_col) >= min_tier
    hot_right = F.broadcast(right.where(is_hot))
    remaining_left = left.join(hot_right, keys, "left_anti")
    remaining_joined = skew_join(
        remaining_left, right.where(~is_hot), on, spread_by=spread_by, reused=reused
    )
    return left.join(hot_right, keys).unionByName(remaining_joined)


def join_in_slices(
    left: DataFrame, right: DataFrame, on: str, *, slice_by: str
) -> DataFrame:
    """Run a many-to-many inner join, partitioned for a later sum by ``left``'s ``slice_by`` column.

    Partitioning by the join key alone makes every task emit partial sums for nearly all
    ``slice_by`` values. Here each task handles one slice of those values and proportionally more
    keys, so far fewer partial sums are shuffled. ``right`` is replicated to every slice, and
    ``left`` is read twice.
    """
    n_tasks = num_partitions_for(
        left.sparkSession, left.count(), _NUM_SLICES * ROWS_PER_TASK
    )
    n_groups = math.ceil(n_tasks / _NUM_SLICES)
    base_partition = (
        F.pmod(_key_hash([on], left, right), F.lit(n_groups)).cast("int") * _NUM_SLICES
    )
    sliced_left = left.withColumn(
        "_tile", base_partition + F.pmod(F.hash(slice_by), F.lit(_NUM_SLICES))
    )
    replicated_right = right.withColumn(
        "_tile", F.explode(F.sequence(base_partition, base_partition + _NUM_SLICES - 1))
    )
    sliced_left, replicated_right = (
        side.repartitionById(n_groups * _NUM_SLICES, "_tile")
        for side in (sliced_left, replicated_right)
    )
    return sliced_left.join(replicated_right.hint("merge"), [on, "_tile"]).drop("_tile")


def select_hot_rows(
    table: DataFrame, frequency_col: str, size: Column | None = None
) -> DataFrame:
    """Select the rows with the highest ``frequency_col``, up to roughly the broadcast budget.

    ``size`` overrides the row size in bytes, for rows not broadcast as hash table entries.
    """
    min_tier = _min_broadcastable_tier(table, frequency_col, size)
    return table.where(
        F.lit(False) if min_tier is None else _frequency_tier(frequency_col) >= min_tier
    )


def lookup_by_key(
    table: DataFrame,
    lookup_keys: DataFrame,
    key: str,
    *,
    spread_by: Columns,
    reused: bool = False,
) -> DataFrame:
    """Return the rows of a stored table whose ``key`` appears in ``lookup_keys``.

    A short list of string keys is pushed down as a scan filter, which skips most of a table sorted
    by that key. Other lookups fall back to a semi-join.
    """
    keys = materialize(lookup_keys.select(key).dropna().distinct())
    max_bytes = min(_MAX_PUSHDOWN_BYTES, get_broadcast_budget(table.sparkSession))
    if keys.dtypes != [(key, "string")] or measure_table_size(keys).bytes > max_bytes:
        return skew_join(
            table, keys, key, "left_semi", spread_by=spread_by, reused=reused
        )
    return table.where(is_one_of(key, [value for (value,) in keys.collect()]))


@contextmanager
def repeated_join(
    left: DataFrame, like: DataFrame, on: Columns, *, spread_by: Columns
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare a many-to-one ``skew_join`` for loops whose right side changes but keeps its size.

    Yields a function that joins ``left`` to any table the size of ``like``. Join strategy
    selection, hot key detection and the shuffle of ``left`` happen once rather than per iteration.
    """
    keys = to_column_list(on)
    if fits_broadcast(like):
        yield lambda right: left.join(F.broadcast(right), keys)
        return

    key_hash = _key_hash(keys, left, like)
    salted_keys = [*keys, *_SALT_COLUMNS]
    hot_keys = _find_hot_keys(_count_rows_per_key(left, None, key_hash))
    salted_left = _add_salt(
        left, key_hash, hot_keys, to_column_list(spread_by), "_left", "_right"
    )
    partitioned = salted_left.repartition(
        get_shuffle_partitions(left.sparkSession), *salted_keys
    )
    cached = partitioned.sortWithinPartitions(*salted_keys).persist()

    def join(right: DataFrame) -> DataFrame:
        salted_right = _add_salt(right, key_hash, hot_keys, [], "_right", "_left")
        return cached.join(salted_right.hint("merge"), salted_keys).drop(*_SALT_COLUMNS)

    try:
        yield join
    finally:
        cached.unpersist()


def _frequency_tier(frequency_col: str) -> Column:
    return F.floor(F.log2(F.greatest(frequency_col, F.lit(1))))


def _min_broadcastable_tier(
    table: DataFrame, frequency_col: str, size: Column | None = None
) -> int | None:
    """Return the lowest tier such that all rows at or above it fit in a broadcast, or ``None``.

    There are at most 64 tiers, so their sizes are safe to collect.
    """
    remaining_bytes = get_broadcast_budget(table.sparkSession)
    min_tier = None
    total_bytes = F.sum(estimate_row_bytes(table) if size is None else size)
    for tier, tier_bytes in sorted(
        table.groupBy(_frequency_tier(frequency_col)).agg(total_bytes).collect()
    )[::-1]:
        remaining_bytes -= tier_bytes
        if remaining_bytes < 0:
            break
        min_tier = tier
    return min_tier


def _key_hash(keys: list[str], left: DataFrame, right: DataFrame) -> Column:
    """Hash the join keys, requiring matching types so that both sides hash identically."""
    for key in keys:
        key_types = {side.schema[key].dataType.simpleString() for side in (left, right)}
        if len(key_types) > 1:
            raise TypeError(f"join key {key} has different types: {sorted(key_types)}")
    return F.xxhash64(*keys)


def _count_rows_per_key(
    left: DataFrame, right: DataFrame | None, key_hash: Column
) -> DataFrame:
    """Count the rows per key hash on each side of the join.

    If ``right`` is ``None``, it is assumed to have one row per key. Only relative counts matter in
    that case, so they are estimated from a sample of ``left``.
    """
    left_input = left.sample(_SAMPLE_FRACTION, seed=0) if right is None else left
    left_counts = left_input.groupBy(key_hash.alias("_key")).agg(
        F.count("*").alias("left_rows")
    )
    if right is None:
        return left_counts.withColumn("right_rows", F.lit(1))
    right_counts = right.groupBy(key_hash.alias("_key")).agg(
        F.count("*").alias("right_rows")
    )
    return left_counts.join(right_counts, "_key", "full").fillna(
        1, ["left_rows", "right_rows"]
    )


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return each hot key with its number of left and right salt buckets.

    A key is hot if its estimated join output exceeds one split. There are always fewer hot keys
    than splits, regardless of the data, so they are safe to collect and broadcast.
    """
    total_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(
        key_counts.sparkSession
    )
    output_rows = F.col("left_rows").cast("double") * F.col("right_rows")
    key_splits = F.ceil(
        total_splits * output_rows / key_counts.agg(F.sum(output_rows)).scalar()
    )
    hot_keys = key_counts.withColumn("cells", key_splits).where(F.col("cells") > 1)
    # Replication is minimized when every split gets about as many left rows as right rows.
    ideal_right_buckets = F.floor(
        F.sqrt(F.col("cells") * F.col("right_rows") / F.col("left_rows"))
    )
    right_buckets = F.greatest(
        F.lit(1), F.least(ideal_right_buckets, "cells", "right_rows")
    )
    bucket_counts = hot_keys.select(
        "_key",
        F.ceil(F.col("cells") / right_buckets).cast("int").alias("_left"),
        right_buckets.cast("int").alias("_right"),
    )
    return F.broadcast(key_counts.sparkSession.createDataFrame(bucket_counts.toArrow()))


def _add_salt(
    side: DataFrame,
    key_hash: Column,
    hot_keys: DataFrame,
    spread_by: list[str],
    salt_col: str,
    replica_col: str,
) -> DataFrame:
    """Assign each row one salt in ``salt_col`` and replicate it for every ``replica_col`` salt."""
    with_bucket_counts = side.join(hot_keys, key_hash == F.col("_key"), "left").fillna(
        1, [salt_col, replica_col]
    )
    salt = (
        F.pmod(F.xxhash64(*spread_by), salt_col) if spread_by else F.col(salt_col) - 1
    )
    return with_bucket_counts.select(
        *side.columns,
        salt.cast("int").alias(salt_col),
        F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)).alias(replica_col),
    )
