"""Skew-resistant operators match their standard equivalents and balance work across partitions."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_rows
from wordloom.scaling import ordering, scratch
from wordloom.scaling.joins import (
    BROADCAST_BYTES_KEY,
    fits_broadcast,
    skew_join,
    repeated_join,
)
from wordloom.scaling.ranking import top_k
from wordloom.scaling.scratch import materialize, sized_like


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have key 0 and a few have a null key."""
    return spark.range(6000).selectExpr(
        "nullif(IF(id % 2 = 0, 0, id % 499), 7) AS key", "id"
    )


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, as_if_large, how):
    right = spark.range(600).selectExpr("id % 300 AS key", "id AS value")
    joined = skew_join(skewed, right, "key", how, spread_by="id")
    assert_rows(joined, skewed.join(right, "key", how).collect())


def test_hot_key_is_distributed_across_partitions(spark, skewed, as_if_large, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    right = spark.range(499).toDF("key")
    assert largest_partition_fraction(skewed.join(right, "key")) > 0.5
    assert (
        largest_partition_fraction(skew_join(skewed, right, "key", spread_by="id"))
        < 0.15
    )
    with repeated_join(skewed, right, "key", spread_by="id") as join:
        assert largest_partition_fraction(join(right)) < 0.15
        assert_rows(join(right), skewed.join(right, "key").collect())


def test_skew_join_balances_many_to_many_output(spark, as_if_large, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    left = spark.range(5000).selectExpr("IF(id < 100, 0, id) AS key", "id AS a")
    right = left.withColumnRenamed("a", "b")
    joined = skew_join(left, right, "key", spread_by="a", spread_right_by="b")
    assert largest_partition_fraction(joined) < 0.15
    assert_rows(joined, left.join(right, "key").collect())


def test_broadcast_threshold_uses_bytes_not_row_count(spark, settings):
    settings({BROADCAST_BYTES_KEY: "100000"})
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(2).selectExpr("repeat('a', 70000)"))
    assert not fits_broadcast(
        scratch.materialize(spark.sql("SELECT sequence(1, 70000) AS a"))
    )


def test_table_size_is_recomputed_when_metrics_are_missing(spark, monkeypatch):
    df = scratch.materialize(spark.range(9).selectExpr("string(id)"))
    observed_size = scratch.measure_table_size(df)
    monkeypatch.setattr(scratch, "_has_arrived", lambda observation: False)
    assert scratch.measure_table_size(df) == observed_size


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_breaks_near_ties_by_name(spark, k):
    rows = [(None if i % 9 else "small", i, i % 5 + i * 1e-12) for i in range(1500)]
    result = top_k(
        brute_force.table(spark, "group name score", rows), "group", "score", "name", k
    )
    expected = []
    for group in (None, "small"):
        ranked = brute_force.rank_by_score(
            {name: score for key, name, score in rows if key == group}
        )
        expected += [(group, *hit, rank) for rank, hit in enumerate(ranked[:k], 1)]
    assert_rows(result, expected)


@pytest.mark.parametrize(("bits", "reach"), [(18, 300), (3, 300), (18, 2**62)])
def test_running_totals_carry_across_blocks(spark, monkeypatch, bits, reach):
    monkeypatch.setattr(ordering, "BLOCK_BITS", bits)
    rng = random.Random(reach)
    expected = []
    for group in "ab":
        positions = sorted({rng.randint(-reach, reach) for _ in range(200)})
        amounts = [1, *(rng.choice([None, 1, 5]) for _ in positions[1:])]
        totals = [None, *accumulate(amount or 0 for amount in amounts)]
        expected += [(group, *row) for row in zip(positions, amounts, totals)]
    df = brute_force.table(spark, "group place amount", [row[:3] for row in expected])
    bounds = ordering.get_value_range(df, "place")
    result = ordering.aggregate_preceding(
        df, "group", "place", "amount", ordering.SUM, "total", bounds
    )
    assert_rows(result, expected)


def test_row_numbers_are_consecutive(spark, as_if_large):
    df = spark.range(500).selectExpr("IF(id < 400, 'hot', 'cold') AS group", "id")
    ungrouped = ordering.with_row_number(df, [F.desc("id")], "place")
    assert_rows(ungrouped.drop("group"), [(i, 499 - i) for i in range(500)])
    grouped = ordering.with_row_number(df, ["id"], "place", start=1, within="group")
    assert_rows(grouped.drop("group"), [(i, i % 400 + 1) for i in range(500)])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    root = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        path = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert path.is_relative_to(root) and path.exists()
    assert not path.exists()
    assert unscoped_df.count() == scratch.measure_table_size(unscoped_df).rows == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )


def test_sized_like_limits_output_files_for_small_table(
    spark, as_if_large, settings, executed
):
    settings({"spark.sql.shuffle.partitions": "40"})
    small_df = materialize(spark.range(1000))
    with sized_like(small_df):
        counts = materialize(small_df.groupBy("id").count())
        assert "ShuffledHashJoin" not in executed(
            skew_join(small_df, counts, "id", spread_by=())
        )
    assert len(counts.inputFiles()) == spark.sparkContext.defaultParallelism
    assert counts.count() == 1000
