"""Test memory bounds and shuffles when building and searching a positional index."""

from tests import brute_force
from tests.comparison import assert_rows
from wordloom.operators import positions
from wordloom.scaling import joins
from wordloom.scaling.scratch import materialize

TEXTS = {f"d{i}": "x y " * 50 for i in range(10)}


def test_phrase_search_bounds_partition_size_before_aggregating(
    spark, executed, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    occurrences = materialize(
        positions.compute_term_positions(brute_force.corpus(spark, TEXTS))
    )
    hits = positions.phrase_search(
        occurrences, brute_force.create_queries_df(spark, ["x y"])
    )
    first_shuffle, upstream_plan = (
        executed(hits).rpartition("Exchange hashpartitioning")[2].split("\n", 1)
    )
    assert (
        ", 10), REPARTITION_BY_NUM" in first_shuffle
        and "Aggregate" not in upstream_plan
    )
    assert_rows(hits, [(0, name, 50, 1) for name in TEXTS])


def test_range_partitioned_blocks_sort_without_extra_shuffle(spark, executed):
    occurrences = materialize(
        positions.compute_term_positions(brute_force.corpus(spark, TEXTS))
    )
    sorted_blocks = positions.build_position_blocks(
        occurrences, 16, n_ranges=3
    ).orderBy("term", "doc_id")
    assert executed(sorted_blocks).count("Exchange") == 1
    assert_rows(
        sorted_blocks, positions.build_position_blocks(occurrences, 16).collect()
    )
