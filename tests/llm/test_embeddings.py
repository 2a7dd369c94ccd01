"""Test embedding near-deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    row_multiset,
    reference_component_labels,
    add_conflicting_columns,
)
from wordloom.llm import candidates, embeddings
from wordloom.llm.embeddings import PStableLSH, cluster_embeddings


def table(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def clusters():
    """Return input rows and their expected clustering.

    The rows mix unrelated vectors, exact duplicates and clusters whose pairwise
    similarities fall on both sides of the threshold.
    """
    rng = np.random.default_rng(9)
    groups = [rng.normal(size=(150, 32))]
    for size, noise in [(150, 0.14), (40, 0.02), (30, 0.0), *[(4, 0.15)] * 20]:
        groups.append(rng.normal(size=32) + noise * rng.normal(size=(size, 32)))
    vectors = rng.permutation(
        np.concatenate([*groups, groups[1][:10], 3 * groups[0][:5]])
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = reference_component_labels(len(normalized), np.argwhere(adjacency).tolist())
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    return rows, Counter(
        (i, adjacency[i].sum(), root, root == i) for i, root in enumerate(roots)
    )


def test_edge_counts_and_components_match_brute_force(spark):
    rows, expected = clusters()
    assert (
        row_multiset(cluster_embeddings(add_conflicting_columns(table(spark, rows))))
        == expected
    )


def test_matches_brute_force_with_small_tiles_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(candidates, "BLOCK_WEIGHT", 4000)
    monkeypatch.setattr(embeddings, "_CROWD", 3)
    rows, expected = clusters()
    assert row_multiset(cluster_embeddings(table(spark, rows))) == expected


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(tile, min_cosine):
        raise AssertionError("no tile should be needed")

    monkeypatch.setattr(embeddings, "_tile_links", fail_if_called)
    rng = np.random.default_rng(19)
    vectors = rng.normal(size=16) + 1e-3 * rng.normal(size=(2000, 16))
    result_df = cluster_embeddings(
        table(spark, [(i, v, 0) for i, v in enumerate(vectors.tolist())])
    )
    assert row_multiset(result_df.select("n_links", "component_id")) == {
        (1999, 0): 2000
    }


@pytest.fixture
def planned(monkeypatch):
    """Record the number of tile rows and pairwise comparisons for each run."""
    run_stats = []

    def record_tiles(*args):
        tiles_df = candidates.tiles(*args)
        side_counts = (
            F.count_if(F.col("block") == F.col(side)) for side in ("low", "high")
        )
        sizes = (
            tiles_df.groupBy(*candidates.TILE_COLUMNS)
            .agg(F.count("*"), *side_counts)
            .collect()
        )
        run_stats.append(
            (sum(row[3] for row in sizes), sum(row[4] * row[5] for row in sizes))
        )
        return tiles_df

    monkeypatch.setattr(embeddings, "tiles", record_tiles)
    return run_stats


def assert_exact_counts(spark, vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    counts = [
        (chunk @ normalized.T >= 0.98).sum(axis=1) - 1
        for chunk in np.array_split(normalized, 40)
    ]
    ids = np.arange(len(vectors))
    arrow_table = pa.table(
        {"vec_id": ids, "embedding": list(vectors), "label": 0 * ids}
    )
    result = (
        cluster_embeddings(spark.createDataFrame(arrow_table))
        .toArrow()
        .sort_by("vec_id")
    )
    assert result["n_links"].to_pylist() == np.concatenate(counts).tolist()
    return result["component_id"].to_pylist()


def test_angular_bounds_prune_comparisons_between_clusters(spark, planned):
    rng = np.random.default_rng(20)
    plane = np.linalg.qr(rng.normal(size=(32, 2)))[0]
    angles = np.repeat([0, 0.17, 0.34, 0.57], 500)
    centres = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane.T
    components = assert_exact_counts(
        spark, centres + 5e-4 * rng.normal(size=centres.shape)
    )
    assert components == [0] * 1500 + [1500] * 500
    assert planned[0][1] < 0.1 * len(angles) ** 2


@pytest.mark.parametrize(
    "met", [slice(500), slice(0, None, 3)], ids=["one-clump", "part-of-both"]
)
def test_edges_are_counted_once_across_shared_pivots(spark, planned, monkeypatch, met):
    def assign_pivots_by_magnitude(distinct_df, lsh):
        has_earlier_pivot = F.expr("exists(embedding, x -> abs(x) > 2)")
        pivots = (
            F.when(has_earlier_pivot, F.lit([0, 1]))
            .otherwise(F.lit([1]))
            .cast("array<long>")
        )
        return distinct_df.select("item", pivots.alias("pivots"))

    # Force large-magnitude vectors to share an earlier pivot; real LSH would only do so by chance.
    monkeypatch.setattr(embeddings, "_neighbourhoods", assign_pivots_by_magnitude)
    rng = np.random.default_rng(22)
    plane = np.linalg.qr(rng.normal(size=(32, 2)))[0]
    angles = np.repeat([0, 0.17], 500)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane.T
    vectors += 1e-5 * rng.normal(size=vectors.shape)
    vectors[met] *= 100
    assert (
        assert_exact_counts(spark, np.concatenate([vectors, vectors[::50]]))
        == [0] * 1020
    )
    assert planned == [(0, 0)]


def test_tile_rows_scale_near_linearly_for_borderline_cluster(spark, planned):
    rng = np.random.default_rng(21)
    for size in (4000, 20_000):
        assert_exact_counts(spark, 1 + 0.12 * rng.normal(size=(size, 64)))
    assert planned[1][0] < 8 * planned[0][0]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 2.0], 1)] * 2 + [(31, [1e300, 2e300], 1), (None, [2.0, 4.0], 1)]
    connected = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert row_multiset(cluster_embeddings(table(spark, rows))) == Counter(
        singletons + connected
    )


def test_handles_empty_input(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []


def test_lsh_recall_at_threshold_matches_configured_miss_rate():
    rng = np.random.default_rng(10)
    planes = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0]
    near_vectors = planes @ [0.98, math.sqrt(1 - 0.98**2)]
    lsh = PStableLSH.tuned(0.98, n_vectors=10**6, miss_rate=0.05, seed=0)
    base_buckets, near_buckets, far_buckets = (
        np.concatenate([buckets for _, buckets in lsh.cells(unit_vectors)])
        for unit_vectors in (planes[:, :, 0], near_vectors, planes[:, :, 1])
    )
    assert 0.92 < (base_buckets == near_buckets).any(axis=1).mean() < 0.98
    assert not (base_buckets == far_buckets).any()
