"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    prose,
    reference_component_labels,
    add_conflicting_columns,
)
from wordloom.llm import candidates, components, jaccard
from wordloom.llm.components import connected_components
from wordloom.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from wordloom.llm.partenum import PartEnum


def brute_force(texts, width, threshold_percent):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
        } - {()}

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    labels = reference_component_labels(len(shingle_sets), edges)
    return Counter(
        (i, len(s), labels[i], labels.count(labels[i]))
        for i, s in enumerate(shingle_sets)
    )


def corpus():
    """Generate texts with similarities on both sides of the tested thresholds.

    Includes duplicates, large clusters, chains of edits and a widely shared passage.
    """
    rng = Random(5)

    def apply_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = prose(rng, rng.randrange(3)).split()
        return " ".join(words)

    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Two\nwords"]
    passage = prose(rng, 60)
    for length in [3, 6, 9, 12, 20, 27, 41, 60, 90, 135, 200, 300, 1000]:
        base = prose(rng, length)
        texts += [apply_edits(base, rng.randrange(length // 25 + 2)) for _ in range(8)]
    cluster_base = prose(rng, 150)
    texts += [apply_edits(cluster_base, rng.randrange(1, 5)) for _ in range(120)]
    texts += [f"{passage} {prose(rng, rng.randrange(2, 30))}" for _ in range(60)]
    texts += [prose(rng, 100)]
    for _ in range(40):
        texts.append(apply_edits(texts[-1], 1))
    texts += [prose(rng, 8, vocabulary=2) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def test_matches_brute_force_with_three_word_shingles_at_ninety_percent(spark):
    texts = corpus()
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))
    assert row_multiset(cluster_by_jaccard(docs, 3, 0.9)) == brute_force(texts, 3, 90)


def test_matches_brute_force_with_small_tiles_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(candidates, "BLOCK_WEIGHT", 3000)
    monkeypatch.setattr(jaccard, "_CROWD", 3)
    texts = corpus()
    assert row_multiset(
        cluster_by_jaccard(documents(spark, enumerate(texts)))
    ) == brute_force(texts, 5, 80)


def test_prunes_comparisons_for_cluster_just_below_threshold(spark, monkeypatch):
    rng, tile_sizes = Random(18), []
    base = prose(rng, 150).split()

    def apply_edits(doc_id, n_edits):
        positions = rng.sample(range(2, 148, 3), n_edits)
        return " ".join(
            f"own{doc_id}" if i in positions else word for i, word in enumerate(base)
        )

    def record_tiles(*args):
        tiles_df = candidates.tiles(*args)
        tile_sizes.extend(tiles_df.groupBy(*candidates.TILE_COLUMNS).count().collect())
        return tiles_df

    monkeypatch.setattr(jaccard, "tiles", record_tiles)
    texts = [
        apply_edits(0, 0),
        *(apply_edits(doc_id, 1 + 2 * (doc_id % 2)) for doc_id in range(1, 3000)),
    ]
    texts.append(texts[1] + " more")
    result_df = cluster_by_jaccard(documents(spark, enumerate(texts)), 3, 0.9)
    expected = {doc_id: doc_id * (doc_id % 2) for doc_id in range(3000)} | {3000: 1}
    assert dict(result_df.select("doc_id", "component_id").collect()) == expected
    assert sum(tile["count"] ** 2 for tile in tile_sizes) < 0.05 * len(texts) ** 2


def generate_borderline_clusters(size):
    """Generate variants of two overlapping texts, with similarities on both sides of 0.8."""
    rng = Random(size)
    base = prose(Random(0), 200).split()
    originals = (base, base[:140] + prose(Random(1), 60).split())
    texts = []
    for doc_id in range(size):
        words = list(originals[doc_id % 4 == 0])
        for _ in range(rng.randrange(1, 9)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = [f"own{doc_id}"] * rng.choice([0, 1, 1, 2])
        texts.append(" ".join(words))
    return texts


def test_intermediate_rows_scale_linearly_for_borderline_clusters(spark, monkeypatch):
    row_counts = Counter()

    def track_row_count(name):
        step = getattr(jaccard, name)

        def wrapper(*args):
            result_df = step(*args)
            row_counts[name, size] += result_df.count()
            return result_df

        monkeypatch.setattr(jaccard, name, wrapper)

    steps = ("_compared", "_own_shingles", "tiles")
    for name in steps:
        track_row_count(name)
    for size in (250, 1250):
        texts = generate_borderline_clusters(size)
        assert row_multiset(
            cluster_by_jaccard(documents(spark, enumerate(texts)))
        ) == brute_force(texts, 5, 80)
        assert row_counts["_compared", size] <= 2 * size
    assert all(
        0 < row_counts[name, 1250] <= 6 * row_counts[name, 250] for name in steps[:2]
    ), row_counts
    assert row_counts["tiles", 1250] < 3 * 1250


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rng = Random(6)
    long_text, tied_text, null_id_text, other_text = prose(rng, 200_000), *(
        prose(rng, 30) for _ in range(3)
    )
    duplicates = [
        (5, long_text + " more"),
        (None, long_text),
        (7, tied_text),
        (8, tied_text.upper()),
        (None, null_id_text),
    ]
    expected = [
        (2, long_text),
        (7, tied_text),
        (7, other_text),
        (None, null_id_text),
        (10, None),
        (11, ""),
        (12, ""),
    ]
    docs = add_conflicting_columns(documents(spark, duplicates + expected))
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(
        add_conflicting_columns(documents(spark, expected))
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
@pytest.mark.parametrize("parts, omitted", [(3, 1), (1, 0), (5, 2)])
def test_sets_at_threshold_share_a_signature(percent, parts, omitted):
    scheme = PartEnum(Fraction(percent, 100), parts, omitted)
    rng = np.random.default_rng(7)
    for union_size in [*range(1, 200), 999, 5000]:
        elements = rng.integers(1, 1 << 64, union_size, np.uint64)
        max_distance = union_size * (100 - percent) // 100
        for n_left_only in {0, max_distance // 2, max_distance}:
            pair = (
                elements[: union_size - max_distance + n_left_only],
                elements[n_left_only:],
            )
            left_signatures, right_signatures = (
                {
                    key
                    for keys, min_matches in scheme.sign(s)
                    for key in sorted(keys)[min_matches - 1 :]
                }
                for s in pair
            )
            assert left_signatures & right_signatures, (union_size, n_left_only)


@pytest.mark.parametrize("links_at_a_time", [5, 1000])
def test_connected_components_on_path_and_star_graphs(
    spark, settings, monkeypatch, links_at_a_time
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(components, "_LINKS_PER_CONTRACTION", links_at_a_time)
    nodes = Random(8).sample(range(300), 300)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:]),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    labels = reference_component_labels(300, edges)
    assert dict(roots_df.collect()) == {
        node: root for node, root in enumerate(labels) if root != node
    }
