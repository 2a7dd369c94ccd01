"""Test benchmark decontamination against a brute-force sliding window. All texts are synthetic."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    row_multiset,
    documents,
    items,
    prose,
    add_conflicting_columns,
)
from wordloom.llm import decontamination, hash_filter
from wordloom.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)


def brute_force(doc_id, text, item_rows, config):
    doc_words, hit_positions, matched_item_ids = alphanumeric_words(text), set(), set()
    for item_id, item_text in item_rows:
        item_words = alphanumeric_words(item_text)
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for i in range(len(item_words) - window_size + 1 if item_words else 0):
            for j in range(len(doc_words) - window_size + 1):
                n_matches = sum(
                    item_words[i + o :][:shingle_size]
                    == doc_words[j + o :][:shingle_size]
                    for o in offsets
                )
                if n_matches >= Fraction(str(config.containment)) * len(offsets):
                    hit_positions |= set(range(j, j + window_size))
                    matched_item_ids.add(item_id)
    starts, ends = (
        sorted(pos for pos in hit_positions if pos + step not in hit_positions)
        for step in (-1, 1)
    )
    spans = [(start, end - start + 1) for start, end in zip(starts, ends)]
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted(matched_item_ids - {None}),
        spans,
    )


def tables():
    rng = Random(23)
    passages = [prose(rng, n_words) for n_words in (1, 2, 3, 4, 9, 10, 11, 25, 25)]
    item_rows = [
        *enumerate(passages),
        (8, passages[8]),
        (8, "same id"),
        (9, passages[7][20:]),
    ]
    item_rows += [
        (10, None),
        (11, "?!"),
        (None, "two words"),
        (12, "a b c a b"),
        (13, "ÉTÉ"),
    ]
    item_rows += [(20 + i, prose(rng, 12, vocabulary=2)) for i in range(5)]
    texts = [
        *EDGE_CASE_TEXTS,
        "b c a b c",
        "été",
        "Same-ID",
        *(prose(rng, 40, 2) for _ in range(10)),
    ]
    for passage in passages:
        words = passage.split()
        altered = " ".join("other" if i == 5 else word for i, word in enumerate(words))
        texts += [passage.upper(), " ".join(words[1:]), " ".join(words[:-1]), altered]
        texts.append(
            f"{passage} {prose(rng, 3)} {'_'.join(words[3:16])}\n{passage} {passage}"
        )
    return [
        *enumerate(texts),
        (None, passages[5]),
        (0, passages[5]),
        (0, passages[5]),
    ], item_rows


def assert_matches_brute_force(spark, config):
    doc_rows, item_rows = tables()
    docs_df = documents(spark, doc_rows)
    benchmark_df = items(spark, item_rows)
    result_rows = find_contamination(
        add_conflicting_columns(docs_df), add_conflicting_columns(benchmark_df), config
    ).collect()
    actual = [(*row[:4], list(map(tuple, row.spans))) for row in result_rows]
    expected = [brute_force(*row, item_rows, config) for row in doc_rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(12, 2, 0.7)], ids=["exact", "altered"]
)
def test_hits_items_and_spans_match_brute_force(spark, matching):
    assert_matches_brute_force(spark, matching)


def test_matches_brute_force_with_saturated_filter_and_broadcast_disabled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(hash_filter, "MAX_SLOTS", 1)
    monkeypatch.setattr(decontamination, "_SIGHTINGS_PER_BATCH", 100)
    assert_matches_brute_force(spark, MatchConfig())


def test_prefix_filter_excludes_phrase_common_to_all_documents(spark, monkeypatch):
    rng = Random(24)
    offsets = []
    original_occurrences = decontamination._occurrences

    def record_prefixes(texts, prefixes, config):
        offsets.extend(row.offset for row in prefixes.collect())
        return original_occurrences(texts, prefixes, config)

    monkeypatch.setattr(decontamination, "_occurrences", record_prefixes)
    common_phrase = "which of the following statements is true"
    item_text = f"{common_phrase} of tidal mills"
    long_text = f"{prose(rng, 300_000)} {item_text}"
    clean_rows = [(i, f"{common_phrase} {prose(rng, 5)}") for i in range(200)] + [
        (None, None)
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*clean_rows, (1, long_text), (2, item_text), (2, item_text)])
    )
    decontaminated_df = drop_contaminated(
        docs_df, items(spark, [(1, item_text)]), max_hit_percent=50
    )
    assert row_multiset(decontaminated_df) == row_multiset(
        add_conflicting_columns(documents(spark, [*clean_rows, (1, long_text)]))
    )
    assert offsets == [4]
    contamination_df = find_contamination(
        documents(spark, [(1, long_text)]), items(spark, [(1, item_text)])
    )
    assert contamination_df.collect() == [(1, 300_010, 10, [1], [(300_000, 10)])]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = items(spark, [(1, "a")])
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (1, 2, 0, [], [])
    ]
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []


@pytest.mark.parametrize("arguments", [(0, 4, 1), (10, 0, 1), (10, 4, 0), (10, 4, 1.1)])
def test_rejects_invalid_match_config(arguments):
    with pytest.raises(ValueError):
        MatchConfig(*arguments)
