"""Test BM25 ranking against brute-force scoring with Python integers. All texts are synthetic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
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
from wordloom.llm import hash_filter, retrieval
from wordloom.llm.retrieval import Bm25, rank_documents


def brute_force(doc_rows, item_rows, k=10, k1_tenths=8, b_percent=75):
    term_freqs = [
        (doc_id, Counter(alphanumeric_words(text))) for doc_id, text in doc_rows
    ]
    term_freqs = [(doc_id, counts) for doc_id, counts in term_freqs if counts]
    n_docs = len(term_freqs)
    total_terms = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)
    query_terms = defaultdict(Counter)
    ranked = Counter()
    for item_id, text in set(item_rows):
        query_terms[item_id].update(alphanumeric_words(text))

    def score(terms, counts):
        length_norm = (
            100 - b_percent + b_percent * counts.total() * n_docs // total_terms
        )
        return sum(
            query_freq
            * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term, query_freq in terms.items()
            if term in counts
        )

    for item_id, terms in query_terms.items():
        scores = sorted(
            (-score(terms, counts), i) for i, counts in term_freqs if i is not None
        )
        ranked.update(
            (item_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1) if s
        )
    return ranked


def tables():
    rng = Random(25)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(1, 40), 60) for _ in range(150)),
    ]
    texts += ["Tied w1 w2"] * 60 + [prose(rng, 100_000, 200)]
    doc_rows = [
        *zip(rng.sample(range(-99, 999), len(texts)), texts),
        (None, "w1 nameless"),
    ]
    item_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + i, prose(rng, 8, 80)) for i in range(20)),
    ]
    item_rows += [(50, "tied TIED")] * 2 + [
        (51, "w3"),
        (51, "w4"),
        (None, "nameless w5"),
    ]
    return doc_rows + doc_rows[20:22], [
        *item_rows,
        (52, "unheard"),
        (53, "w199 " * 1_000_000),
    ]


def test_ranks_and_scores_match_brute_force(spark):
    doc_rows, item_rows = tables()
    docs = add_conflicting_columns(documents(spark, doc_rows))
    items_df = add_conflicting_columns(items(spark, item_rows))
    assert row_multiset(rank_documents(docs, items_df)) == brute_force(
        doc_rows, item_rows
    )


def test_custom_parameters_with_small_tiles_multiple_blocks_and_saturated_filter(
    spark, as_if_large, monkeypatch
):
    sizes = {"BLOCK_BYTES": 3000, "_TILE_ITEMS": 3, "_TILE_TERMS": 4, "_TILE_DOCS": 7}
    for name, size in sizes.items():
        monkeypatch.setattr(retrieval, name, size)
    monkeypatch.setattr(hash_filter, "MAX_SLOTS", 1)
    doc_rows, item_rows = tables()
    ranked_df = rank_documents(
        documents(spark, doc_rows), items(spark, item_rows), 2, Bm25(12, 100)
    )
    assert row_multiset(ranked_df) == brute_force(doc_rows, item_rows, 2, 12, 100)


@pytest.mark.parametrize("n_terms, weight_bits", [(1500, 32), (3, 41)])
def test_scores_are_exact_beyond_double_precision(n_terms, weight_bits):
    rng = np.random.default_rng(26)
    terms = np.arange(n_terms)
    weights = rng.integers(1 << weight_bits - 1, 1 << weight_bits, n_terms)
    impacts = rng.integers(900_000, 1_000_000, n_terms)
    tile = retrieval._ItemTile(retrieval._Postings(0 * terms, terms, weights))
    score = tile.scores(
        retrieval._Postings(0 * terms, terms, impacts), 1, n_terms
    ).item()
    assert (
        score
        == sum(w * i for w, i in zip(weights.tolist(), impacts.tolist()))
        != float(score)
    )


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    docs = documents(spark, [(1, "a b")])
    items_df = items(spark, [(1, "a")])
    assert rank_documents(docs, items_df.limit(0)).collect() == []
    assert rank_documents(docs.limit(0), items_df).collect() == []
    with pytest.raises(ValueError):
        rank_documents(docs, items_df, k=0)
    with pytest.raises(ValueError):
        Bm25(b_percent=101)
