"""Test that the bigram index needs one shuffle and that hot-key handling preserves weights."""

import math

from tests import brute_force
from tests.comparison import assert_rows
from tests.traffic import shuffled_rows
from wordloom.operators import weights

TEXTS = {f"d{i}": f"of the a{i} b{i} c{i}\nof the" for i in range(50)}
EXPECTED = [
    ("of the", name, 2, (1 + math.log10(2)) * math.log10(2)) for name in TEXTS
] + [
    (bigram, f"d{i}", 1, math.log10(51))
    for i in range(50)
    for bigram in (f"the a{i}", f"a{i} b{i}", f"b{i} c{i}")
]


def index(spark):
    bigram_index = weights.word_pair_index(brute_force.corpus(spark, TEXTS), len(TEXTS))
    return bigram_index.select("term", "doc_id", "n", "tfidf")


def test_bigrams_are_shuffled_once(spark, as_if_large):
    with shuffled_rows(spark) as shuffle_row_counts:
        assert_rows(index(spark), EXPECTED)
    assert sum(n_rows >= 150 for n_rows in shuffle_row_counts) == 1


def test_hot_key_handling_preserves_bigram_weights(spark, monkeypatch):
    monkeypatch.setattr(weights, "_SAMPLED_ROWS", 0.5)
    monkeypatch.setattr(weights, "_HOT_OCCURRENCES", 10)
    assert_rows(index(spark), EXPECTED)
