"""Tests for spelling suggestions against a brute-force comparison of all word-term pairs."""

import random

import pytest

from tests import brute_force
from tests.comparison import assert_rows
from wordloom.operators import spelling


def one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("max_pieces", [2, 32])
def test_finds_all_candidates_at_edit_distance_one(spark, monkeypatch, max_pieces):
    monkeypatch.setattr(spelling, "_MAX_PIECES", max_pieces)
    rng = random.Random(2)
    words = ["".join(rng.choices("abé𠀂", k=rng.randint(1, 6))) for _ in range(700)]
    vocabulary = {term: rng.randint(1, 3) for term in words[:300]}
    expected = []
    for word in set(words) - set(vocabulary):
        hits = sorted(
            (-df, term) for term, df in vocabulary.items() if one_edit_apart(word, term)
        )
        expected.append(
            (word, len(hits), *((hits[0][1], -hits[0][0]) if hits else (None, None)))
        )
    suggestions = spelling.suggest_spellings(
        brute_force.table(spark, "term", zip(words)),
        brute_force.table(spark, "term df", vocabulary.items()),
    )
    assert_rows(suggestions, expected)


def test_long_words_are_compared_without_truncation(spark):
    term = "ab" * 35_000
    one_edit = term[:60_000] + term[60_001:]
    two_edits = term[:60_000] + "xy" + term[60_002:]
    suggestions = spelling.suggest_spellings(
        brute_force.table(spark, "term", [(one_edit,), (two_edits,)]),
        brute_force.table(spark, "term df", [(term, 1)]),
    )
    assert_rows(suggestions, [(one_edit, 1, term, 1), (two_edits, 0, None, None)])
