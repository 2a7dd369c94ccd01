"""Test term positions, phrase search and proximity search against full document scans."""

import random
from collections import defaultdict

import pytest

from tests import brute_force
from tests.comparison import assert_rows
from wordloom.operators import positions
from wordloom.operators.search import extract_query_terms
from wordloom.scaling import ordering
from wordloom.scaling.scratch import materialize

QUERIES = ["a b", "a a", "a b a", "c, 12 d", "d c b a", "a", "a nowhere", None]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    fragments = ["a ", "a ", "a ", "b ", "b ", "c, ", "d ", "12 ", "\n", "\n"]
    sizes = {"huge": 600, "medium": 40, "short": 6, "tiny": 2}
    return {
        "null": None,
        **{doc: "".join(rng.choices(fragments, k=n)) for doc, n in sizes.items()},
    }


@pytest.fixture
def occurrences(spark, texts, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 3)
    return positions.compute_term_positions(
        brute_force.corpus(spark, texts).repartition(5)
    )


def phrase_hits(texts):
    for query_id, query in enumerate(QUERIES):
        phrase = brute_force.terms(query)
        for doc, words in (
            (doc, brute_force.terms(text)) for doc, text in texts.items()
        ):
            starts = [
                i + 1 for i in range(len(words)) if words[i : i + len(phrase)] == phrase
            ]
            if starts and len(phrase) > 1:
                yield query_id, doc, len(starts), starts[0]


def test_positions_are_contiguous_across_lines(occurrences, texts):
    expected = [
        (doc, position, term)
        for doc, text in texts.items()
        for position, term in enumerate(brute_force.terms(text), 1)
    ]
    assert_rows(occurrences.drop("following"), expected)


def test_filtering_by_term_preserves_positions(spark, occurrences, texts):
    terms = brute_force.table(spark, "term", [("b",), ("d",), ("d",)])
    actual = positions.find_positions_for_terms(brute_force.corpus(spark, texts), terms)
    assert_rows(actual, occurrences.where("term IN ('b', 'd')").collect())


def test_position_blocks_are_bounded_and_merge_into_full_lists(occurrences, texts):
    expected = defaultdict(list)
    for doc, text in texts.items():
        for position, term in enumerate(brute_force.terms(text), 1):
            expected[term, doc].append(position)
    blocks = materialize(positions.build_position_blocks(occurrences, block_size=16))
    assert blocks.where("size(positions) > 16").isEmpty()
    merged = positions.merge_position_blocks(blocks)
    assert_rows(
        merged,
        [
            (*key, len(term_positions), term_positions)
            for key, term_positions in expected.items()
        ],
    )


def test_phrases_may_overlap_and_span_lines(spark, occurrences, texts):
    actual = positions.phrase_search(
        occurrences, brute_force.create_queries_df(spark, QUERIES)
    )
    assert_rows(actual, phrase_hits(texts))


def test_phrase_search_on_positional_index(spark, occurrences, texts):
    exploded = positions.explode_position_blocks(
        positions.build_position_blocks(occurrences, 16)
    )
    actual = positions.phrase_search(
        exploded, brute_force.create_queries_df(spark, QUERIES)
    )
    assert_rows(actual, phrase_hits(texts))


def test_proximity_search_returns_earliest_shortest_span(spark, occurrences, texts):
    expected = []
    for query_id, query in enumerate(QUERIES):
        query_terms = set(brute_force.terms(query))
        for doc, words in (
            (doc, brute_force.terms(text)) for doc, text in texts.items()
        ):
            spans = [
                (max(words[start:].index(term) for term in query_terms) + 1, start + 1)
                for start in range(len(words))
                if len(query_terms) > 1 and query_terms <= set(words[start:])
            ]
            if spans:
                expected.append((query_id, doc, *min(spans)))
    terms = extract_query_terms(brute_force.create_queries_df(spark, QUERIES))
    assert_rows(positions.proximity_search(occurrences, terms), expected)
