"""Tests for single-query and batch keyword search."""

import math
import random

import pytest

from tests import brute_force
from tests.comparison import assert_rows
from wordloom import match_postings, search, search_batch, tfidf
from wordloom.operators import top_matches
from wordloom.operators.search import extract_query_terms
from wordloom.operators.top_matches import DistinctQueries, search_top_k
from wordloom.scaling.scratch import materialize

TEXTS = brute_force.generate_topic_texts(120)
WEIGHTS = brute_force.index(TEXTS)


@pytest.fixture(scope="module")
def index(spark):
    return materialize(tfidf(brute_force.corpus(spark, TEXTS)))


@pytest.fixture(scope="module")
def many_queries():
    """Generate queries, most of which mix a few very common terms with rare and unknown ones."""
    rng = random.Random(3)
    rare_terms = [f"c{i}" for i in range(20, 260)] + [f"t1w{i}" for i in range(25)]
    common_terms = ["c0", "c1", "c2", "c3", "c4", "c5", "c9"]
    return [
        " ".join(
            rng.sample(common_terms, rng.randint(0, 3)) + rng.sample(rare_terms, i % 4)
        )
        for i in range(200)
    ]


@pytest.fixture
def tiers(monkeypatch):
    """Scale down the tiers and record the cutoffs used to split out common terms."""
    cutoffs = []
    original_split = top_matches._with_common_sets

    def record_and_split(known_terms, cutoff):
        cutoffs.append(cutoff)
        return original_split(known_terms, cutoff)

    monkeypatch.setattr(top_matches, "_with_common_sets", record_and_split)
    monkeypatch.setattr(top_matches, "_TIER_RATIO", 4)
    monkeypatch.setattr(top_matches, "_OVERHEAD_PER_CORE", 0)
    return cutoffs


@pytest.mark.parametrize(
    "query", ["c0 t1w3", "T1W3, c0! c0", "c", "2018", "", "it's \\ ${x}"]
)
def test_single_query_matches_brute_force(index, query):
    assert_rows(search(index, query), brute_force.scores(WEIGHTS, query).items())


def test_match_postings_filters_by_query_terms(index):
    expected = [
        row for row in brute_force.flatten_to_rows(WEIGHTS) if row[0] in ("c7", "t0w1")
    ]
    assert_rows(match_postings(index, "C7 t0w1 c7"), expected)


def test_idf_uses_floor_division(spark):
    texts = {
        "a": "x y",
        "b": "x " * 37 + "y " * 42,
        "c": "x y",
        **dict.fromkeys("defgh", "z"),
    }
    low = math.log10(3) * 2
    high = math.log10(3) * (2 + math.log10(37 * 42))
    scores = search(tfidf(brute_force.corpus(spark, texts)), "x y")
    assert_rows(scores, [("a", low), ("b", high), ("c", low)], tolerance=1e-12)


def test_scores_match_reference_values(spark):
    texts = {"a": "x x y y y y", "b": "x " * 44 + "y " * 54 + "once"}
    texts |= dict.fromkeys("cdefgh", "z")
    index = materialize(tfidf(brute_force.corpus(spark, texts)))
    expected = [("a", 2.029172820795612), ("b", 3.757555406896782)]
    assert_rows(search(index, "x y"), expected, tolerance=1e-12)
    assert_rows(search(index, "once"), [("b", 0.9542425094393249)], tolerance=1e-12)


@pytest.mark.parametrize("large", [False, True])
def test_batch_search_matches_individual_queries(spark, index, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    texts = ["c0 c5", "c5 c0 C0", None, "", "nowhere", "t2w2 c0"]
    expected = [
        (query_id, *hit)
        for query_id, text in enumerate(texts)
        for hit in brute_force.scores(WEIGHTS, text).items()
    ]
    assert_rows(
        search_batch(index, brute_force.create_queries_df(spark, texts)), expected
    )


def test_queries_with_same_terms_are_deduplicated(spark):
    queries = DistinctQueries(
        brute_force.create_queries_df(spark, ["a b", "B, a a", "ab", None])
    )
    counts = queries.terms.groupBy("query_id").count()
    assert counts.count() == 2
    assert_rows(
        queries.for_each_request(counts, "left"),
        [(0, 2, 2), (1, 2, 2), (2, 1, 1), (3, 0, None)],
    )


@pytest.mark.parametrize("large", [False, True])
def test_top_k_with_shared_candidates_is_exact(
    spark, index, many_queries, tiers, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    terms = extract_query_terms(brute_force.create_queries_df(spark, many_queries))
    expected = [
        (query_id, *hit, rank)
        for query_id, text in enumerate(many_queries)
        for rank, hit in enumerate(
            brute_force.rank_by_score(brute_force.scores(WEIGHTS, text))[:3], 1
        )
    ]
    assert_rows(search_top_k(index, terms, k=3, short_list=12), expected)
    assert tiers == [12, 48]


def test_approximate_top_k_meets_min_quality(spark, index, many_queries, tiers):
    terms = extract_query_terms(brute_force.create_queries_df(spark, many_queries))
    results = search_top_k(index, terms, k=3, min_quality=0.9, short_list=4).collect()
    assert tiers[0] == 4
    for query_id, text in enumerate(many_queries):
        exact_scores = brute_force.scores(WEIGHTS, text)
        hits = {row.doc_id: row.score for row in results if row.query_id == query_id}
        assert len(hits) == min(3, len(exact_scores))
        assert hits == pytest.approx({doc: exact_scores[doc] for doc in hits})
        assert sum(hits.values()) >= 0.9 * sum(sorted(exact_scores.values())[-3:])


def test_approximate_top_k_is_independent_of_cost_model(
    spark, index, many_queries, monkeypatch
):
    terms = extract_query_terms(brute_force.create_queries_df(spark, many_queries))
    results = []
    for overhead in (0, 10**12):
        monkeypatch.setattr(top_matches, "_OVERHEAD_PER_CORE", overhead)
        results.append(
            materialize(search_top_k(index, terms, k=3, min_quality=0.5, short_list=3))
        )
    assert_rows(results[0], results[1].collect())
    exact = search_top_k(index, terms, k=3)
    assert not results[1].drop("score").exceptAll(exact.drop("score")).isEmpty()
