"""Test approximate and iterative queries against exact results."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_rows, run_sql, arrow_to_tuples
from wordloom.operators.centrality import term_centrality
from wordloom.operators.weights import build_index
from wordloom.plans import search_log, sql, statistics


@pytest.fixture(params=["medium_warehouse", "odd_warehouse", "empty_warehouse"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(warehouse, statement):
    return arrow_to_tuples(run_sql(warehouse, statement))


def test_vocabulary_sizes_are_within_five_percent(spark, warehouse):
    expected = query_exact_rows(
        warehouse,
        f"""WITH {sql.INDEX}
        SELECT grouping(owner_name) = 1, owner_name, count(term), count(DISTINCT term)
        FROM corpus_files LEFT JOIN occurrences USING (file_name) GROUP BY ROLLUP (owner_name)""",
    )
    sizes = statistics.approx_vocabulary_size(spark, warehouse)
    actual = {row[:3]: row[3] for row in sizes.collect()}
    assert actual == pytest.approx({row[:3]: row[3] for row in expected}, rel=0.05)


def test_frequent_terms_have_no_false_negatives(spark, warehouse):
    expected = {
        term: n
        for term, _, n in query_exact_rows(warehouse, statistics.DOCUMENT_FREQUENCY_SQL)
    }
    total = sum(expected.values())
    actual = statistics.approx_frequent_terms(spark, warehouse).collect()
    assert {row.term for row in actual} >= {
        term for term, n in expected.items() if n >= 0.001 * total
    }
    for term, estimate, n_total in actual:
        assert n_total == total
        assert expected[term] >= 0.0008 * total
        assert abs(estimate - expected[term]) <= 0.0002 * total


def test_hit_counts_are_within_ten_percent(spark, warehouse):
    expected = query_exact_rows(
        warehouse,
        f"""WITH {sql.INDEX}, {sql.REQUEST_TERMS}
        SELECT request_id, count(DISTINCT term), count(DISTINCT file_name)
        FROM requests LEFT JOIN query_terms ON query_id = request_id LEFT JOIN counts USING (term)
        GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2]
        for row in search_log.approx_hit_counts(spark, warehouse).collect()
    }
    assert actual == pytest.approx({row[:2]: row[2] for row in expected}, rel=0.1)


def test_top_ten_score_sums_are_within_ten_percent(spark, warehouse):
    expected = query_exact_rows(
        warehouse,
        f"""WITH {sql.LOGGED_SEARCHES}
        SELECT query_id, count(*), sum(score) FROM ranked WHERE rank <= 10 GROUP BY ALL""",
    )
    hits_by_request = search_log.approx_ranked_search(spark, warehouse).groupBy(
        "request_id"
    )
    actual = {
        row[0]: row
        for row in hits_by_request.agg({"score": "sum", "rank": "max"}).collect()
    }
    assert len(actual) == len(expected)
    for request_id, n_files, exact_sum in expected:
        assert actual[request_id]["max(rank)"] == n_files
        assert 0.9 * exact_sum <= actual[request_id]["sum(score)"] <= exact_sum + 1e-5


@pytest.mark.parametrize("large", [False, True])
def test_centrality_matches_exact_pagerank(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    # Scores oscillate on a star graph and an isolated pair, so these are the slowest to converge.
    texts = {
        **brute_force.generate_topic_texts(12),
        "odd": "hub s1 hub s2 hub s3\np q\nsame same\nalone",
    }
    edges = Counter()
    for line in "\n".join(filter(None, texts.values())).split("\n"):
        words = brute_force.terms(line)
        edges.update(
            edge
            for a, b in zip(words, words[1:])
            if a != b
            for edge in ((a, b), (b, a))
        )
    nodes = sorted({a for a, _ in edges})
    weights = np.array([[edges[a, b] for b in nodes] for a in nodes])
    damped_transition = 0.85 * weights / weights.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - damped_transition, np.full(len(nodes), 0.15)
    )

    actual = term_centrality(brute_force.corpus(spark, texts))
    degrees = (weights > 0).sum(axis=0)
    strengths = weights.sum(axis=0)
    assert_rows(actual.drop("centrality"), zip(nodes, degrees, strengths))
    assert [row.centrality for row in sorted(actual.collect())] == pytest.approx(
        expected, rel=1e-3
    )
