"""Test invariants across query results and under input transformations."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from pytest import approx

from tests import brute_force, odd_tables
from tests.comparison import assert_same_rows
from wordloom.plans import (
    archives,
    evaluation,
    indexing,
    search_log,
    searching,
    statistics,
)

ROWS = odd_tables.build_edge_case_rows()
LISTED_FILES = [name for name, _, _ in ROWS["corpus_files"]]
ROWS["corpus_lines"] = [
    line for line in ROWS["corpus_lines"] if line[0] in LISTED_FILES
]
TEXTS = {
    name: "\n".join(
        line or "" for file, _, line in ROWS["corpus_lines"] if file == name
    )
    for name in LISTED_FILES
}
WEIGHTS = brute_force.index(TEXTS)
VOCABULARY = Counter(term for term, _ in WEIGHTS)
QUERIES = dict(ROWS["saved_queries"])
MATCHES = {
    query_id: brute_force.scores(WEIGHTS, text) for query_id, text in QUERIES.items()
}
TOP_MATCHES = {
    query_id: brute_force.rank_by_score(scores)[:10]
    for query_id, scores in MATCHES.items()
}


@pytest.fixture(scope="module")
def result_with(spark, tmp_path_factory):
    """Return a function that runs a query on the edge-case rows, with optional table overrides."""

    def run_query(query, **overrides):
        folder = odd_tables.write_warehouse(
            tmp_path_factory.mktemp("laws"), ROWS | overrides
        )
        return query(spark, folder).collect()

    return run_query


@pytest.fixture(scope="module")
def result(result_with):
    return cache(result_with)


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def test_boolean_search_without_operators_matches_keyword_scores(result):
    hits = group_rows_by(result(searching.boolean_search), "query_id")
    for query_id, text in QUERIES.items():
        if not {"+", "-"} & set(text or ""):
            assert {row.file_name: row.score for row in hits[query_id]} == approx(
                MATCHES[query_id]
            )


def test_overlapping_prefixes_count_each_term_once(result_with):
    rows = result_with(
        searching.prefix_search, saved_queries=[(1, "st*"), (2, "stu* st* stub")]
    )
    single, overlapping = (
        [row[1:] for row in hits] for hits in group_rows_by(rows, "query_id").values()
    )
    assert_same_rows(single, overlapping)


def test_cosine_search_ignores_word_order(result, result_with):
    reversed_queries = [
        (query_id, " ".join(brute_force.terms(t)[::-1]))
        for query_id, t in QUERIES.items()
    ]
    query = searching.cosine_search
    assert_same_rows(result_with(query, saved_queries=reversed_queries), result(query))
    assert all(0 < row.score <= 1 + 1e-9 for row in result(query))


def test_bm25_ranks_keyword_search_matches(result):
    hits = group_rows_by(result(searching.bm25_search), "query_id")
    for query_id, scores in MATCHES.items():
        assert sorted(row.rank for row in hits[query_id]) == list(
            range(1, len(TOP_MATCHES[query_id]) + 1)
        )
        assert {row.file_name for row in hits[query_id]} <= set(scores)


def test_facets_sum_to_match_totals(result):
    facets = group_rows_by(result(searching.search_facets), "query_id")
    for query_id, scores in MATCHES.items():
        assert sum(row.n_files for row in facets[query_id]) == len(scores)
        assert sum(r.n_files * r.mean_score for r in facets[query_id]) == approx(
            sum(scores.values())
        )


def test_related_terms_ignore_duplicates_within_a_file(result, result_with):
    doubled_lines = [
        (file, offset, line and f"{line} {line}")
        for file, offset, line in ROWS["corpus_lines"]
    ]
    query = searching.related_terms
    assert_same_rows(result_with(query, corpus_lines=doubled_lines), result(query))


def test_champion_list_weights_match_full_index(result):
    rows = result(indexing.champion_lists)
    assert Counter(row.term for row in rows) == {
        t: min(doc_freq, 20) for t, doc_freq in VOCABULARY.items()
    }
    assert [row.tfidf for row in rows] == approx(
        [WEIGHTS[row.term, row.file_name] for row in rows]
    )


def test_nonempty_vectors_have_unit_norm(result):
    squared_norms = {
        r.file_name: sum(w * w for w in r.weights)
        for r in result(indexing.file_vectors)
    }
    assert squared_norms == approx(
        {name: int(bool(brute_force.terms(TEXTS[name]))) for name in LISTED_FILES}
    )


def test_new_file_versions_are_weighted_independently(result, result_with):
    query = indexing.weight_new_files
    change_subset = [c for c in ROWS["file_changes"] if c[0] % 2]
    expected = [row for row in result(query) if row.change_id % 2]
    assert expected
    assert_same_rows(result_with(query, file_changes=change_subset), expected)


def test_audit_accounts_for_every_line(result):
    rows = result(archives.audit_stored_index)
    assert all(
        row.n_lines == row.n_blank + row.n_malformed + row.n_valid for row in rows
    )
    assert sum(row.n_lines for row in rows) == len(ROWS["index_records"])


def test_monthly_growth_sums_to_corpus_size(result):
    months, (size,) = sorted(result(statistics.vocabulary_growth)), result(
        statistics.corpus_size
    )
    assert [m.n_terms_so_far for m in months] == list(
        accumulate(m.n_new_terms for m in months)
    )
    assert months[-1].n_terms_so_far == size.n_terms == len(VOCABULARY)
    assert sum(month.n_postings for month in months) == size.n_postings == len(WEIGHTS)
    assert sum(month.n_files for month in months) == size.n_docs == len(LISTED_FILES)


def test_keywords_ignore_line_order(result, result_with):
    reversed_lines = [
        (file, -offset, line) for file, offset, line in ROWS["corpus_lines"]
    ]
    query = statistics.file_keywords
    assert_same_rows(result_with(query, corpus_lines=reversed_lines), result(query))


def test_quantiles_are_nondecreasing_observed_weights(result):
    quantiles = [
        row.approx_weight for row in sorted(result(statistics.approx_weight_quantiles))
    ]
    assert len(quantiles) == 9 and quantiles == sorted(quantiles)
    assert all(approx(quantile) in WEIGHTS.values() for quantile in quantiles)


def test_each_request_with_matches_has_one_top_hit(result):
    requests = {request[0]: request[-1] for request in ROWS["search_log"]}
    n_matches = [len(brute_force.scores(WEIGHTS, text)) for text in requests.values()]
    rows = result(search_log.search_log_replay)
    assert sum(row.n_first for row in rows) == sum(map(bool, n_matches))
    assert sum(row.n_shown for row in rows) == sum(min(n, 10) for n in n_matches)


def test_unknown_term_counts_are_bounded_by_request_count(result):
    rows = result(search_log.unknown_query_terms)
    assert rows and not {row.term for row in rows} & set(VOCABULARY)
    assert all(max(row.n_unanswered, row.n_users) <= row.n_requests for row in rows)


def test_float_division_in_idf_never_lowers_scores(result):
    score_deltas = [
        row.real_score - row.score for row in result(evaluation.idf_division_impact)
    ]
    assert min(score_deltas) > -1e-12 and max(score_deltas) > 0


def test_no_ranking_drift_without_changes(result_with):
    expected = [
        (query_id, file, rank, rank)
        for query_id, hits in TOP_MATCHES.items()
        for rank, (file, _) in enumerate(hits, 1)
    ]
    assert_same_rows(result_with(evaluation.ranking_drift, file_changes=[]), expected)
