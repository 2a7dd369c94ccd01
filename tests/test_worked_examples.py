"""Check catalog queries against expected schemas and hand-computed results.

The synthetic corpus has nine files, so a term's IDF is 1 if it appears in one file and
``LOG10_5`` if it appears in two. The TF-IDF weights are:

    a: cat 2, dog LOG10_5        b: car LOG10_5, dog LOG10_5        c: car LOG10_5, emu 1
"""

from datetime import date
from math import hypot, log, log2, log10

import pytest

from tests import odd_tables
from tests.comparison import assert_same_rows, arrow_to_tuples
from tests.odd_tables import timestamp_at
from wordloom.plans.catalog import discover_queries

LOG10_5 = log10(5)
A = hypot(2, LOG10_5)
B = hypot(LOG10_5, LOG10_5)
C = hypot(LOG10_5, 1)
LONG_LINE = "cat " * 9 + "dog"
FILES_WITHOUT_TERMS = ["digits", "A", "my file", "k=v", "x#####y", "z"]
RECORDS = ["emu#####old\t1", "EMU#####old\t3", "cat#####a\t7", "", "x#####a\tNaN"]
RANKING_SCHEMA = "query_id bigint, rank int, file_name string, score double"

TABLES = {
    "corpus_files": [
        ("a", "red", timestamp_at(-1)),
        ("b", "red", timestamp_at(0)),
        *((name, None, timestamp_at(0)) for name in ["c", *FILES_WITHOUT_TERMS]),
    ],
    "corpus_lines": [
        ("a", 0, "Cat"),
        ("a", 1, LONG_LINE),
        ("b", 0, "dog, 12 car"),
        ("c", 0, "car"),
        ("c", 1, "emu"),
        ("digits", 0, "1 2"),
    ],
    "file_changes": [
        (1, "c", "remove", timestamp_at(5), timestamp_at(5), None),
        *[(2, "new", "put", timestamp_at(5), timestamp_at(5), "cat dog cow")] * 2,
    ],
    "index_records": [("p0", *line) for line in enumerate(RECORDS)],
    "judgments": [
        (1, "b", 3, False),
        (1, "b", 1, False),
        (1, "c", 1, False),
        (2, "a", 0, False),
    ],
    "saved_queries": [(1, "dog -cat"), (2, "ca* emu"), (3, None)],
    "search_log": [
        *[(1, 7, timestamp_at(0), timestamp_at(0), "dog cow")] * 2,
        (2, None, timestamp_at(5), timestamp_at(5), "cow"),
        (3, 7, timestamp_at(9), timestamp_at(9), "car cat"),
    ],
    "tf_records": [("p0", *line) for line in enumerate(RECORDS)],
}

EXPECTED = {
    "boolean_search": (
        "query_id bigint, file_name string, score double",
        [(1, "b", LOG10_5), (2, "c", 1.0)],
    ),
    "prefix_search": (
        "query_id bigint, file_name string, n_terms bigint, score double",
        [(2, "a", 1, 2.0), (2, "b", 1, LOG10_5), (2, "c", 2, 1 + LOG10_5)],
    ),
    "cosine_search": (
        RANKING_SCHEMA,
        [
            (1, 1, "a", (2 + LOG10_5 * LOG10_5) / (A * C)),
            (1, 2, "b", LOG10_5 * LOG10_5 / (B * C)),
            (2, 1, "c", 1 / C),
        ],
    ),
    "bm25_search": (
        RANKING_SCHEMA,
        [
            (1, 1, "a", log(10 / 1.5) * 22 / 16.24 + log(4) * 2.2 / 7.24),
            (1, 2, "b", log(4) * 2.2 / 2.38),
            (2, 1, "c", log(10 / 1.5) * 2.2 / 2.38),
        ],
    ),
    "feedback_search": (
        f"{RANKING_SCHEMA}, added_terms array<string>",
        [
            (1, 1, "a", 2 + LOG10_5, ["car"]),
            (1, 2, "b", 2 * LOG10_5, ["car"]),
            (1, 3, "c", LOG10_5, ["car"]),
            (2, 1, "c", 1 + LOG10_5, ["car"]),
            (2, 2, "b", LOG10_5, ["car"]),
        ],
    ),
    "search_facets": (
        "query_id bigint, owner_name string, modified_year int, n_files bigint, "
        "best_score double, mean_score double",
        [
            (1, "red", 2024, 1, 2 + LOG10_5, 2 + LOG10_5),
            (1, "red", 2025, 1, LOG10_5, LOG10_5),
            (2, None, 2025, 1, 1.0, 1.0),
        ],
    ),
    "search_snippets": (
        f"{RANKING_SCHEMA}, line_offset bigint, line string, n_terms bigint",
        [
            (1, 1, "a", 2 + LOG10_5, 1, LONG_LINE, 2),
            (1, 2, "b", LOG10_5, 0, "dog, 12 car", 1),
            (2, 1, "c", 1.0, 1, "emu", 1),
        ],
    ),
    "more_like_this": (
        "query_id bigint, source_file string, rank int, file_name string, similarity double",
        [
            (1, "a", 1, "b", LOG10_5 * LOG10_5 / (A * B)),
            (2, "c", 1, "b", LOG10_5 * LOG10_5 / (C * B)),
        ],
    ),
    "related_terms": (
        "query_id bigint, rank int, term string, n_both bigint, dice double",
        [(1, 1, "car", 1, 2 / 4), (2, 1, "car", 1, 2 / 3)],
    ),
    "champion_lists": (
        "term string, rank int, file_name string, tfidf double, df bigint",
        [
            ("car", 1, "b", LOG10_5, 2),
            ("car", 2, "c", LOG10_5, 2),
            ("cat", 1, "a", 2.0, 1),
            ("dog", 1, "a", LOG10_5, 2),
            ("dog", 2, "b", LOG10_5, 2),
            ("emu", 1, "c", 1.0, 1),
        ],
    ),
    "file_vectors": (
        "file_name string, norm double, term_ids array<bigint>, weights array<double>",
        [
            ("a", A, [1, 2], [2 / A, LOG10_5 / A]),
            ("b", B, [0, 2], [LOG10_5 / B, LOG10_5 / B]),
            ("c", C, [0, 3], [LOG10_5 / C, 1 / C]),
            *((name, 0.0, [], []) for name in FILES_WITHOUT_TERMS),
        ],
    ),
    "weight_new_files": (
        "change_id bigint, file_name string, term string, tfidf double",
        [(2, "new", "cat", 1.0), (2, "new", "dog", LOG10_5)],
    ),
    "word_pair_index": (
        "pair string, file_name string, n bigint, tfidf double",
        [
            ("cat cat", "a", 8, 1 + log10(8)),
            ("cat dog", "a", 1, 1.0),
            ("dog car", "b", 1, 1.0),
        ],
    ),
    "merge_collections": (
        "term string, file_name string, origin string, tfidf double",
        [
            ("car", "b", "corpus", log10(6)),
            ("car", "c", "corpus", log10(6)),
            ("cat", "a", "corpus", 2 * log10(11)),
            ("dog", "a", "corpus", log10(6)),
            ("dog", "b", "corpus", log10(6)),
            ("emu", "c", "corpus", log10(6)),
            ("emu", "old", "archive", 3 * log10(6)),
        ],
    ),
    "audit_stored_index": (
        "shard string, n_lines bigint, n_blank bigint, n_malformed bigint, n_valid bigint, "
        "n_repeated bigint, n_out_of_order bigint",
        [("p0", 5, 1, 1, 3, 1, 1)],
    ),
    "reconcile_stored_tf": (
        "file_name string, status string, n_added bigint, n_removed bigint, n_changed bigint, "
        "n_equal bigint",
        [
            ("a", "stale", 1, 0, 1, 0),
            ("b", "unindexed", 2, 0, 0, 0),
            ("c", "unindexed", 2, 0, 0, 0),
            ("old", "orphaned", 0, 1, 0, 0),
            *((name, "current", 0, 0, 0, 0) for name in FILES_WITHOUT_TERMS),
        ],
    ),
    "file_name_conflicts": (
        "file_name string, folded_name string, n_twins bigint, has_space boolean, "
        "has_equals boolean, has_separator boolean",
        [
            ("a", "a", 1, False, False, False),
            ("A", "a", 1, False, False, False),
            ("my file", "my file", 0, True, False, False),
            ("k=v", "k=v", 0, False, True, False),
            ("x#####y", "x#####y", 0, False, False, True),
        ],
    ),
    "corpus_size": (
        "n_docs bigint, n_empty bigint, n_without_terms bigint, n_occurrences bigint, "
        "n_postings bigint, n_terms bigint",
        [(9, 5, 6, 15, 6, 4)],
    ),
    "vocabulary_growth": (
        "month_start date, n_files bigint, n_postings bigint, n_new_terms bigint, "
        "n_terms_so_far bigint",
        [(date(2024, 12, 1), 1, 2, 2, 2), (date(2025, 1, 1), 8, 4, 2, 4)],
    ),
    "file_keywords": (
        "file_name string, rank int, term string, tfidf double",
        [
            ("a", 1, "cat", 2.0),
            ("a", 2, "dog", LOG10_5),
            ("b", 1, "car", LOG10_5),
            ("b", 2, "dog", LOG10_5),
            ("c", 1, "emu", 1.0),
            ("c", 2, "car", LOG10_5),
        ],
    ),
    "owner_keywords": (
        "owner_name string, rank int, term string, total_weight double, n_files bigint",
        [
            ("red", 1, "cat", 2.0, 1),
            ("red", 2, "dog", 2 * LOG10_5, 2),
            ("red", 3, "car", LOG10_5, 1),
            (None, 1, "emu", 1.0, 1),
            (None, 2, "car", LOG10_5, 1),
        ],
    ),
    "approx_weight_quantiles": (
        "percent int, approx_weight double, n_weights bigint",
        [
            *((percent, LOG10_5, 6) for percent in (1, 5, 10, 25, 50)),
            (75, 1.0, 6),
            *((percent, 2.0, 6) for percent in (90, 95, 99)),
        ],
    ),
    "unknown_query_terms": (
        "term string, n_requests bigint, n_users bigint, n_unanswered bigint, "
        "last_asked_at timestamp",
        [("cow", 2, 1, 1, timestamp_at(5))],
    ),
    "search_log_replay": (
        "file_name string, n_shown bigint, n_first bigint",
        [
            ("a", 2, 2),
            ("b", 2, 0),
            ("c", 1, 0),
            *((name, 0, 0) for name in FILES_WITHOUT_TERMS),
        ],
    ),
    "search_completions": (
        "prefix string, rank int, term string, n_requests bigint, df bigint",
        [
            *((prefix, 1, "car", 1, 2) for prefix in ("c", "ca", "car")),
            *((prefix, 2, "cat", 1, 1) for prefix in ("c", "ca")),
            ("cat", 1, "cat", 1, 1),
            *((prefix, 1, "dog", 1, 2) for prefix in ("d", "do", "dog")),
        ],
    ),
    "point_in_time_search": (
        "request_id bigint, rank int, file_name string, score double",
        [
            (1, 1, "a", LOG10_5),
            (1, 2, "b", LOG10_5),
            (2, 1, "new", 1.0),
            (3, 1, "a", 2 * LOG10_5),
            (3, 2, "b", 1.0),
            (3, 3, "new", LOG10_5),
        ],
    ),
    "search_quality": (
        "query_id bigint, precision_10 double, recall_10 double, ndcg_10 double",
        [(1, 0.1, 0.5, (3 / log2(3)) / (3 + 1 / log2(3)))],
    ),
    "idf_division_impact": (
        "query_id bigint, file_name string, score double, rank bigint, real_score double, "
        "real_rank bigint",
        [
            (1, "a", 2 + LOG10_5, 1, 2 + log10(5.5), 1),
            (1, "b", LOG10_5, 2, log10(5.5), 2),
            (2, "c", 1.0, 1, 1.0, 1),
        ],
    ),
    "ranking_drift": (
        "query_id bigint, file_name string, old_rank int, new_rank int",
        [(1, "a", 1, 1), (1, "b", 2, 3), (1, "new", None, 2), (2, "c", 1, None)],
    ),
}


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    return odd_tables.write_warehouse(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_schema_and_rows(spark, warehouse, name):
    result_df, (schema, expected_rows) = (
        discover_queries()[name](spark, warehouse),
        EXPECTED[name],
    )
    assert ", ".join(map(" ".join, result_df.dtypes)) == schema
    assert_same_rows(arrow_to_tuples(result_df.toArrow()), expected_rows)
