"""Test point-in-time search and the posting change feed against a full replay of changes."""

import math
import random

import pytest

from tests import brute_force
from tests.comparison import assert_rows
from tests.odd_tables import timestamp_at
from wordloom import term_frequency
from wordloom.operators import history
from wordloom.operators.changes import apply_posting_changes, compute_posting_changes
from wordloom.operators.search import match_terms
from wordloom.scaling.periods import (
    BUCKET_COLUMNS,
    VALID_AT_INSTANT,
    bucket_for_range_join,
)
from wordloom.scaling.scratch import materialize

CHANGES_SCHEMA = (
    "change_id long, doc_id string, action string, changed_at timestamp, text string"
)
INITIAL_TEXTS = {"board": "x y", "quiet": "x x z", "gone": "y", "empty": None}


def texts_as_of(changes, instant):
    texts = dict(INITIAL_TEXTS)
    for _, name, action, changed_at, text in sorted(
        changes, key=lambda c: (c[3], c[0])
    ):
        if changed_at <= instant and action == "put":
            texts[name] = text
        elif changed_at <= instant and action == "remove":
            texts.pop(name, None)
    return texts


def test_bucketed_range_join_returns_each_match_once(spark, as_if_large):
    rng = random.Random(3)
    starts = [rng.randrange(-1200, 1200) for _ in range(300)]
    intervals = [
        (i % 2, i, s, s + rng.randrange(2 ** (i % 12) + 1))
        for i, s in enumerate(starts)
    ]
    intervals += [
        (0, 300, history.MIN_TIMESTAMP, 0),
        (1, 301, history.MIN_TIMESTAMP, history.MAX_TIMESTAMP),
    ]
    points = [(key, instant) for key in range(3) for instant in range(-1024, 1025, 16)]
    bucketed_intervals, bucketed_points = bucket_for_range_join(
        brute_force.table(spark, "key id valid_from valid_to", intervals),
        brute_force.table(spark, "key instant", points),
        "key",
    )
    actual = (
        bucketed_intervals.join(bucketed_points, ["key", *BUCKET_COLUMNS])
        .where(VALID_AT_INSTANT)
        .select("id", "instant")
    )
    expected = [
        (i, t)
        for k, i, start, end in intervals
        for j, t in points
        if k == j and start <= t < end
    ]
    assert_rows(actual, expected)


def test_as_of_join_scales_linearly_for_frequently_updated_file(spark, monkeypatch):
    rng, join_row_counts = random.Random(4), []

    def match_terms_spy(*tables, also_on):
        join_row_counts.append(match_terms(*tables, also_on).count())
        return match_terms(*tables, also_on)

    monkeypatch.setattr(history, "match_terms", match_terms_spy)
    corpus = brute_force.corpus(spark, INITIAL_TEXTS)
    for size in (100, 500):
        changes = [
            (i, "board", "put", timestamp_at(999 * rng.random()), "x " * (i % 5))
            for i in range(size)
        ]
        requests = [(i, timestamp_at(999 * rng.random()), "x") for i in range(size)]
        requests.append((size, changes[3][3], "x y"))
        changes_df = spark.createDataFrame(changes, CHANGES_SCHEMA)
        index = materialize(
            history.build_versioned_index(corpus.select("doc_id"), corpus, changes_df)
        )
        requests_df = brute_force.table(spark, "query_id asked_at text", requests)
        expected = [
            (query_id, name, score, rank)
            for query_id, instant, text in requests
            for scores in [
                brute_force.scores(
                    brute_force.index(texts_as_of(changes, instant)), text
                )
            ]
            for rank, (name, score) in enumerate(brute_force.rank_by_score(scores), 1)
        ]
        assert_rows(history.search_as_of(index, requests_df), expected)
    assert join_row_counts[1] < 6 * join_row_counts[0] and join_row_counts[1] < 4 * 500


@pytest.fixture(scope="module")
def changes():
    return [
        (5, "board", "put", timestamp_at(1), "x x y w"),
        (5, "board", "put", timestamp_at(1), "x x y w"),
        (6, "board", "touch", timestamp_at(2), "ignored"),
        (2, "board", "remove", timestamp_at(3), "ignored"),
        (3, "board", "put", timestamp_at(3), "Y"),
        (7, "gone", "put", timestamp_at(0), None),
        (8, "never", "remove", timestamp_at(0), None),
        (9, "Board", "put", timestamp_at(4), "x"),
        (1, "Board", "put", timestamp_at(5), "x"),
    ]


@pytest.fixture(scope="module")
def feed(spark, changes):
    changes_df = spark.createDataFrame(changes, CHANGES_SCHEMA)
    return materialize(
        compute_posting_changes(brute_force.corpus(spark, INITIAL_TEXTS), changes_df)
    )


def test_change_feed_lists_affected_postings(feed):
    tf_two_occurrences = 1 + math.log10(2)
    expected = [
        (5, "board", "x", "update", 1.0, tf_two_occurrences),
        (5, "board", "w", "insert", None, 1.0),
        (2, "board", "x", "delete", tf_two_occurrences, None),
        (2, "board", "y", "delete", 1.0, None),
        (2, "board", "w", "delete", 1.0, None),
        (3, "board", "y", "insert", None, 1.0),
        (7, "gone", "y", "delete", 1.0, None),
        (9, "Board", "x", "insert", None, 1.0),
    ]
    assert_rows(feed.drop("changed_at"), expected)


@pytest.mark.parametrize("minute", [-1, 1, 3, 9])
def test_change_feed_syncs_index_replica_without_source_text(
    spark, feed, changes, minute
):
    feed_as_of = feed.where(feed.changed_at <= timestamp_at(minute))
    replica = apply_posting_changes(
        term_frequency(brute_force.corpus(spark, INITIAL_TEXTS), 10), feed_as_of
    )
    counts = brute_force.term_counts(texts_as_of(changes, timestamp_at(minute)))
    expected = [(*key, 1 + math.log10(n)) for key, n in counts.items()]
    assert_rows(replica, expected)
    assert_rows(apply_posting_changes(replica, feed_as_of), expected)
