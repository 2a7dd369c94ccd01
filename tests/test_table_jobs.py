"""Tests for jobs that write typed tables: batch search, import, per-owner and live indexes."""

import pytest

from tests import brute_force
from tests.comparison import assert_rows
from tests.odd_tables import timestamp_at
from wordloom import cli, read_table
from wordloom.jobs import live_index
from wordloom.jobs.live_index import LiveIndex
from wordloom.jobs.owner_indexes import OwnerIndexes
from wordloom.jobs.table_index import import_index
from wordloom.sources import versioned

TEXTS = {"a": "x y y", "b": "y z", "c": None, "d": "z z w"}


def expected_index(texts):
    return brute_force.flatten_to_rows(brute_force.index(texts))


def changes(spark, *rows):
    return brute_force.table(spark, "change_id doc_id action changed_at text", rows)


@pytest.fixture
def live(spark, tmp_path):
    index = LiveIndex(spark, str(tmp_path))
    index.create(
        brute_force.table(spark, "doc_id", zip(TEXTS)), brute_force.corpus(spark, TEXTS)
    )
    return index


def test_cli_indexes_and_searches_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    docs, queries, index, out = (
        str(tmp_path / name) for name in ("notes", "asked", "index", "out")
    )
    texts = dict(enumerate(TEXTS.values()))
    brute_force.table(spark, "key body", texts.items()).write.parquet(docs)
    brute_force.table(spark, "query_id query_text", [(9, "Y w")]).write.parquet(queries)
    assert (
        cli.main(["index-table", docs, index, "--id-col", "key", "--text-col", "body"])
        == 0
    )
    assert cli.main(["search-batch", index, queries, out]) == 0
    hits = brute_force.scores(brute_force.index(texts), "y w")
    assert_rows(read_table(spark, out), [(9, *hit) for hit in hits.items()])


def test_cli_runs_predefined_query(spark, tmp_path, odd_warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["query", "term_dictionary", odd_warehouse, str(tmp_path)]) == 0
    result, stored = (
        read_table(spark, str(tmp_path / name)) for name in ("result", "stored")
    )
    assert result.count() > 0
    assert_rows(result, stored.collect())


def test_import_keeps_last_record_and_quarantines_malformed_lines(spark, tmp_path):
    rejected = [("a", 3, None), ("a", 4, "x#####f\tn/a")]
    lines = [
        ("a", 10, "x#####f\t1"),
        ("a", 9, "X#####f\t2"),
        ("B", 99, "x#####f\t3"),
        *rejected,
    ]
    index = str(tmp_path / "index")
    rejects = str(tmp_path / "rejects")
    for _ in range(2):
        import_index(
            brute_force.table(spark, "shard line_offset record", lines), index, rejects
        )
    assert_rows(read_table(spark, index), [("x", "f", 1.0, 3)])
    assert_rows(read_table(spark, rejects), rejected)


def test_owner_index_is_read_and_rebuilt_independently(spark, tmp_path):
    owners = {"a": "", "b": None, "c": None, "d": "../Red"}
    documents = brute_force.table(spark, "doc_id owner_name", owners.items())

    def expected_rows(owner, texts):
        owner_texts = {doc: text for doc, text in texts.items() if owners[doc] == owner}
        return [(owner, *row) for row in expected_index(owner_texts)]

    indexes = OwnerIndexes(spark, str(tmp_path))
    indexes.build_all(documents, brute_force.corpus(spark, TEXTS))
    assert_rows(indexes.read(None), expected_rows(None, TEXTS))
    updated = {"a": "", "b": "new", "c": "new too", "d": "ignored"}
    for owner in (None, ""):
        indexes.rebuild(owner, documents, brute_force.corpus(spark, updated))
    assert_rows(
        indexes.read_all(),
        expected_rows(None, updated) + expected_rows("../Red", TEXTS),
    )


def test_applying_changes_is_idempotent_and_matches_full_rebuild(spark, live):
    change_feed = changes(
        spark,
        (1, "a", "put", timestamp_at(2), "x new"),
        (2, "a", "put", timestamp_at(1), "superseded"),
        (3, "b", "put", timestamp_at(1), "loses the tie"),
        (4, "b", "remove", timestamp_at(1), "ignored"),
        (5, "e", "put", timestamp_at(1), None),
        (6, "never", "remove", timestamp_at(1), None),
        (7, "d", "touch", timestamp_at(1), "ignored"),
    )
    for _ in range(2):
        live.apply(change_feed)
        assert_rows(
            live.weights(),
            expected_index({"a": "x new", "c": "", "d": "z z w", "e": ""}),
        )


def test_stale_change_does_not_overwrite_newer_change(spark, live):
    live.apply(changes(spark, (1, "a", "remove", timestamp_at(5), "")))
    live.apply(changes(spark, (2, "a", "put", timestamp_at(4), "too late")))
    assert_rows(live.term_statistics().drop("idf"), [("y", 1), ("z", 2), ("w", 1)])
    live.apply(changes(spark, (0, "a", "put", timestamp_at(6), "x back")))
    assert_rows(live.weights(), expected_index({**TEXTS, "a": "x back"}))


def test_previous_index_remains_readable_after_failed_update(spark, live, monkeypatch):
    write_counts = live_index._write_counts

    def write_then_fail(version, deltas):
        write_counts(version, deltas)
        raise OSError("stopped")

    live.publish()
    previous_snapshot = live.published()
    change_feed = changes(spark, (1, "a", "put", timestamp_at(0), "other"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(live_index, "_write_counts", write_then_fail)
        live.apply(change_feed)
    assert_rows(live.weights(), expected_index(TEXTS))

    live.apply(change_feed)
    live.publish()
    assert_rows(live.published(), expected_index({**TEXTS, "a": "other"}))
    assert_rows(previous_snapshot, expected_index(TEXTS))


def test_weights_reads_published_snapshot_or_computes_only_query_terms(spark, live):
    query_terms = brute_force.table(spark, "term", [("y",)])
    live.publish()
    assert all("/published/" in file for file in live.weights(query_terms).inputFiles())
    live.apply(changes(spark, (1, "d", "put", timestamp_at(0), "y other")))
    expected = expected_index({**TEXTS, "d": "y other"})
    assert_rows(live.weights(query_terms), [row for row in expected if row[0] == "y"])


def test_prune_deletes_only_data_written_by_same_instance(
    spark, live, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "PARTS_PER_MERGE", 2)
    for step in range(2):
        live.apply(
            changes(spark, (step, "a", "put", timestamp_at(step), f"text{step}"))
        )
        live.publish()
    superseded = live.superseded()
    assert len(superseded) == 7
    LiveIndex(spark, str(tmp_path)).prune()
    assert live.superseded() == superseded
    live.prune()
    assert live.superseded() == []
    assert_rows(live.published(), expected_index({**TEXTS, "a": "text1"}))
    live.apply(changes(spark, (9, "a", "put", timestamp_at(9), "last")))
    assert_rows(live.weights(), expected_index({**TEXTS, "a": "last"}))
