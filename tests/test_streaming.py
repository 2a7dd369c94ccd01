"""Tests for streaming jobs with late data, duplicate delivery and batch failures."""

import math
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import assert_rows
from tests.odd_tables import NEW_YEAR, timestamp_at
from wordloom import cli, read_table, tfidf
from wordloom.jobs import live_index
from wordloom.plans.feeds import FEEDS
from wordloom.sources import raw_files
from wordloom.sources.warehouse import Warehouse
from wordloom.streaming import indexing
from wordloom.streaming.indexing import ChangeFeed, FolderIndex, WordCounts
from wordloom.streaming.search import QueryAnswers, QueryAlerts
from wordloom.streaming.usage import SearchSessions, TrendingTerms

LINES_SCHEMA = "doc_id string, text string"
CHANGES_SCHEMA = (
    "change_id long, doc_id string, action string, changed_at timestamp, text string"
)
REQUESTS_SCHEMA = "query_id long, user_id long, asked_at timestamp, text string"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows and runs a job from its checkpoint until caught up."""
    input_dir = str(tmp_path / "inbox")

    def append_and_run(job, schema, *rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(input_dir)
        job.catch_up(spark.readStream.schema(schema).parquet(input_dir))

    return append_and_run


@pytest.mark.parametrize(
    "step", ["update", "process_batch"], ids=["before-commit", "after-commit"]
)
def test_failed_batch_is_applied_exactly_once_after_restart(
    spark, folder, deliver, step
):
    job = WordCounts(spark, folder)
    deliver(job, LINES_SCHEMA, ("f", "a b"), ("g", None))
    original_step = getattr(job, step)

    def run_step_then_fail(*args):
        original_step(*args)
        raise OSError("stopped")

    setattr(job, step, run_step_then_fail)
    with pytest.raises(StreamingQueryException):
        deliver(job, LINES_SCHEMA, ("f", "a a a a"), ("f", "a a a a"))
    resumed_job = WordCounts(spark, folder)
    deliver(resumed_job, LINES_SCHEMA, ("f", "A"))
    assert_rows(resumed_job.result(), [("a", "f", 10, 2.0), ("b", "f", 1, 1.0)])


def test_folder_index_is_up_to_date_after_each_batch(spark, folder, tmp_path):
    texts = {}
    edge_cases = {"notes.gz": "x", "b._COPYING_": "w", "mark": "\ufeff", "blank": "\n"}
    for batch in (
        {"a +%": "x y", "b": "y"},
        {"empty": ""},
        {"k=v": "x\r\nz"},
        edge_cases,
    ):
        ignored = {f"_draft{len(texts)}": "no", f"sub/{len(texts)}": "no"}
        input_dir = brute_force.write_folder(tmp_path / "watched", batch)
        if "k=v" in batch:
            # A file moved into the directory keeps its original modification time.
            os.utime(tmp_path / "watched/k=v", (1e9, 1e9))
        job = FolderIndex(spark, folder, input_dir)
        job.catch_up(job.source())
        texts.update(batch)
        assert_rows(job.result(), brute_force.flatten_to_rows(brute_force.index(texts)))
        brute_force.write_folder(tmp_path / "watched", ignored)


def test_plain_text_files_bypass_python_reader(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(indexing, "read_lines", None)
    texts = {f"f{i}": f"x w{i}" for i in range(40)}
    job = FolderIndex(
        spark, folder, brute_force.write_folder(tmp_path / "odd [1] %", texts)
    )
    query = job.start(job.source(), availableNow=True)
    query.awaitTermination()
    counts = {
        s.description.split("[")[0]: s.numInputRows
        for s in query.recentProgress[0].sources
    }
    assert counts.pop("FileStreamSource") == len(texts) and list(counts.values()) == [0]
    assert_rows(job.result(), brute_force.flatten_to_rows(brute_force.index(texts)))


def test_files_needing_fallback_reader_are_ingested_once(spark, folder, tmp_path):
    texts = {}
    for batch in ({"a.gz": "x", "empty": ""}, {"b.gz": "x y", "c": "y"}):
        job = FolderIndex(
            spark, folder, brute_force.write_folder(tmp_path / "watched", batch)
        )
        job.catch_up(job.source())
        texts |= batch
    assert_rows(job.result(), brute_force.flatten_to_rows(brute_force.index(texts)))


def test_empty_files_are_distributed_across_partitions(tmp_path, monkeypatch):
    monkeypatch.setattr(raw_files, "_FILES_PER_TASK", 25)
    names = [f"f{i}" for i in range(100)]
    input_dir = brute_force.write_folder(
        tmp_path, {**dict.fromkeys(names, ""), "full": "x"}
    )
    reader = raw_files._UnscannedFilesStreamReader(
        f"file:{input_dir}", r"\.gz$", r"\.gz$"
    )
    partitions = [
        list(reader.read(p)) for p in reader.partitions({}, reader.latestOffset())
    ]
    assert sorted(name for partition in partitions for name, _ in partition) == sorted(
        names
    )
    assert max(map(len, partitions)) < 50


def test_files_added_mid_batch_are_deferred_to_next_batch(
    spark, folder, tmp_path, monkeypatch
):
    initial = {"a": "x"}
    late = {f"late{i}": "y" * (i % 2) for i in range(8)}
    job = FolderIndex(
        spark, folder, brute_force.write_folder(tmp_path / "watched", initial)
    )
    add_counts = live_index.add_counts

    def write_late_files_then_add_counts(version, counts):
        brute_force.write_folder(tmp_path / "watched", late)
        add_counts(version, counts)

    with monkeypatch.context() as patch:
        patch.setattr(live_index, "add_counts", write_late_files_then_add_counts)
        job.catch_up(job.source())
    assert_rows(job.result(), brute_force.flatten_to_rows(brute_force.index(initial)))
    job.catch_up(job.source())
    assert_rows(
        job.result(), brute_force.flatten_to_rows(brute_force.index(initial | late))
    )


def test_document_frequencies_handle_late_and_duplicate_changes(spark, folder, deliver):
    job = ChangeFeed(spark, folder)
    texts = {"a": "x y", "b": "y gone"}
    corpus = brute_force.corpus(spark, texts)
    job.index.create(corpus.select("doc_id"), corpus)
    delete = (1, "b", "remove", timestamp_at(5), None)
    upsert = (2, "c", "put", timestamp_at(1), "y new")
    deliver(job, CHANGES_SCHEMA, delete, upsert, upsert)
    deliver(
        job,
        CHANGES_SCHEMA,
        delete,
        (3, "b", "put", timestamp_at(4), "stale"),
        (4, "d", "put", timestamp_at(0), None),
    )
    rare_idf = math.log10(4)
    common_idf = math.log10(2)
    assert_rows(
        job.result(), [("x", 1, rare_idf), ("y", 2, common_idf), ("new", 1, rare_idf)]
    )


def test_each_request_is_answered_once(spark, folder, deliver):
    index = tfidf(brute_force.corpus(spark, {"b": "x y", "a": "x", "c": "z"}))
    duplicate = (1, 7, timestamp_at(0), "x")
    deliver(
        QueryAnswers(spark, folder, index),
        REQUESTS_SCHEMA,
        duplicate,
        duplicate,
        (2, None, timestamp_at(9), None),
    )
    job = QueryAnswers(spark, folder, index)
    deliver(
        job,
        REQUESTS_SCHEMA,
        duplicate,
        (3, 7, timestamp_at(-9000), "Y x"),
        (4, 7, timestamp_at(1), "nowhere"),
    )
    x_score = math.log10(2)
    xy_score = math.log10(2) + math.log10(4)
    assert_rows(
        job.result(),
        [(1, "a", x_score), (2, None, None), (3, "b", xy_score), (4, None, None)],
    )


def test_emits_one_alert_per_matching_document_version(spark, folder, deliver):
    job = QueryAlerts(
        spark, folder, brute_force.create_queries_df(spark, ["+x -y x", "y", "", None])
    )
    duplicate = (1, "f", "put", timestamp_at(0), "y\nx x")
    deliver(job, CHANGES_SCHEMA, duplicate, (2, "f", "remove", timestamp_at(1), "x y"))
    deliver(
        job,
        CHANGES_SCHEMA,
        duplicate,
        (3, "f", "put", timestamp_at(-5), "y"),
        (4, "g", "put", timestamp_at(2), None),
    )
    expected = [(1, 0, "f", 3), (1, 1, "f", 1), (3, 1, "f", 1)]
    assert_rows(job.result().drop("changed_at"), expected)


def test_late_request_updates_counts_for_its_event_date(spark, folder, deliver):
    job = TrendingTerms(spark, folder)
    duplicate = (2, 1, timestamp_at(0), "b b a")
    deliver(
        job,
        REQUESTS_SCHEMA,
        (1, 1, timestamp_at(-1), "a"),
        duplicate,
        (3, 1, timestamp_at(5), "b"),
    )
    deliver(
        job,
        REQUESTS_SCHEMA,
        duplicate,
        (4, 1, timestamp_at(-60), "a b"),
        (5, 1, timestamp_at(3000), "b"),
    )
    expected = [
        (timestamp_at(-1).date(), 1, "a", 2, 0),
        (timestamp_at(0).date(), 1, "b", 2, 1),
    ]
    assert_rows(job.result(k=1), [*expected, (timestamp_at(3000).date(), 1, "b", 1, 0)])


def test_late_request_merges_two_sessions(spark, folder, deliver):
    job = SearchSessions(spark, folder, brute_force.table(spark, "term", [("x",)]))

    def get_sessions():
        epoch_seconds = (F.unix_seconds(name) for name in ("started_at", "ended_at"))
        start, end = ((ts - NEW_YEAR.timestamp()) / 60 for ts in epoch_seconds)
        return job.result().select("user_id", start, end, "n_requests", "n_unanswered")

    duplicate = (1, 7, timestamp_at(0), "x y")
    others = [
        (2, 7, timestamp_at(60), None),
        (3, 7, timestamp_at(90.5), "y"),
        (4, 8, timestamp_at(30), "x"),
    ]
    others += [(5, None, timestamp_at(0), "x")]
    deliver(job, REQUESTS_SCHEMA, duplicate, *others)
    unchanged = [(7, 90.5, 90.5, 1, 1), (8, 30.0, 30.0, 1, 0)]
    assert_rows(
        get_sessions(), [(7, 0.0, 0.0, 1, 0), (7, 60.0, 60.0, 1, 1), *unchanged]
    )
    deliver(job, REQUESTS_SCHEMA, duplicate, (6, 7, timestamp_at(30), "X"))
    deliver(job, REQUESTS_SCHEMA, (7, 7, timestamp_at(10), ""))
    assert_rows(get_sessions(), [(7, 0.0, 60.0, 4, 2), *unchanged])


@pytest.mark.parametrize("name", FEEDS)
def test_cli_resumes_feed_from_checkpoint(
    spark, odd_warehouse, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    input_dir.mkdir()
    table = FEEDS[name](Warehouse(spark, odd_warehouse), str(store_dir)).table
    shutil.copy(f"{odd_warehouse}/{table}.parquet", input_dir)
    command = ["follow", name, odd_warehouse, str(input_dir), str(store_dir), "--once"]
    assert cli.main(command) == 0
    first_result = read_table(spark, str(store_dir / "result")).collect()
    assert first_result and cli.main(command) == 0
    assert_rows(read_table(spark, str(store_dir / "result")), first_result)
