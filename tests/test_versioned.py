"""Tests for atomic commits and compaction of versioned tables."""

import pytest

from tests import brute_force
from tests.comparison import assert_rows
from wordloom.sources import versioned
from wordloom.sources.outputs import IncompleteOutputError
from wordloom.sources.versioned import VersionedStore, latest, sum_by_key


@pytest.fixture
def store(spark, tmp_path):
    merge_rules = {"sums": sum_by_key(["key"], ["n"]), "newest": latest(["key"], ["n"])}
    return VersionedStore(spark, str(tmp_path / "a[1]"), merge_rules)


def test_compaction_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr(versioned, "PARTS_PER_MERGE", 2)
    for value in (3, 1, 6, 2, 5, 4):
        df = brute_force.table(
            spark, "key n", [("a", value), ("cancels", (-1) ** value)]
        )
        with store.next_version() as version:
            version.write("sums", df)
            version.write("newest", df)
    current = store.current()
    assert [generation for _, generation in current.parts["sums"]] == [2, 1]
    assert_rows(current.read("sums"), [("a", 21)])
    assert_rows(current.read("newest"), [("a", 6), ("cancels", 1)])


def test_uncommitted_version_is_ignored_and_overwritten(spark, store):
    with pytest.raises(OSError), store.next_version() as version:
        version.write("sums", brute_force.table(spark, "key n", [("lost", 1)]))
        raise OSError("stopped")
    with pytest.raises(IncompleteOutputError):
        store.current().read("sums")
    with store.next_version() as version:
        version.write("sums", brute_force.table(spark, "key n", [("kept", 1)]))
    assert_rows(store.current().read("sums"), [("kept", 1)])


def test_detects_concurrent_writer(store):
    with pytest.raises(FileExistsError), store.next_version(), store.next_version():
        pass
