"""Test that transfer plans meet their lower bounds and resharding preserves all rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    prose,
    add_conflicting_columns,
)
from wordloom.llm.sharding import ShardedDataset
from wordloom.llm.transfers import plan_transfers
from wordloom.sources.outputs import IncompleteOutputError

COUNT_DICTS = st.dictionaries(st.integers(0, 9), st.integers(0, 50))


@given(
    COUNT_DICTS, COUNT_DICTS, st.dictionaries(st.integers(0, 10), st.sampled_from("ab"))
)
def test_plan_minimizes_total_and_cross_zone_bytes(sizes, capacities, zones):
    capacities[10] = max(0, sum(sizes.values()) - sum(capacities.values()))
    plan = plan_transfers(sizes, capacities, zones)
    sent = Counter()
    received = Counter()
    zone_surplus = Counter()
    for source, target, n_bytes in plan:
        sent[source] += n_bytes
        received[target] += n_bytes
    assert sent == Counter(sizes) and received <= Counter(capacities)

    for shard in range(11):
        zone_surplus[zones.get(shard)] += sizes.get(shard, 0) - capacities.get(shard, 0)
    moved_bytes = sum(t.bytes for t in plan if t.source != t.target)
    cross_zone_bytes = sum(
        t.bytes for t in plan if zones.get(t.source) != zones.get(t.target)
    )
    assert moved_bytes == (Counter(sizes) - Counter(capacities)).total()
    assert cross_zone_bytes == (+zone_surplus).total()


def test_plan_handles_many_shards_and_rejects_insufficient_capacity():
    plan = plan_transfers(
        dict.fromkeys(range(8000), 5), dict.fromkeys(range(10_000), 4)
    )
    assert sum(t.bytes for t in plan if t.source != t.target) == 8000
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers({0: 5}, {0: 4})


def assert_shards_contain_docs(dataset, docs):
    stored = dataset.read()
    assert row_multiset(stored.drop("shard", "slot")) == row_multiset(docs)
    slots_by_shard = defaultdict(list)
    for shard, slot in stored.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_reshard_balances_shards_and_reuses_unaffected_files(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "12"})
    rng = Random(15)
    texts = [prose(rng, rng.randrange(40)) for _ in range(1500)] + [
        prose(rng, 20)
    ] * 750
    docs = add_conflicting_columns(documents(spark, enumerate(texts + texts[:100])))
    old = ShardedDataset.create(
        docs, F.pmod(F.hash("text"), F.lit(3)), str(tmp_path / "old 50% [a]")
    )
    new = old.reshard(5, str(tmp_path / "new"))

    assert_shards_contain_docs(new, docs)
    assert_shards_contain_docs(old, docs)
    target_size = sum(old.sizes().values()) / 5
    assert sorted(new.sizes()) == list(range(5))
    assert all(
        abs(size - target_size) < 0.02 * target_size for size in new.sizes().values()
    )
    old_shard_by_doc = dict(old.read().select("doc_id", "shard").collect())
    rows = new.read().collect()
    moved_bytes = sum(
        len(row.text) + 1 for row in rows if row.shard != old_shard_by_doc[row.doc_id]
    )
    assert moved_bytes == pytest.approx(
        sum(max(0, size - target_size) for size in old.sizes().values()), 0.02
    )
    assert new.manifest.intersect(old.manifest).count() >= 3
    new_shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert all(
        new_shard_by_doc[i] == new_shard_by_doc[len(texts) + i] for i in range(100)
    )

    shrunk = new.reshard(
        {1: int(4 * target_size), 7: int(2 * target_size)}, str(tmp_path / "shrunk")
    )
    assert set(shrunk.sizes()) == {1, 7}
    assert_shards_contain_docs(shrunk, docs)


def test_reshard_colocates_duplicates_across_files_without_skew(spark, tmp_path):
    rng = Random(29)
    texts = [prose(rng, 20) for _ in range(400)]
    texts += [
        text
        for text, n in zip(texts, [150, 120, 90, 60, 30, *[1] * 150])
        for _ in range(n)
    ]
    docs = documents(spark, enumerate(texts))
    data_path = str(tmp_path / "data")
    docs.repartition(6, "doc_id").write.parquet(data_path)
    new = ShardedDataset.adopt(spark, data_path, str(tmp_path / "old")).reshard(
        5, str(tmp_path / "new")
    )
    assert_shards_contain_docs(new, docs)
    assert new.read().select("text", "shard").distinct().count() == 400
    sizes = new.sizes().values()
    assert len(sizes) == 5 and max(sizes) < 1.03 * min(sizes)


def test_file_size_is_bounded_when_all_texts_are_identical(spark, tmp_path):
    docs = documents(spark, [(i, "x" * 1000) for i in range(1200)])
    dataset = ShardedDataset.create(
        docs, F.lit(0), str(tmp_path / "old"), file_bytes=100_000
    )
    assert dataset.manifest.agg(F.max("bytes")).first()[0] < 150_000


def test_adopt_registers_existing_files_in_place(spark, tmp_path):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x")])
    data_path = str(tmp_path / "data")
    sharded_docs = docs.withColumn("shard", F.col("doc_id").cast("int") % 2)
    sharded_docs.write.partitionBy("shard").parquet(data_path)
    old = ShardedDataset.adopt(spark, data_path, str(tmp_path / "old"))
    assert set(old.sizes()) == {0, 1} and all(
        data_path in row.file for row in old.manifest.collect()
    )
    assert_shards_contain_docs(old.reshard(3, str(tmp_path / "new")), docs)

    sharded_docs.write.parquet(str(tmp_path / "mixed"))
    with pytest.raises(ValueError, match="several shards"):
        ShardedDataset.adopt(spark, str(tmp_path / "mixed"), str(tmp_path / "refused"))


def test_reshard_preserves_edge_case_rows(spark, tmp_path, as_if_large):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x"), (1, "é" * 500_000)]
    docs = documents(spark, rows)
    docs_with_slot = docs.withColumn("slot", F.lit(9))
    old = ShardedDataset.create(
        docs_with_slot, F.col("doc_id") % 2, str(tmp_path / "a")
    )
    assert_shards_contain_docs(old.reshard(8, str(tmp_path / "b")), docs)


def test_handles_empty_dataset_and_rejects_existing_or_incomplete_output(
    spark, tmp_path
):
    empty = ShardedDataset.create(documents(spark, []), F.lit(0), str(tmp_path / "a"))
    assert empty.reshard(8, str(tmp_path / "b")).read().collect() == []
    with pytest.raises(AnalysisException):
        empty.reshard(2, str(tmp_path / "a"))
    with pytest.raises(IncompleteOutputError):
        ShardedDataset(spark, str(tmp_path))
