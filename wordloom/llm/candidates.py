"""Two similarity join stages that stay bounded regardless of how many items are similar.

``find_shared_keys`` finds the few signatures shared by multiple items. ``tiles`` then splits each
candidate group into blocks, so that tasks compare blocks and pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wordloom.llm.batches import (
    to_binary_array,
    flatten_strings,
    splitmix64,
    release_memory,
)
from wordloom.llm.shipping import num_partitions_for_groups
from wordloom.scaling.joins import skew_join, get_shuffle_partitions
from wordloom.scaling.scratch import materialize

POSTING_DTYPE = np.dtype([("item", "<i8"), ("tag", "<i4")])
TILE_COLUMNS = ("group", "low", "high")
# Approximate number of values per block, including a fixed overhead for each member.
BLOCK_WEIGHT = 1 << 18

_MEMBER_WEIGHT = 128
_SMALL_BLOCK_COUNT = 3
_KEYS_PER_BUCKET = 1 << 20
_HALF_HASH_BITS = np.uint64(32)

SignatureFunction = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]
CandidateGenerator = Callable[[DataFrame], DataFrame]


def find_shared_keys(
    rows: DataFrame, signature_fn: SignatureFunction, n_keys: int
) -> DataFrame:
    """Return ``(key, item, tag)`` for each posting of a key shared by at least two items.

    ``signature_fn`` turns a batch into bounded slices of 64-bit hashes and their ``POSTING_DTYPE``
    records; ``n_keys`` is the estimated total number of hashes. Keys far outnumber items, so they
    are packed for the shuffle as a bucket plus 32 bits. This can cause key collisions, which only
    add false-positive candidates.
    """
    n_buckets = max(
        get_shuffle_partitions(rows.sparkSession), math.ceil(n_keys / _KEYS_PER_BUCKET)
    )

    def pack_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, postings in signature_fn(batch):
                if len(hashes):
                    yield _pack_buckets(hashes, postings, n_buckets)

    packed = rows.mapInArrow(
        pack_signatures, "bucket int, lane int, keys binary, holders binary"
    )
    n_partitions = num_partitions_for_groups(
        rows.sparkSession, n_buckets, _KEYS_PER_BUCKET * (4 + POSTING_DTYPE.itemsize)
    )
    by_lane = packed.repartition(n_partitions, "lane").groupBy("lane")
    return by_lane.applyInArrow(_unpack_shared_keys, "key bigint, item bigint, tag int")


def tiles(
    members: DataFrame, candidate_fn: CandidateGenerator, max_growth: int = 1
) -> DataFrame:
    """Replicate each ``group``'s members into tiles, so that any pair is compared at most once.

    ``members`` also has a ``node``, the ``size`` of its value, and a ``part`` (one of a few per
    group). ``candidate_fn`` receives each ``(group, part, other)`` in both orders and keeps the
    pairs whose members must be compared. The result has one row per member and tile
    (``TILE_COLUMNS``), with the member's ``block``. A tile covers the pairs between blocks ``low``
    and ``high``, or within one block if they are equal. To limit the number of blocks, each may
    grow to ``max_growth`` times ``BLOCK_WEIGHT``.
    """
    n_base_blocks = F.sum(
        F.least((F.col("size") + _MEMBER_WEIGHT) / BLOCK_WEIGHT, F.lit(1))
    )
    n_blocks = F.ceil(
        F.greatest(
            n_base_blocks / max_growth,
            F.least(n_base_blocks, F.lit(_SMALL_BLOCK_COUNT)),
        )
    )
    parts = members.groupBy("group", "part").agg(
        n_blocks.alias("n_blocks"), F.expr("count(*) n")
    )
    parts = materialize(parts)
    block_ids = F.expr("transform(sequence(0L, n_blocks - 1), i -> xxhash64(part, i))")
    other_parts = parts.select(
        "group", F.col("part").alias("other"), block_ids.alias("blocks")
    )
    candidate_pairs = candidate_fn(
        parts.join(other_parts, "group").where("part != other OR n > 1")
    )
    paired_blocks = F.flatten(F.collect_list("blocks")).alias("partners")
    by_part = materialize(
        candidate_pairs.groupBy("group", "part", "n_blocks").agg(paired_blocks)
    )

    block_id = F.xxhash64("part", F.pmod(F.xxhash64("node"), "n_blocks")).alias("block")
    joined = skew_join(members, by_part, ["group", "part"], spread_by="node")
    return joined.select("*", block_id, F.explode("partners").alias("partner")).select(
        *members.columns,
        "block",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )


def group_by_tile(df: DataFrame) -> GroupedData:
    """Group by ``TILE_COLUMNS`` across all partitions, as tiles are CPU-heavy for their size."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *TILE_COLUMNS
    ).groupBy(*TILE_COLUMNS)


def merge_labels(labels: np.ndarray, member: int, neighbours: np.ndarray) -> None:
    """Merge the components of ``member`` and ``neighbours`` in place, keeping the lowest label."""
    merge_mask = np.zeros(len(labels), bool)
    merge_mask[labels[neighbours]] = merge_mask[labels[member]] = True
    labels[merge_mask[labels]] = merge_mask.argmax()


def _pack_buckets(
    hashes: np.ndarray, holders: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack hashes and their postings into one row per bucket and lane.

    ``lane`` is the shuffle key: it selects the task that checks those keys for duplicates.
    """
    buckets = (hashes >> _HALF_HASH_BITS) % np.uint64(n_buckets)
    # A key's lane defaults to its bucket. For a hot key, two postings there are enough to detect
    # that it is shared; the rest go to a slice-specific lane, where they match each other.
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    run_starts = np.flatnonzero(is_first)
    run_ids = np.cumsum(is_first) - 1
    is_overflow = (
        (np.diff(run_starts, append=len(hashes))[run_ids] >= 4)
        & ~is_first
        & ~np.roll(is_first, 1)
    )
    lanes = buckets.copy()
    lanes[order[is_overflow]] = splitmix64(hashes.sum(keepdims=True)) % np.uint64(
        n_buckets
    )

    routing_keys = (buckets << np.uint64(1)) | (lanes != buckets)
    order = np.argsort(
        routing_keys.astype(np.min_scalar_type(2 * n_buckets)), kind="stable"
    )
    routing_keys = routing_keys[order]
    offsets = np.flatnonzero(
        np.concatenate([[True], routing_keys[1:] != routing_keys[:-1], [True]])
    )
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "lane": lanes[order[offsets[:-1]]].astype(np.int32),
            "keys": to_binary_array(hashes.astype("<u4")[order], offsets),
            "holders": to_binary_array(np.take(holders, order), offsets),
        }
    )


def _unpack_shared_keys(lane: pa.Table) -> pa.Table:
    low_bits, offsets = flatten_strings(lane["keys"].combine_chunks())
    keys = np.repeat(
        lane["bucket"].to_numpy().astype(np.int64) << 32, np.diff(offsets) // 4
    )
    keys |= low_bits.view("<u4")
    order = np.argsort(keys)
    keys = keys[order]
    equals_next = keys[1:] == keys[:-1]
    is_duplicate = np.append(equals_next, False) | np.append(False, equals_next)
    keys = keys[is_duplicate]
    order = order[is_duplicate]
    postings = np.take(
        flatten_strings(lane["holders"].combine_chunks())[0].view(POSTING_DTYPE), order
    )

    # The same item may appear in several slices, so a key only counts as shared by distinct items.
    items = postings["item"]
    is_cross_item_match = (keys[1:] == keys[:-1]) & (items[1:] != items[:-1])
    release_memory()
    is_shared = np.isin(keys, keys[1:][is_cross_item_match])
    columns = {"key": keys, "item": items, "tag": postings["tag"]}
    return pa.table({name: values[is_shared] for name, values in columns.items()})
