"""Test the shared-signature search against a brute-force grouping by key."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np

from wordloom.llm.batches import splitmix64
from wordloom.llm.candidates import POSTING_DTYPE, find_shared_keys


def test_finds_shared_keys_with_many_buckets_per_task(spark):
    rng = Random(21)
    key_item_pairs = {
        (rng.randrange(1, 4000), rng.randrange(1000)) for _ in range(2000)
    }
    key_item_pairs |= {(0, item) for item in range(1000)}

    def compute_signatures(batch):
        postings = np.zeros(len(batch), POSTING_DTYPE)
        postings["item"] = batch["item"].to_numpy()
        yield splitmix64(batch["key"].to_numpy().astype(np.uint64)), postings

    def build_posting_lists(pairs):
        items_by_key = defaultdict(list)
        for key, item in sorted(pairs):
            items_by_key[key].append(item)
        return sorted(items_by_key.values())

    pairs_df = spark.createDataFrame(list(key_item_pairs), "key long, item long")
    actual = (
        find_shared_keys(pairs_df, compute_signatures, n_keys=100_000_000)
        .select("key", "item")
        .collect()
    )
    assert build_posting_lists(actual) == [
        items for items in build_posting_lists(key_item_pairs) if len(items) > 1
    ]
