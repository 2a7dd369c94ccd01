"""Test sequence packing against whole-document tokenization and linear-scan first fit."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    prose,
    add_conflicting_columns,
)
from wordloom.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from wordloom.llm.queries import TOKENIZER_FILE, load, packed_pieces, tokenizer_path
from wordloom.llm.shipping import TASK_BYTES, num_partitions_for_groups


@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_sizes, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bin_id = next(
            b for b, size in enumerate(bin_sizes) if size + lengths[item] <= 20
        )
        expected[item] = (bin_id, bin_sizes[bin_id])
        bin_sizes[bin_id] += lengths[item]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 20)))) == expected


def assert_contiguous_packing(chunks, max_tokens):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= max_tokens
    return sequence_lengths


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunks_reconstruct_every_document(spark, small_warehouse, settings, name):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = Random(16)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, prose(rng, 100_000), " a" * 127, " a" * 128]
    texts += [
        "".join(rng.choices(" \t\n\x1c\x85\xa0　'.sdl1é語🙂", k=30)) for _ in range(300)
    ]
    texts += [row.text for row in load(spark, small_warehouse).collect()]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)))
    packed_df = pack_documents(
        docs, tokenizer_path(name), 128, end_id=7, group_bytes=100_000
    )
    chunks = packed_df.collect()

    assert_contiguous_packing(chunks, 128)
    token_ids = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(token_ids[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length
        )
        token_ids[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert all(chunk.doc_tokens == len(token_ids[chunk.doc_id]) for chunk in chunks)
    for doc_id, text in enumerate(texts):
        assert token_ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            7,
        ]


def test_padding_is_below_two_percent(spark, medium_warehouse):
    sequence_lengths = assert_contiguous_packing(
        packed_pieces(spark, medium_warehouse).collect(), 1024
    )
    assert sequence_lengths.total() / (1024 * len(sequence_lengths)) > 0.98


def test_chunk_checksum_is_crc32_of_token_ids(spark, tmp_path):
    documents(spark, [(1, "Hello world")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (chunk,) = packed_pieces(spark, str(tmp_path)).collect()
    assert chunk.ids_crc32 == zlib.crc32(np.array([15496, 995, 0], "<u4").tobytes())


def test_packs_duplicate_and_null_id_rows_regardless_of_partitioning(spark):
    docs = documents(
        spark, [(None, "Hello world")] * 300 + [(i, "Hello") for i in range(50)]
    )
    baseline_df, repartitioned_df = (
        pack_documents(df, tokenizer_path(TOKENIZER_FILE), 8, group_bytes=2000)
        for df in (docs, docs.repartition(3))
    )
    assert (
        assert_contiguous_packing(baseline_df.collect(), 8).total() == 300 * 3 + 50 * 2
    )
    assert row_multiset(baseline_df) == row_multiset(repartitioned_df)


def test_groups_share_partitions_without_changing_the_result(spark, settings):
    docs = documents(spark, [(i, "Hello" + " world" * (i % 7)) for i in range(300)])
    baseline_df = pack_documents(
        docs, tokenizer_path(TOKENIZER_FILE), 16, group_bytes=500
    )
    settings({"spark.sql.shuffle.partitions": "19"})
    more_partitions_df = pack_documents(
        docs, tokenizer_path(TOKENIZER_FILE), 16, group_bytes=500
    )
    assert (
        baseline_df.rdd.getNumPartitions()
        < more_partitions_df.rdd.getNumPartitions()
        == 19
    )
    assert row_multiset(baseline_df) == row_multiset(more_partitions_df)
    assert num_partitions_for_groups(spark, 3, 1) == 3
    assert num_partitions_for_groups(spark, 16_000_000, TASK_BYTES // 16) == 1_000_000


def test_sequences_are_padded(spark):
    docs = documents(spark, [(1, "Hello world"), (2, None)])
    packed_df = pack_documents(docs, tokenizer_path(TOKENIZER_FILE), 6)
    (sequence,) = assemble_sequences(packed_df, 6, pad_id=50256).collect()
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        4,
        [1, 2],
        [0, 3],
    )
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        15496,
        995,
        0,
        0,
        50256,
        50256,
    ]


def test_handles_empty_input(spark):
    assert (
        pack_documents(documents(spark, []), tokenizer_path(TOKENIZER_FILE)).collect()
        == []
    )
