"""Test byte-level BPE against tiktoken as the reference implementation."""

from __future__ import annotations

import string
import sys
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    add_conflicting_columns,
)
from wordloom.llm import bpe
from wordloom.llm.pieces import dictionary_encode_pieces, word_starts
from wordloom.llm.queries import RANK_FILE, bpe_round_trip, load, tokenizer_path

EDGE_CASE_CHARS = " \t\n\r\x1c\x85\xa0  　'.,sdlretv1²é語🙂"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(tokenizer_path(RANK_FILE))


def build_tiktoken_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(spark, texts, vocabulary):
    reference = build_tiktoken_encoding(vocabulary)
    encoded_df = bpe.encode(
        add_conflicting_columns(documents(spark, enumerate(texts))), vocabulary
    )
    rows = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        assert ids == reference.encode_ordinary(texts[doc_id] or ""), texts[doc_id]
        assert decoded == (texts[doc_id] or "").encode()


def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, small_warehouse, monkeypatch, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 50_000)
    rng = Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(row.text for row in load(spark, small_warehouse).collect()),
    ]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=30)) for _ in range(500)]
    texts += [
        "a" * 20_001,
        "ab" * 5000,
        " " * 3001 + "x",
        "=" * 999,
        "0" * 777,
        "lorem " * 100_000,
    ]
    texts += ["".join(rng.choices(string.ascii_lowercase, k=20_000))]
    texts += ["".join(rng.choices(["the", "ing", "er", "on", "tion"], k=400))]
    texts += ["".join(rng.choices(string.digits, k=300_000)), "a" * 127, "=" * 128]
    assert_matches_tiktoken(spark, texts, vocabulary)


def test_multilingual_vocabulary_with_broadcast_disabled(spark, as_if_large):
    vocabulary = bpe.Vocabulary.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assert_matches_tiktoken(
        spark, [*EDGE_CASE_TEXTS, "Привет, мир! 你好，世界。" * 20], vocabulary
    )


def test_contraction_splitting_matches_tiktoken_for_all_code_points(vocabulary):
    reference = build_tiktoken_encoding(vocabulary)
    pre_tokenizer = bpe._PreTokenizer(vocabulary)
    (contraction_id,) = reference.encode_ordinary("'s")
    texts = [
        f"{chr(cp)}'s" for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000
    ]
    words = pre_tokenizer.words(pa.array(texts))
    last_word_lengths = (
        words.flatten().value_lengths().to_numpy()[words.offsets.to_numpy()[1:] - 1]
    )
    expected = [reference.encode_ordinary(text)[-1] == contraction_id for text in texts]
    assert ((last_word_lengths == 2) == expected).all()


def test_round_trip_returns_digests_of_ids_and_decoded_text(
    spark, vocabulary, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "\u088f's"]
    reference = build_tiktoken_encoding(vocabulary)
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(bpe_round_trip(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        ids = reference.encode_ordinary(text or "")
        hashes = (
            sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text or "")
        )
        assert row[1:] == (len(ids), *hashes)


def test_encodes_rows_independently(spark, vocabulary):
    rows = [(None, "Hello world"), (1, "Hello world"), (1, "Hello world")]
    encoded_rows = bpe.encode(documents(spark, rows), vocabulary).collect()
    assert encoded_rows == [(doc_id, [15496, 995]) for doc_id, _ in rows]
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark, vocabulary):
    def decode_ids(ids):
        column = bpe.decode(F.lit(ids).cast("array<int>"), vocabulary)
        return spark.range(1).select(column).first()[0]

    assert decode_ids([vocabulary.byte_ids[0xF0]]) == b"\xf0"
    assert decode_ids(None) is None
    with pytest.raises(PySparkException, match="unknown token id 60000"):
        decode_ids([60_000])


def test_rejects_malformed_vocabularies():
    single_byte_ranks = {bytes([value]): value for value in range(256)}
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="cannot be merged"):
        bpe.Vocabulary({**single_byte_ranks, b"abc": 256})


def test_round_trip_plan_has_no_shuffle(spark, small_warehouse):
    assert "Exchange" not in get_physical_plan(
        bpe_round_trip(spark, small_warehouse).select("n_tokens")
    )


@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=4))
def test_splitting_at_word_starts_preserves_regex_matches(texts):
    pieces, indices = dictionary_encode_pieces(pa.array(texts), word_starts)
    for text, piece_indices in zip(texts, indices.to_pylist()):
        matches = [
            regex.findall(bpe.SPLIT_PATTERN, pieces[i].as_py().decode())
            for i in piece_indices
        ]
        assert sum(matches, []) == regex.findall(bpe.SPLIT_PATTERN, text)
