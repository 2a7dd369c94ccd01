"""Test token alignment against a reference that encodes full texts and enumerates token pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, product
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    get_physical_plan,
    add_conflicting_columns,
)
from wordloom.llm import tokenizer_pair
from wordloom.llm.alignment import (
    align_tokens,
    count_links,
    score_links,
    decode_token_groups,
)
from wordloom.llm.queries import (
    PIECE_FILE,
    TOKENIZER_FILE,
    load,
    token_alignments,
    tokenizer_path,
)
from wordloom.llm.tokenizer_pair import TokenizerPair
from wordloom.scaling.joins import BROADCAST_BYTES_KEY

EDGE_CASE_FRAGMENTS = [
    *"    \t\n\r\x85\xa0'.,1é語🙂",
    "s",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture
def pair():
    return TokenizerPair(tokenizer_path(TOKENIZER_FILE), tokenizer_path(PIECE_FILE))


@pytest.fixture(scope="module")
def groups_of():
    a_tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_FILE))

    def piece_to_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text):
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = b_tokenizer.encode(text or "")
        if b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return []
        # Byte-level tokens have one character per byte, so len() gives their length in bytes.
        a_index, b_index = (
            {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
            for tokens in (a_encoding.tokens, map(piece_to_bytes, b_ids))
        )
        boundaries = sorted(a_index.keys() & b_index.keys())
        a_ids = a_encoding.ids
        return [
            (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
            for start, end in zip(boundaries, boundaries[1:])
        ]

    return compute_groups


def generate_edge_case_texts():
    rng = Random(27)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        "fine and ▁ not",
        "  indented ",
        "a" * 3001,
        "=" * 999,
    ]
    return texts + [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=i % 25)) for i in range(1500)
    ]


def alignment_digests(rows, compute_groups):
    alignments = [(doc_id, compute_groups(text)) for doc_id, text in rows]
    links_per_doc = [
        [link for group in groups for link in product(*group)]
        for _, groups in alignments
    ]
    counts = Counter(link for doc_links in links_per_doc for link in set(doc_links))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, groups), doc_links in zip(alignments, links_per_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(doc_links),
            sum(counts[link] == max_counts[link[0]] for link in doc_links),
            sum(counts[link] for link in doc_links),
            serialized and sha256(serialized.encode()).hexdigest(),
        )


def test_token_groups_match_full_text_reference(
    spark, pair, groups_of, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(tokenizer_pair, "_CACHE_BYTES", 20_000)
    monkeypatch.setattr(tokenizer_pair, "_ENCODED_BYTES", 300)
    texts = [*generate_edge_case_texts(), "a very long text, " * 50_000]
    aligned_df = align_tokens(
        add_conflicting_columns(documents(spark, enumerate(texts))), pair
    )
    actual = dict(
        aligned_df.select("doc_id", decode_token_groups("alignment")).collect()
    )
    assert actual == dict(enumerate(map(groups_of, texts)))
    assert actual[texts.index("fine and ▁ not")] == []


def test_full_text_fallback_matches_per_word_alignment(pair):
    texts = pa.array(generate_edge_case_texts()[1:])
    per_word_result = [array.tolist() for array in pair.align(texts)]
    pair._sides[0].keeps_words_apart = False
    assert [array.tolist() for array in pair.align(texts)] == per_word_result


@pytest.mark.parametrize("budget", [1 << 26, 30_000, 0], ids=["all", "some", "none"])
def test_digests_match_reference_for_any_broadcast_budget(
    spark, small_warehouse, groups_of, tmp_path, settings, budget
):
    settings({BROADCAST_BYTES_KEY: str(budget)})
    texts = [
        row.text for row in load(spark, small_warehouse).collect()[:60]
    ] + generate_edge_case_texts()
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    add_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert row_multiset(token_alignments(spark, str(tmp_path))) == Counter(
        alignment_digests(rows, groups_of)
    )


def test_counts_links_of_large_group_without_materializing_them(spark, pair):
    aligned_df = align_tokens(documents(spark, [(1, "_" * 1_100_000)]), pair)
    (row,) = score_links(
        add_conflicting_columns(aligned_df), count_links(aligned_df)
    ).collect()
    assert row.n_links == row.n_best == row.count_sum > 10**9
    assert row["odd.name"] == row["row"] == "extra"


def test_plan_has_single_python_eval_and_no_shuffle(spark, small_warehouse):
    plan = get_physical_plan(token_alignments(spark, small_warehouse))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark, pair):
    aligned_df = align_tokens(documents(spark, []), pair)
    counts_df = count_links(aligned_df)
    assert counts_df.collect() == score_links(aligned_df, counts_df).collect() == []
