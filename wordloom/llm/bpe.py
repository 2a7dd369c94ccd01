"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

The corpus is reduced to its distinct words, and BPE merges are applied to their bytes in the JVM
using a literal map of merge ranks. The token ids of the most frequent words are then broadcast as
a size-limited lookup cache, and cache misses are encoded inline. Only distinct words are shuffled,
never document text or tokens.
"""

from __future__ import annotations

import base64
import heapq
import json
import sys
from array import array
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import (
    iter_bounded_ranges,
    flatten_strings,
    flatten_lists,
    to_list_array,
)
from wordloom.llm.columns import let, text_or_empty
from wordloom.llm.pieces import (
    dictionary_encode_pieces,
    lookup_cached_pieces,
    gather_and_flatten,
    word_starts,
)
from wordloom.llm.shipping import configure_arrow_batch_size
from wordloom.scaling.joins import select_hot_rows
from wordloom.scaling.scratch import materialize, scratch_scope

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 10 << 20
_CHUNKS_PER_BATCH = 1 << 18
# Spark map lookups are linear scans, so the rank map is split into this (prime) number of buckets.
_RANK_BUCKETS = 32_749
# Merging is quadratic in word length, so longer words are split first.
_MAX_WORD_LENGTH = 128
_POSITION_BITS = 32
# Placeholder characters (not letters, numbers or whitespace), keyed by UTF-8 byte length.
_SYMBOL_BY_UTF8_LENGTH = {2: "§", 3: "€", 4: "🙂"}


class Vocabulary:
    """A BPE vocabulary: tokens indexed by rank, and the merge rules that produce them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        missing = [value for value in range(256) if bytes([value]) not in ranks]
        if missing:
            raise ValueError(
                f"a byte-level vocabulary needs every byte, but lacks {missing[:5]}"
            )
        self.byte_ids = [ranks[bytes([value])] for value in range(256)]
        self.merges = {
            _find_last_merge(t, ranks): rank for t, rank in ranks.items() if len(t) > 1
        }
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = [by_rank.get(rank) for rank in range(max(by_rank) + 1)]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a ``.tiktoken`` file: one base64-encoded token per line, followed by its rank."""
        lines = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls({base64.b64decode(token): int(rank) for token, _, rank in lines})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text, without special tokens, and return ``(doc_id, ids)``.

    Null or empty text yields no tokens. Rows are independent, so null and duplicate document ids
    pass through; other columns are ignored. Among pairs of equal rank the leftmost merges first.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    configure_arrow_batch_size(docs.sparkSession)
    pre_tokenizer = _PreTokenizer(vocabulary)
    runs = _split_into_runs(
        texts, pre_tokenizer, _encode_frequent_chunks(texts, pre_tokenizer, vocabulary)
    )

    def encode_run(run: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, run).otherwise(_apply_bpe_merges(run, vocabulary))

    # A generator stops the optimiser from re-evaluating the merges for each reference to the ids.
    ids = F.explode(F.array(F.flatten(F.transform("runs", encode_run))))
    return runs.select("doc_id", ids.alias("ids"))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; an unknown id raises."""
    base64_tokens = [
        None if t is None else base64.b64encode(t).decode() for t in vocabulary.tokens
    ]
    # Only strings can be joined in one pass. Casting to string and back preserves the bytes.
    tokens = _large_literal(base64_tokens, "array<binary>").cast("array<string>")

    def lookup_token(token_id: Column) -> Column:
        unknown_id_error = F.raise_error(
            F.format_string("unknown token id %s", token_id)
        )
        return F.coalesce(F.get(tokens, token_id), unknown_id_error)

    return F.array_join(F.transform(ids, lookup_token), "").cast("binary")


class _PreTokenizer:
    """Splits text chunks, which are mostly single words, into the words that BPE operates on."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._stand_ins = _stand_ins()
        self._byte_ids = vocabulary.byte_ids
        self._merges = vocabulary.merges
        self._joinable = np.zeros((256, 256), bool)
        for left, right in vocabulary.merges:
            self._joinable[vocabulary.tokens[left][-1], vocabulary.tokens[right][0]] = (
                True
            )

    def words(self, chunks: pa.Array) -> pa.Array:
        """Split each chunk into a list of words, each represented as a list of bytes."""
        words, indices = dictionary_encode_pieces(chunks, self._match_starts)
        data, offsets = flatten_strings(words.take(indices.flatten()))
        return to_list_array(
            to_list_array(data.astype(np.int32), offsets), indices.offsets
        )

    def _match_starts(self, chunks: pa.Array) -> np.ndarray:
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        texts = (
            text if text.isascii() else text.translate(self._stand_ins)
            for text in texts
        )
        data, offsets = flatten_strings(
            pa.array(chain(*map(self._pattern.findall, texts)))
        )
        # Also split between bytes that no merge rule joins, to keep words short.
        is_start = np.append(True, ~self._joinable[data[:-1], data[1:]])
        is_start[offsets[:-1]] = True
        boundaries = np.append(np.flatnonzero(is_start), len(data))
        for i in np.flatnonzero(np.diff(boundaries) > _MAX_WORD_LENGTH):
            word_slice = slice(boundaries[i], boundaries[i + 1])
            is_start[word_slice] = self._lasting_starts(data[word_slice])
        return is_start

    def _lasting_starts(self, word: np.ndarray) -> list[bool]:
        """Return a mask of token starts after all merges, using a heap in ``O(n log n)`` time."""
        ids = [*(self._byte_ids[byte] for byte in word.tolist()), None]
        prev_pos = array("i", range(-1, len(ids)))
        next_pos = array("i", range(1, len(ids) + 1))
        heap: list[int] = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (pair := (ids[pos], ids[next_pos[pos]])) in self._merges:
                heapq.heappush(heap, self._merges[pair] << _POSITION_BITS | pos)

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << _POSITION_BITS)
            right = next_pos[pos]
            if self._merges.get((ids[pos], ids[right])) == rank:
                ids[pos], ids[right] = rank, None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(pos)
                push_candidate(prev_pos[pos])
        return [token_id is not None for token_id in ids[:-1]]


@cache
def _stand_ins() -> dict[int, str]:
    """Map letters and numbers newer than ``tiktoken``'s Unicode tables to placeholder symbols.

    They are detected by a round trip through a byte-only vocabulary, in which ``tiktoken`` keeps
    only the characters that its pattern matches.
    """
    pattern = r"[\p{L}\p{N}]"
    ranks = {bytes([value]): value for value in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    matches = regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    unsupported = set(matches) - set(
        probe.decode(probe.encode_ordinary("".join(matches)))
    )
    return {
        ord(char): _SYMBOL_BY_UTF8_LENGTH[len(char.encode())] for char in unsupported
    }


def _iter_chunk_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.Array, pa.ListArray]]:
    """Yield the document ids, distinct chunks and per-document chunk indices of each block."""
    for first_batch in batches:
        buffer = [first_batch]
        while sum(b.nbytes for b in buffer) < _BLOCK_BYTES and (
            batch := next(batches, None)
        ):
            buffer.append(batch)
        block = pa.concat_batches(buffer)
        buffer.clear()
        yield block["doc_id"], *dictionary_encode_pieces(block["text"], word_starts)


def _encode_frequent_chunks(
    texts: DataFrame, pre_tokenizer: _PreTokenizer, vocabulary: Vocabulary
) -> pa.RecordBatch:
    """Return ``(piece, ids)`` for the most frequent chunks within the measured broadcast budget."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks, indices in _iter_chunk_blocks(batches):
            yield pa.record_batch(
                {"piece": chunks, "n": np.bincount(flatten_lists(indices)[0])}
            )

    @F.arrow_udf("array<array<int>>")
    def split_words(chunks: pa.Array) -> pa.Array:
        return pre_tokenizer.words(chunks)

    spark = texts.sparkSession
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    by_chunk = texts.mapInArrow(count_chunks, "piece binary, n bigint").groupBy("piece")
    ids = F.flatten(
        F.transform("words", lambda word: _apply_bpe_merges(word, vocabulary))
    )
    with scratch_scope(spark):
        chunk_counts = materialize(by_chunk.agg(F.sum("n").alias("n")).where("n > 1"))
        hot_chunks = select_hot_rows(
            chunk_counts, "n", _entry_bytes(F.lit(2))
        ).repartition(parallelism, "piece")
        encoded = hot_chunks.withColumn("words", split_words("piece")).select(
            "piece", "n", ids.alias("ids")
        )
        cache_entries = select_hot_rows(
            materialize(encoded), "n", _entry_bytes(F.size("ids"))
        )
        table = cache_entries.drop("n").toArrow()
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def _entry_bytes(n_ids: Column) -> Column:
    """Return the Arrow size in bytes of a cache entry: the piece, its ids and both offsets."""
    return F.length("piece") + 4 * (n_ids + 2)


def _split_into_runs(
    texts: DataFrame, pre_tokenizer: _PreTokenizer, chunk_cache: pa.RecordBatch
) -> DataFrame:
    """Return ``(doc_id, runs)``, alternating cached token ids and the bytes of an uncached word."""
    broadcast_cache = texts.sparkSession.sparkContext.broadcast(chunk_cache)

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunks, indices in _iter_chunk_blocks(batches):
            cached, uncached, order = lookup_cached_pieces(
                chunks, broadcast_cache.value
            )
            words = pre_tokenizer.words(uncached)
            parts = pa.concat_arrays([cached, words.flatten()])
            offsets = np.append(
                np.arange(len(cached)), len(cached) + words.offsets.to_numpy()
            )
            chunk_parts = to_list_array(
                np.arange(len(parts), dtype=np.int32), offsets
            ).take(order)
            for start, stop in iter_bounded_ranges(
                indices.offsets.to_numpy(), _CHUNKS_PER_BATCH
            ):
                runs = _build_alternating_runs(
                    gather_and_flatten(indices[start:stop], chunk_parts),
                    parts,
                    len(cached),
                )
                yield pa.record_batch({"doc_id": doc_ids[start:stop], "runs": runs})

    return texts.mapInArrow(build_runs, "doc_id bigint, runs array<array<int>>")


def _build_alternating_runs(
    documents: pa.ListArray, parts: pa.ListArray, n_cached: int
) -> pa.ListArray:
    """Expand each document's part indices into runs, split before and after each uncached part."""
    indices, doc_offsets = flatten_lists(documents)
    values, offsets = flatten_lists(parts.take(indices))
    uncached = np.flatnonzero(indices >= n_cached)
    runs = to_list_array(
        values, offsets[np.sort(np.concatenate([doc_offsets, uncached, uncached + 1]))]
    )
    return to_list_array(
        runs, np.arange(len(doc_offsets)) + 2 * np.searchsorted(uncached, doc_offsets)
    )


def _apply_bpe_merges(word: Column, vocabulary: Vocabulary) -> Column:
    """Apply BPE merges to the bytes of a word, lowest rank first, until none applies."""
    byte_ids = _large_literal(vocabulary.byte_ids, "array<int>")

    def make_state(ids: Column, finished: Column) -> Column:
        return F.struct(ids.alias("ids"), finished.alias("finished"))

    def merge_step(acc: Column, _: Column) -> Column:
        ids = acc["ids"]

        def apply_best_merge(best_merge: Column) -> Column:
            merged = F.when(best_merge.isNull(), ids).otherwise(
                _apply_merge(ids, best_merge)
            )
            return make_state(merged, best_merge.isNull())

        next_state = let(_find_best_merge(ids, vocabulary), apply_best_merge)
        return F.when(acc["finished"], acc).otherwise(next_state)

    # Every merge shortens the word, so one iteration per byte is always enough.
    initial_state = make_state(
        F.transform(word, lambda byte: byte_ids[byte]), F.lit(False)
    )
    return F.aggregate(word, initial_state, merge_step, lambda acc: acc["ids"])


def _find_best_merge(ids: Column, vocabulary: Vocabulary) -> Column:
    """Return the lowest merge rank and its position packed in a long, or null if no pair merges."""
    vocab_size = len(vocabulary.tokens)
    buckets: list[dict[int, int]] = [{} for _ in range(_RANK_BUCKETS)]
    for (left, right), rank in vocabulary.merges.items():
        pair_key = left * vocab_size + right
        buckets[pair_key % _RANK_BUCKETS][pair_key] = rank << _POSITION_BITS
    rank_map = _large_literal(buckets, "array<map<string, bigint>>")

    def pack_rank_and_position(pair_key: Column, pos: Column) -> Column:
        return rank_map[pair_key % _RANK_BUCKETS][pair_key.cast("string")] + pos

    pair_keys = F.transform(
        ids, lambda left, i: F.get(ids, i + 1) + left.cast("long") * vocab_size
    )
    return F.array_min(F.transform(pair_keys, pack_rank_and_position))


def _apply_merge(ids: Column, packed_merge: Column) -> Column:
    token_id = F.shiftright(packed_merge, _POSITION_BITS).cast("int")
    pos = packed_merge.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
    prefix = F.slice(ids, 1, pos)
    suffix = F.slice(ids, pos + 3, F.size(ids))
    return F.flatten(F.array(prefix, F.array(token_id), suffix))


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the pair of ids that merges into ``token`` once all lower-ranked merges have run."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in zip(parts, parts[1:])
        ]
        pos = pair_ranks.index(min(pair_ranks))
        if pair_ranks[pos] >= token_rank:
            raise ValueError(f"{token!r} cannot be merged from tokens of lower rank")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def _large_literal(values: list, kind: str) -> Column:
    """Build a large constant column from JSON.

    The optimiser parses it once, whereas ``lit`` would send it element by element.
    """
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), kind)
