"""Pack tokenized documents into training sequences with little padding.

Documents are hash-partitioned into groups of bounded size, which is the only shuffle. Each group
is tokenized and packed independently using first-fit decreasing. Token IDs are stored as unsigned
32-bit little-endian integers, so a data loader can memory-map them directly.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordloom.llm.batches import (
    to_binary_array,
    flatten_strings,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from wordloom.llm.columns import text_or_empty
from wordloom.llm.pieces import (
    dictionary_encode_pieces,
    lookup_cached_pieces,
    uses_default_pretokenizer,
    gather_and_flatten,
    word_starts,
)
from wordloom.llm.shipping import (
    broadcast_model,
    num_partitions_for_groups,
    configure_arrow_batch_size,
)

GROUP_BYTES = 8 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Per-row overhead added to the text size, so empty texts also count toward the group size.
_ROW_BYTES = 64
_CACHE_BYTES = 20 << 20
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 1024,
    end_id: int = 0,
    seed: int = 0,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` for each piece.
    ``end_id`` is appended to every document, and special-token strings are encoded as plain text.
    A document is split only if it exceeds ``max_tokens``, into full sequences and a remainder.
    ``start`` is the piece's position in its document and ``offset`` its position in its sequence,
    which has no gaps. The result depends on the rows and ``seed``, but not on input partitioning.

    Null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows
    with a null ID. Pieces of equal length are packed in random order. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError(f"a sequence needs room for a token, got {max_tokens}")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.agg(
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
    ).first()[0]
    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = broadcast_model(
        docs.sparkSession, _CachedTokenizer(Path(tokenizer_file).read_text("utf-8"))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for group in _groups(batches, 2 * group_bytes):
            next_sequence_id = max(next_sequence_id, group["group"][0].as_py() << 32)
            token_ids, offsets = tokenizer_broadcast.value.encode(group["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            pieces = _pack_group(
                group["doc_id"], token_ids, offsets, max_tokens, next_sequence_id
            )
            next_sequence_id = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield pieces

    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    n_partitions = num_partitions_for_groups(docs.sparkSession, n_groups, group_bytes)
    partitioned = texts.withColumn(
        "group", F.pmod(row_hash, F.lit(n_groups))
    ).repartition(n_partitions, "group")
    return partitioned.sortWithinPartitions("group", row_hash).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    Returns ``(sequence_id, n_tokens, doc_ids, offsets, ids)``, padding ``ids`` to ``max_tokens``.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(concatenated_ids, max_tokens * _TOKEN_ID_DTYPE.itemsize, padding).alias(
            "ids"
        ),
    )


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign items, longest first, to the first bin that fits. Return their bins and offsets.

    Bins are the leaves of a tournament tree whose nodes store the maximum free capacity in their
    subtree, so each item needs one top-down search and one bottom-up update.
    """
    n_leaves = 1 << max(0, len(lengths) - 1).bit_length()
    max_free = [capacity] * (2 * n_leaves)
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length, node = lengths[item], 1
        while node < n_leaves:
            node = 2 * node + (max_free[2 * node] < length)
        bins[item], offsets[item] = node - n_leaves, capacity - max_free[node]
        max_free[node] -= length
        while node := node // 2:
            max_free[node] = max(max_free[2 * node], max_free[2 * node + 1])
    return bins, offsets


class _CachedTokenizer:
    """Tokenizer that loads once per worker and caches token IDs by word until the cache is full."""

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        self._known = pa.record_batch(
            {"piece": pa.array([], pa.binary()), "ids": _to_token_id_lists([])}
        )
        self._by_word = uses_default_pretokenizer(json.loads(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        if not self._by_word:
            return flatten_lists(
                _to_token_id_lists([self._ids(text.as_py()) for text in texts])
            )
        words, word_indices = dictionary_encode_pieces(texts, word_starts)
        cached_ids, new_words, order = lookup_cached_pieces(words, self._known)
        new_ids = _to_token_id_lists(
            [self._ids(word.as_py().decode()) for word in new_words]
        )
        if self._known.nbytes + new_words.nbytes + new_ids.nbytes <= _CACHE_BYTES:
            new_entries = pa.record_batch({"piece": new_words, "ids": new_ids})
            self._known = pa.concat_batches([self._known, new_entries])
        return flatten_lists(
            gather_and_flatten(
                word_indices, pa.concat_arrays([cached_ids, new_ids]).take(order)
            )
        )

    def _ids(self, text: str) -> bytes:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _to_token_id_lists(encoded: list[bytes]) -> pa.ListArray:
    data, offsets = flatten_strings(pa.array(encoded, pa.binary()))
    return to_list_array(data.view(np.uint32), offsets // _TOKEN_ID_DTYPE.itemsize)


def _groups(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows by group, splitting groups that duplicate rows push over ``max_bytes``."""
    buffer, current_group, buffer_bytes = [], None, 0
    for batch in batches:
        start = 0
        row_sizes = np.diff(flatten_strings(batch["text"])[1]) + _ROW_BYTES
        for row, (group, row_size) in enumerate(
            zip(batch["group"].to_numpy(), row_sizes.tolist())
        ):
            if buffer_bytes and (
                group != current_group or buffer_bytes + row_size > max_bytes
            ):
                yield pa.concat_batches([*buffer, batch[start:row]])
                buffer, start, buffer_bytes = [], row, 0
            current_group = group
            buffer_bytes = buffer_bytes + row_size
        buffer.append(batch[start:])
    if buffer_bytes:
        yield pa.concat_batches(buffer)


def _pack_group(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    max_tokens: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets).astype(np.int64)
    n_pieces = -(-doc_tokens // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_pieces)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(n_pieces)[doc_indices]
    ) * max_tokens
    lengths = np.minimum(doc_tokens[doc_indices] - starts, max_tokens)
    bins, bin_offsets = first_fit_decreasing(lengths.tolist(), max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": first_sequence_id + np.array(bins, np.int64),
            "offset": np.array(bin_offsets, np.int64),
            "ids": to_binary_array(
                token_ids.astype(_TOKEN_ID_DTYPE, copy=False),
                lengths_to_offsets(lengths),
            ),
        }
    )
