"""Vectorized word splitting, word hashing and shingle hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wordloom.llm.batches import (
    to_binary_array,
    flatten_strings,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

# Two sets of word separator bytes. Non-ASCII bytes are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(value for value in range(128) if not chr(value).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 8


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat array of ASCII-lowercased words, with per-text offsets."""
    data, offsets = flatten_strings(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts, ends = (
        np.flatnonzero(is_word_byte & ~mask)
        for mask in (continues_word[:-1], continues_word[1:])
    )
    word_bytes = np.frombuffer(
        raw.translate(bytes(range(256)).lower(), separators), np.uint8
    )
    words = to_binary_array(word_bytes, lengths_to_offsets(ends - starts + 1)).view(
        pa.string()
    )
    return words, np.searchsorted(starts, offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a uint64 hash of each word, computed in 8-byte chunks. Words must be non-empty."""
    data, offsets = flatten_strings(words)
    padded = np.append(data, np.zeros(_CHUNK_BYTES, np.uint8))
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_chunks = -(-np.diff(offsets) // _CHUNK_BYTES)
    chunk_starts = concat_ranges(offsets[:-1], n_chunks, _CHUNK_BYTES)
    remaining_bytes = np.repeat(offsets[1:], n_chunks) - chunk_starts
    excess_bits = 8 * np.maximum(_CHUNK_BYTES - remaining_bytes, 0)
    chunks = chunk_view[chunk_starts] << excess_bits.view(np.uint64)
    prefix_sums = np.cumsum(
        splitmix64(chunks + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER)
    )
    return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``shingle_size``-word shingles in order, and per-text offsets.

    A shorter non-empty text yields one shingle, hashed as if ``shingle_size`` were its word count.
    """
    n_words = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    rolling_hashes = padded[shingle_size - 1 :].copy()
    for shift in reversed(range(shingle_size - 1)):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    n_shingles = np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(n_words))
    return splitmix64(
        rolling_hashes[concat_ranges(starts, n_shingles)]
    ), lengths_to_offsets(n_shingles)


def slice_word_spans(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Return the list of words in each span defined by ``starts`` and ``lengths``."""
    return to_list_array(
        words.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )
