"""Split a batch of texts into deduplicated pieces so that each piece is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.llm.batches import (
    to_binary_array,
    iter_bounded_ranges,
    flatten_strings,
    flatten_lists,
    to_list_array,
    release_memory,
)

# Temporary arrays are a few times the size of the slice being processed.
_SLICE_SIZE = 1 << 20
_IS_ASCII_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# The leading UTF-8 byte of every character that any regex dialect treats as whitespace.
_MAY_START_SPACE = np.isin(
    range(256), list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")
)


def uses_default_pretokenizer(tokenizer_config: dict) -> bool:
    """Return whether a ``tokenizers`` config only splits on the default byte-level regex.

    Only then does a word get the same token ids in isolation as in context.
    """
    pretokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        (pretokenizer.get("type"), pretokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not pretokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and all(token["special"] for token in tokenizer_config.get("added_tokens", ()))
    )


def word_starts(texts: pa.Array) -> np.ndarray:
    """Return a mask of the bytes where the default byte-level regex always starts a new match.

    These are a space before a visible character, and an ASCII non-letter after an ASCII letter.
    Pre-tokenizing the pieces between them gives the same matches as pre-tokenizing the whole text.
    """
    data, offsets = flatten_strings(texts)
    is_letter = _IS_ASCII_LETTER[data]
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (data[:-1] == ord(" ")) & ~_MAY_START_SPACE[data[1:]]
    is_start[offsets[offsets > 0] - 1] = (
        False  # The lookahead must not cross into the next text.
    )
    is_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_start


def lone_spaces(texts: pa.Array) -> np.ndarray:
    """Return a mask of the single spaces in ``word_starts``, where SentencePiece also splits."""
    data, offsets = flatten_strings(texts)
    is_space = data == ord(" ")
    is_start = np.zeros(len(data), bool)
    is_start[1:-1] = is_space[1:-1] & ~is_space[:-2] & ~_MAY_START_SPACE.take(data[2:])
    is_start[offsets[offsets > 0] - 1] = False
    return is_start


def dictionary_encode_pieces(
    strings: pa.Array, find_starts: Callable[[pa.Array], np.ndarray]
) -> tuple[pa.Array, pa.ListArray]:
    """Split non-null strings at the bytes marked by ``find_starts`` and dictionary-encode them.

    Returns the distinct pieces as bytes, and each string's list of dictionary indices.
    """
    _, all_offsets = flatten_strings(strings)
    pieces = []
    list_offsets = [np.zeros(1, np.int64)]
    n_pieces = 0
    for start, stop in iter_bounded_ranges(all_offsets, _SLICE_SIZE):
        data, offsets = flatten_strings(strings[start:stop])
        is_boundary = np.append(find_starts(strings[start:stop]), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces.append(to_binary_array(data, boundaries))
        list_offsets.append(n_pieces + np.searchsorted(boundaries, offsets[1:]))
        n_pieces += len(boundaries) - 1
    encoded = pa.chunked_array(pieces, pa.binary()).dictionary_encode().combine_chunks()
    pieces.clear()
    release_memory()
    return encoded.dictionary, to_list_array(
        encoded.indices, np.concatenate(list_offsets)
    )


def lookup_cached_pieces(
    pieces: pa.Array, cache: pa.RecordBatch
) -> tuple[pa.ListArray, pa.Array, np.ndarray]:
    """Look up distinct pieces in a ``(piece, ids)`` cache.

    Returns the token ids of the cache hits, the pieces that missed, and each piece's index in the
    concatenation of hits and misses.
    """
    matches = pc.index_in(cache["piece"], pieces)
    hit_indices = matches.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
    ids = to_list_array(*flatten_lists(cache["ids"].filter(matches.is_valid())))
    release_memory()
    return (
        ids,
        pieces.take(miss_indices),
        np.argsort(np.append(hit_indices, miss_indices)),
    )


def gather_and_flatten(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """For each row of ``indices``, concatenate the entries of ``lists`` at those indices."""
    flat_indices, offsets = flatten_lists(indices)
    values, value_offsets = flatten_lists(lists.take(flat_indices))
    release_memory()
    return to_list_array(values, value_offsets[offsets])
