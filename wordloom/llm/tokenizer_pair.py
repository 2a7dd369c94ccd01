"""Align the output of two tokenizers by grouping tokens at shared byte boundaries."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordloom.llm.batches import (
    to_binary_array,
    iter_bounded_ranges,
    flatten_strings,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from wordloom.llm.pieces import (
    dictionary_encode_pieces,
    lone_spaces,
    lookup_cached_pieces,
    uses_default_pretokenizer,
    gather_and_flatten,
)

_SENTENCEPIECE_SPACE = "▁"
_CACHE_BYTES = 32 << 20
_ENCODED_BYTES = 1 << 17
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenizerPair:
    """A byte-level ``tokenizers`` tokenizer (A) paired with a SentencePiece model (B).

    B prepends a space to each text, so A's input gets one too. Neither adds special tokens, and
    special-token strings are encoded as plain text. Each worker loads both tokenizers once and
    caches word alignments until the cache is full.
    """

    def __init__(self, byte_level_path: str, sentencepiece_path: str):
        self._sides = _ByteLevelTokenizer(byte_level_path), _SentencePieceTokenizer(
            sentencepiece_path
        )
        empty_ids = pa.array([], pa.list_(pa.int32()))
        self._known = pa.record_batch(
            {"piece": pa.array([], pa.binary()), "ids": empty_ids}
        )

    def align(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened alignment groups of non-null texts, and per-text offsets.

        Each group is its A token IDs followed by the bitwise complements of its B IDs (negative).
        A text has no groups if it is empty or does not round-trip exactly through both tokenizers.
        """
        data, offsets = flatten_strings(texts)
        padded = np.insert(data, offsets[:-1], ord(" "))
        prefixed_texts = to_binary_array(padded, offsets + np.arange(len(offsets)))
        split_on_words = all(tokenizer.keeps_words_apart for tokenizer in self._sides)
        words, word_id_lists = dictionary_encode_pieces(
            prefixed_texts, lone_spaces if split_on_words else _empty_start_mask
        )
        cached_groups, new_words, order = lookup_cached_pieces(words, self._known)
        batch_ranges = iter_bounded_ranges(
            flatten_strings(new_words)[1], _ENCODED_BYTES
        )
        groups = pa.concat_arrays(
            [cached_groups, *(self._groups(new_words[i:j]) for i, j in batch_ranges)]
        )
        new_entries = pa.record_batch(
            {"piece": new_words, "ids": groups[len(cached_groups) :]}
        )
        if self._known.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._known = pa.concat_batches([self._known, new_entries])

        groups = groups.take(order)
        tokens, token_offsets = flatten_lists(gather_and_flatten(word_id_lists, groups))
        word_ids, word_offsets = flatten_lists(word_id_lists)
        is_valid_word = groups.value_lengths().to_numpy() > 0
        is_valid_text = np.logical_and.reduceat(
            is_valid_word[word_ids], word_offsets[:-1]
        )
        return tokens[
            np.repeat(is_valid_text, np.diff(token_offsets))
        ], lengths_to_offsets(np.diff(token_offsets) * is_valid_text)

    def _groups(self, words: pa.Array) -> pa.ListArray:
        """Return alignment groups per space-prefixed span; empty if either round trip fails."""
        texts = words.cast(pa.string()).to_pylist()
        encoded = [
            (_to_token_id_lists(tokenizer.encode(texts)), tokenizer.token_bytes)
            for tokenizer in self._sides
        ]
        is_valid_word = np.logical_and(
            *(
                _tokens_match_words(ids, token_bytes, words)
                for ids, token_bytes in encoded
            )
        )
        (a_ids, a_ends, n_a), (b_ids, b_ends, n_b) = (
            _flatten_token_lists(*e, is_valid_word) for e in encoded
        )

        # Build a hash table from B's end offsets to their indices, and probe with A's sorted ends.
        b_index = pc.index_in(pa.array(a_ends), pa.array(b_ends))
        a_boundaries = (
            np.flatnonzero(b_index.is_valid().to_numpy(zero_copy_only=False)) + 1
        )
        b_boundaries = b_index.drop_null().to_numpy() + 1
        insert_positions = np.repeat(a_boundaries, np.diff(b_boundaries, prepend=0))
        return to_list_array(
            np.insert(a_ids, insert_positions, ~b_ids), lengths_to_offsets(n_a + n_b)
        )


class _ByteLevelTokenizer:
    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        self.keeps_words_apart = uses_default_pretokenizer(json.loads(self._definition))

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in prefixed_texts
        ]

    @cached_property
    def token_bytes(self) -> pa.Array:
        non_printable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, 0x100))
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        decoded = (
            id_to_token.get(token_id, "").translate(byte_decoder)
            for token_id in range(max(id_to_token) + 1)
        )
        return pa.array(
            [token.encode("latin-1", "ignore") for token in decoded], pa.binary()
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _SentencePieceTokenizer:
    def __init__(self, path: str):
        self._model = Path(path).read_bytes()

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return self._processor.encode(
            [text[1:] for text in prefixed_texts], num_threads=1
        )

    @cached_property
    def keeps_words_apart(self) -> bool:
        return not any(
            b" " in token.lstrip(b" ") for token in self.token_bytes.to_pylist()
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        def decode_token(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            return piece.replace(_SENTENCEPIECE_SPACE, " ").encode()

        return pa.array(
            map(decode_token, range(self._processor.get_piece_size())), pa.binary()
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


def _empty_start_mask(texts: pa.Array) -> np.ndarray:
    return np.zeros(len(flatten_strings(texts)[0]), bool)


def _to_token_id_lists(id_lists: list[list[int]]) -> pa.ListArray:
    return to_list_array(
        np.fromiter(chain(*id_lists), np.int32),
        lengths_to_offsets(list(map(len, id_lists))),
    )


def _tokens_match_words(
    id_lists: pa.ListArray, token_bytes: pa.Array, words: pa.Array
) -> np.ndarray:
    """Return a mask of the token ID lists that decode exactly to their corresponding word."""
    ids, list_offsets = flatten_lists(id_lists)
    data, byte_offsets = flatten_strings(token_bytes.take(ids))
    return pc.equal(to_binary_array(data, byte_offsets[list_offsets]), words).to_numpy(
        zero_copy_only=False
    )


def _flatten_token_lists(
    id_lists: pa.ListArray, token_bytes: pa.Array, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the lists selected by ``mask`` into token IDs, end byte offsets and list lengths."""
    ids, list_offsets = flatten_lists(id_lists)
    lengths = np.diff(list_offsets) * mask
    ids = ids[concat_ranges(list_offsets[:-1], lengths)]
    return ids, flatten_strings(token_bytes.take(ids))[1][1:], lengths
