"""Align the output of two tokenizers and count aligned token id pairs across a corpus.

Text is split into groups at the byte offsets where both tokenizers have a token boundary. Within a
group, every A token is linked to every B token. The groups are used for distillation between models
with different vocabularies, and the counts for embedding transfer.

An ``alignment`` is a binary sequence of 32-bit little-endian integers: each group's A ids followed
by the bitwise complements of its B ids. Data loaders can memory-map it directly. Links are expanded
only within a task, and only the counts of distinct id pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.batches import (
    to_binary_array,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wordloom.llm.columns import text_or_empty
from wordloom.llm.shipping import broadcast_model, configure_arrow_batch_size
from wordloom.llm.tokenizer_pair import TokenizerPair
from wordloom.scaling.joins import skew_join, select_hot_rows
from wordloom.scaling.scratch import materialize, measure_table_size

_TOKEN_DTYPE = np.dtype("<i4")
# Bits per id when a pair is packed into one integer. The rest can hold the row index in a batch.
_ID_BITS = 20
_ROW_BITS = 63 - 2 * _ID_BITS
# Broadcast size per pair: the packed key, its count and the is_best flag.
_PAIR_BYTES = 17


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return ``(doc_id, n_a, n_b, n_groups, n_links, alignment)`` for each row's full text.

    Text that is null, empty or not reproduced exactly by both tokenizers gets zero counts and an
    empty alignment. Each text is loaded in full by one task, regardless of length. Rows are
    processed independently, so null and duplicate ids pass through; other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizers = broadcast_model(docs.sparkSession, tokenizers)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = broadcast_tokenizers.value.align(batch["text"])
            side_offsets = _side_offsets(tokens)
            n_a, n_b = np.diff(side_offsets).reshape(-1, 2).T
            group_offsets = np.searchsorted(side_offsets[::2], offsets)
            columns = {
                "doc_id": batch["doc_id"],
                "n_a": _segment_sums(n_a, group_offsets),
                "n_b": _segment_sums(n_b, group_offsets),
                "n_groups": np.diff(group_offsets),
                "n_links": _segment_sums(n_a * n_b, group_offsets),
                "alignment": to_binary_array(
                    tokens.astype(_TOKEN_DTYPE, copy=False), offsets
                ),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, alignment binary"
    )
    return texts.mapInArrow(align_batches, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the rows containing each linked id pair, as ``(a_id, b_id, n_docs, is_best)``.

    ``is_best`` marks the pairs with the highest count for their A id, including ties. Duplicate
    rows are counted separately, but each row counts at most once per pair.
    """
    configure_arrow_batch_size(aligned.sparkSession)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = _LinkBatch.of(batch["alignment"])
            pair_row_keys, _ = _count_sorted_values(
                np.sort(
                    links.pairs << _ROW_BITS | offsets_to_segment_ids(links.offsets)
                )
            )
            yield pa.record_batch(
                list(_count_sorted_values(pair_row_keys >> _ROW_BITS)),
                ["pair", "n_docs"],
            )

    partial_counts = aligned.select("alignment").mapInArrow(
        count_pairs, "pair long, n_docs long"
    )
    total_counts = partial_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    pair_counts = total_counts.select(
        F.shiftright("pair", _ID_BITS).cast("int").alias("a_id"),
        (F.col("pair") % (1 << _ID_BITS)).cast("int").alias("b_id"),
        "n_docs",
    )
    # Each window partition is bounded by the size of the B vocabulary.
    max_count = F.max("n_docs").over(Window.partitionBy("a_id"))
    return materialize(pair_counts.withColumn("is_best", F.col("n_docs") == max_count))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``alignment`` with ``n_best`` and ``count_sum``, using the ``count_links`` output.

    ``n_best`` counts the links marked ``is_best`` and ``count_sum`` sums the counts of all links;
    pairs missing from ``counts`` contribute zero. The most frequent pairs are broadcast, up to the
    size budget, and the rest are joined. Other columns pass through unless they use either name.
    """
    configure_arrow_batch_size(aligned.sparkSession)
    pair_key = (
        F.shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")
    ).alias("pair")
    pair_counts = counts.select(pair_key, "n_docs", "is_best")
    hot_pairs = select_hot_rows(pair_counts, "n_docs", F.lit(_PAIR_BYTES)).toArrow()
    all_pairs_broadcast = len(hot_pairs) == measure_table_size(counts).rows
    broadcast_counts = broadcast_model(aligned.sparkSession, _PairCounts(hot_pairs))

    @F.arrow_udf(
        "n_best long, count_sum long, others array<struct<pair: long, repeats: long>>"
    )
    def score(alignments: pa.Array) -> pa.Array:
        return broadcast_counts.value.score(_LinkBatch.of(alignments))

    input_df = aligned.drop("n_best", "count_sum")
    passthrough_struct = F.struct("*").dropFields("alignment").alias("row")
    scored = input_df.select(
        passthrough_struct, score("alignment").alias("scores")
    ).select("row", "scores.*")
    if all_pairs_broadcast:
        return scored.select("row.*", "n_best", "count_sum")

    scored = materialize(scored.withColumn("number", F.monotonically_increasing_id()))
    unmatched_pairs = scored.select("number", F.inline("others"))
    remaining_scores = (
        skew_join(unmatched_pairs, pair_counts, "pair", spread_by="number")
        .groupBy("number")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("repeats"))).alias("more_best"),
            F.sum(F.col("n_docs") * F.col("repeats")).alias("more_counts"),
        )
    )
    return (
        scored.drop("others")
        .join(remaining_scores, "number", "left")
        .select(
            "row.*",
            (F.col("n_best") + F.zeroifnull("more_best")).alias("n_best"),
            (F.col("count_sum") + F.zeroifnull("more_counts")).alias("count_sum"),
        )
    )


def decode_token_groups(alignment: Column | str) -> Column:
    """Decode an alignment into an array of groups, each a struct of ``a`` ids and ``b`` ids."""

    @F.arrow_udf("array<struct<a: array<int>, b: array<int>>>")
    def unpack(alignments: pa.Array) -> pa.Array:
        tokens, offsets = _unpack_tokens(alignments)
        side_offsets = _side_offsets(tokens)
        id_lists = to_list_array(_ids(tokens), side_offsets)
        a_ids, b_ids = (
            id_lists.take(np.arange(side, len(id_lists), 2)) for side in (0, 1)
        )
        groups = pa.StructArray.from_arrays([a_ids, b_ids], ["a", "b"])
        return to_list_array(groups, np.searchsorted(side_offsets[::2], offsets))

    return unpack(alignment)


def format_alignment(alignment: Column | str) -> Column:
    """Format an alignment as decimal ids, e.g. ``a1,a2|b1;a3|b2,b3``; empty if it has no tokens."""

    @F.arrow_udf("string")
    def render(alignments: pa.Array) -> pa.Array:
        tokens, offsets = _unpack_tokens(alignments)
        side_offsets = _side_offsets(tokens)
        separators = (",", "|", ";", "")
        sep_codes = np.zeros(len(tokens) + 1, np.int32)
        (
            sep_codes[side_offsets[1::2]],
            sep_codes[side_offsets[::2]],
            sep_codes[offsets],
        ) = (1, 2, 3)
        encoded = pa.array(_ids(tokens) * 4 + sep_codes[:-1]).dictionary_encode()
        token_strings = [
            f"{separators[code % 4]}{code // 4}"
            for code in encoded.dictionary.to_numpy().tolist()
        ]
        data, byte_offsets = flatten_strings(
            pa.array(token_strings, pa.string()).take(encoded.indices)
        )
        return to_binary_array(data, byte_offsets[offsets]).view(pa.string())

    return render(alignment)


class _LinkBatch(NamedTuple):
    """Flattened links for a batch: packed id pairs, their counts per group, and row offsets."""

    pairs: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(alignments: pa.Array) -> _LinkBatch:
        tokens, offsets = _unpack_tokens(alignments)
        side_offsets = _side_offsets(tokens)
        ids = _ids(tokens)
        if ids.max(initial=0) >> _ID_BITS:
            raise ValueError(f"token ids must be below {1 << _ID_BITS}")
        # Aggregate duplicate ids on each side: in a run of one repeated character the tokenizers
        # may never share a boundary, producing a group with too many links to enumerate.
        side_id_keys, id_counts = _count_sorted_values(
            np.sort(
                offsets_to_segment_ids(side_offsets) << _ID_BITS | ids, kind="stable"
            )
        )
        starts = np.flatnonzero(
            np.diff(side_id_keys >> _ID_BITS, prepend=-1, append=len(side_offsets))
        )
        ids, (n_a, n_b) = (
            side_id_keys % (1 << _ID_BITS),
            np.diff(starts).reshape(-1, 2).T,
        )
        fanout = np.repeat(n_b, n_a)
        a_idx = np.repeat(concat_ranges(starts[:-1:2], n_a), fanout)
        b_idx = concat_ranges(np.repeat(starts[1::2], n_a), fanout)
        row_offsets = lengths_to_offsets(n_a * n_b)[
            np.searchsorted(side_offsets[::2], offsets)
        ]
        return _LinkBatch(
            ids[a_idx] << _ID_BITS | ids[b_idx],
            id_counts[a_idx] * id_counts[b_idx],
            row_offsets,
        )


class _PairCounts:
    """A sorted ``(pair, n_docs, is_best)`` lookup table, ending in a sentinel for missing pairs."""

    def __init__(self, table: pa.Table):
        pairs, n_docs, is_best = (column.to_numpy() for column in table.sort_by("pair"))
        self._pairs = np.append(pairs, 1 << 62)
        self._n_docs = np.append(n_docs, 0)
        self._is_best = np.append(is_best, False)

    def score(self, links: _LinkBatch) -> pa.StructArray:
        encoded = pa.array(links.pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        lookup_idx = np.searchsorted(self._pairs, distinct_pairs)
        lookup_idx[self._pairs[lookup_idx] != distinct_pairs] = -1
        n_best, count_sum = (
            _segment_sums(values[lookup_idx].take(codes) * links.repeats, links.offsets)
            for values in (self._is_best, self._n_docs)
        )
        unmatched_idx = np.flatnonzero((lookup_idx < 0).take(codes))
        fields = [links.pairs[unmatched_idx], links.repeats[unmatched_idx]]
        unmatched_pairs = pa.StructArray.from_arrays(fields, ["pair", "repeats"])
        columns = [
            n_best,
            count_sum,
            to_list_array(
                unmatched_pairs, np.searchsorted(unmatched_idx, links.offsets)
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "others"])


def _unpack_tokens(alignments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(alignments.fill_null(b""))
    return data.view(_TOKEN_DTYPE), offsets // _TOKEN_DTYPE.itemsize


def _ids(tokens: np.ndarray) -> np.ndarray:
    return np.maximum(tokens, ~tokens)


def _side_offsets(tokens: np.ndarray) -> np.ndarray:
    """Return the start offsets of each group's A ids and B ids, plus the final end offset."""
    return np.flatnonzero(np.diff(tokens < 0, prepend=True, append=False))


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _count_sorted_values(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted, non-negative array and their counts."""
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))
