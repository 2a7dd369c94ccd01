"""Top-k document retrieval for benchmark items, using integer BM25 and dense matrix products.

Documents are reduced once to term frequencies over the items' vocabulary. Each tile of items is a
small dense matrix over its own vocabulary, which BLAS multiplies with a tile of documents. Doubles
represent integers below 2 ** 53 exactly, and tiles are sized so that no sum exceeds that limit.
Scores are therefore independent of the tiling and of the BLAS summation order. Documents are never
shuffled; only each task's top-k candidates per item are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.batches import (
    iter_bounded_ranges,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from wordloom.llm.columns import text_or_empty
from wordloom.llm.hash_filter import BloomFilter
from wordloom.llm.shipping import broadcast_model, configure_arrow_batch_size
from wordloom.llm.words import NON_ALPHANUMERIC, hash_words, split_words
from wordloom.scaling.joins import skew_join, get_shuffle_partitions
from wordloom.scaling.scratch import (
    materialize,
    materialize_with_cleanup,
    measure_table_size,
)

# Maximum size of the items broadcast for one pass over the document term frequencies.
BLOCK_BYTES = 16 << 20

_TILE_ITEMS = 256
_TILE_TERMS = 2048
_TILE_DOCS = 512
_MAX_IMPACT = 1_000_000
# Maximum sum of an item's weights within one tile.
_MAX_TILE_WEIGHT = ((1 << 53) - 1) // _MAX_IMPACT
# Weights are split into digits of this many bits so that no single value exceeds the tile limit.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class Bm25:
    """BM25 with ``k1 = k1_tenths / 10`` and ``b = b_percent / 100``, rounded down at each step.

    Given ``N`` documents with at least one term, ``L`` total terms and a document of ``n`` terms:

    - the IDF weight is ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``,
    - the length normalization is ``m = 100 - b_percent + (b_percent * n * N) div L``, and
    - the impact of term frequency ``tf`` is ``(10 ** 9 * tf) div (1000 * tf + k1_tenths * m)``.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(f"{self} needs k1 from 0 on and b from 0 to 100 percent")

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return the IDF weight ``w``, which is never negative."""
        return F.floor(1000 * F.ln(float(2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, n_terms: Column, n_docs: int, total_terms: int) -> Column:
        """Return ``k1_tenths * m``. The product in ``m`` can exceed 64 bits in a large corpus."""
        scaled_length = n_terms.cast("decimal(12)") * (self.b_percent * n_docs)
        relative_length = F.call_function("div", scaled_length, F.lit(total_terms))
        return self.k1_tenths * (100 - self.b_percent + relative_length)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents per ``(item_id, text)`` as ``(item_id, rank, doc_id, score)``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    score sums weight times impact over the item's terms, including repeats. Only positive scores
    are ranked, starting at 1, with ties broken by ascending ``doc_id``. Every document is scored
    exactly.

    Null or empty text has no terms, and each text is loaded in full by one task regardless of
    length. Every row of ``docs`` is a document, so a duplicated row is ranked twice. Documents with
    a null id count towards corpus statistics but are not ranked. Items are deduplicated, different
    texts with the same id form one item, and a null ``item_id`` is treated as a regular id. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    configure_arrow_batch_size(docs.sparkSession)

    def compute_rankings() -> DataFrame:
        item_terms = _count_item_terms(items)
        counts = _count_document_terms(docs, BloomFilter(item_terms, "hash"))
        n_docs, total_terms = counts.agg(F.count("*"), F.sum("n_terms")).first()
        damping = bm25.damping(F.col("n_terms"), n_docs, total_terms or 1).alias(
            "damping"
        )
        doc_terms = counts.dropna(subset="doc_id").select(
            "doc_id", damping, "terms", "counts"
        )
        blocks = _split_into_broadcast_blocks(
            _weight_item_terms(item_terms, counts, bm25.weight(F.col("df"), n_docs))
        )
        candidates = reduce(
            DataFrame.union,
            (_top_k_per_partition(doc_terms, block, k) for block in blocks),
        )
        # Every task emits its own top k, so prune per salted key before the final per-item ranking.
        salt = F.pmod(
            F.xxhash64("doc_id"), math.isqrt(get_shuffle_partitions(docs.sparkSession))
        )
        top_k = _top_k_per_group(
            _top_k_per_group(candidates, k, "item_id", salt), k, "item_id"
        )
        return top_k.select("item_id", "rank", "doc_id", "score")

    return materialize_with_cleanup(docs.sparkSession, compute_rankings)


class _Postings(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one column per term in a block."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, selector: np.ndarray | slice) -> _Postings:
        return _Postings(*(array[selector] for array in self))

    def of_rows(self, start: int, n_rows: int) -> _Postings:
        """Return ``n_rows`` rows from ``start``, reindexed from 0. Rows must be sorted."""
        subset = self.where(slice(*np.searchsorted(self.rows, [start, start + n_rows])))
        return subset._replace(rows=subset.rows - start)

    def dense(
        self, n_rows: int, term_to_column: np.ndarray, n_columns: int
    ) -> np.ndarray:
        """Convert to a dense matrix of doubles, dropping terms that are mapped to column -1."""
        matrix = np.zeros((n_rows, n_columns + 1))
        matrix[self.rows, term_to_column[self.terms]] = self.values
        return matrix[:, :-1]


class _ItemTile:
    """A batch of items whose vocabulary is split into tiles to keep matrix products exact."""

    def __init__(self, weights: _Postings):
        self.n_items = int(weights.rows[-1]) + 1
        self._tiles: list[tuple[np.ndarray, _Postings, int]] = []
        for shift in range(0, int(weights.values.max()).bit_length(), _DIGIT_BITS):
            digits = weights._replace(
                values=(weights.values >> shift) % (1 << _DIGIT_BITS)
            )
            digits = digits.where(digits.values > 0)
            vocabulary, columns = np.unique(digits.terms, return_inverse=True)
            # Each term uses at least an equal share of the weight budget, which caps tile width.
            weight_bounds = np.full(len(vocabulary), _MAX_TILE_WEIGHT // _TILE_TERMS)
            np.maximum.at(weight_bounds, columns, digits.values)
            for start, stop in iter_bounded_ranges(
                lengths_to_offsets(weight_bounds), _MAX_TILE_WEIGHT
            ):
                entries = digits.where((start <= columns) & (columns < stop))
                self._tiles.append((vocabulary[start:stop], entries, shift))

    def scores(self, impacts: _Postings, n_docs: int, n_terms: int) -> np.ndarray:
        """Return the int64 score matrix of shape ``(n_items, n_docs)``."""
        total = np.zeros((self.n_items, n_docs), np.int64)
        for vocabulary, entries, shift in self._tiles:
            term_to_column = np.full(n_terms, -1, np.int32)
            term_to_column[vocabulary] = np.arange(len(vocabulary))
            item_matrix = entries.dense(self.n_items, term_to_column, len(vocabulary))
            doc_matrix = impacts.dense(n_docs, term_to_column, len(vocabulary))
            total += (item_matrix @ doc_matrix.T).astype(np.int64) << shift
        return total


class _TopKAccumulator:
    """The running top ``k`` documents for each item in a tile; a score of 0 marks an empty slot."""

    def __init__(self, n_items: int, k: int):
        self.scores, self.doc_ids = np.zeros((2, n_items, k), np.int64)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge a tile of scores into the top ``k``, breaking ties at the cutoff by document id."""
        n_items, k = self.scores.shape
        kth = max(0, len(doc_ids) - k)
        cutoff = np.maximum(
            np.partition(scores, kth, axis=1)[:, kth], self.scores[:, -1].clip(1)
        )
        rows, columns = np.nonzero(scores >= cutoff[:, None])
        item_indices = np.append(np.repeat(np.arange(n_items), k), rows)
        all_scores = np.append(self.scores, scores[rows, columns])
        all_ids = np.append(self.doc_ids, doc_ids[columns])
        order = np.lexsort((all_ids, -all_scores, item_indices))
        top_k = order[
            lengths_to_offsets(np.bincount(item_indices))[:-1, None] + np.arange(k)
        ]
        self.scores, self.doc_ids = all_scores[top_k], all_ids[top_k]


class _ItemBlock:
    """A block of weighted items that is small enough to broadcast, split into tiles."""

    def __init__(self, items: pa.Table):
        self._item_ids, entries = (
            items[name].combine_chunks() for name in ("item_id", "entries")
        )
        terms, weights = entries.flatten().flatten()
        encoded = terms.dictionary_encode()
        rows = offsets_to_segment_ids(entries.offsets.to_numpy())
        postings = _Postings(rows, encoded.indices.to_numpy(), weights.to_numpy())
        self._vocabulary = encoded.dictionary
        starts = range(0, len(items), _TILE_ITEMS)
        self._tiles = {
            start: _ItemTile(postings.of_rows(start, _TILE_ITEMS)) for start in starts
        }

    def search(
        self, batches: Iterator[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``(item_id, doc_id, score)`` for each item's top ``k`` documents across batches."""
        accumulators = {
            start: _TopKAccumulator(tile.n_items, k)
            for start, tile in self._tiles.items()
        }
        for batch in batches:
            impacts = self._impacts(batch)
            for doc_start in range(0, len(batch), _TILE_DOCS):
                doc_ids = batch["doc_id"][doc_start : doc_start + _TILE_DOCS].to_numpy()
                tile_impacts = impacts.of_rows(doc_start, _TILE_DOCS)
                for start, tile in self._tiles.items():
                    scores = tile.scores(
                        tile_impacts, len(doc_ids), len(self._vocabulary)
                    )
                    accumulators[start].offer(scores, doc_ids)
        for start, top_k in accumulators.items():
            filled = np.nonzero(top_k.scores)
            columns = (
                self._item_ids.take(start + filled[0]),
                top_k.doc_ids[filled],
                top_k.scores[filled],
            )
            yield pa.record_batch(list(columns), ["item_id", "doc_id", "score"])

    def _impacts(self, batch: pa.RecordBatch) -> _Postings:
        counts, offsets = flatten_lists(batch["counts"])
        rows = offsets_to_segment_ids(offsets)
        scaled_tf = 1000 * counts.astype(np.int64)
        impacts = (
            _MAX_IMPACT * scaled_tf // (scaled_tf + batch["damping"].to_numpy()[rows])
        )
        terms = (
            pc.index_in(batch["terms"].flatten(), self._vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        return _Postings(rows, terms, impacts).where(terms >= 0)


def _count_item_terms(items: DataFrame) -> DataFrame:
    """Return ``(item_id, term, hash, count)`` for each distinct term in each item."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, offsets = split_words(batch["text"], NON_ALPHANUMERIC)
            columns = [
                batch[0].take(offsets_to_segment_ids(offsets)),
                terms,
                hash_words(terms).view(np.int64),
            ]
            yield pa.record_batch(columns, ["item_id", "term", "hash"])

    texts = items.select("item_id", text_or_empty().alias("text")).distinct()
    terms = texts.mapInArrow(
        tokenize, f"item_id {texts.dtypes[0][1]}, term string, hash bigint"
    )
    return materialize(terms.groupBy(*terms.columns).count())


def _count_document_terms(docs: DataFrame, term_filter: BloomFilter) -> DataFrame:
    """Return ``(doc_id, n_terms, terms, counts)`` for each document with at least one term.

    ``terms`` and ``counts`` only include terms that pass the Bloom filter.
    """
    broadcast_filter = broadcast_model(docs.sparkSession, term_filter)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = split_words(batch["text"], NON_ALPHANUMERIC)
            encoded = words.dictionary_encode()
            term_ids = encoded.indices.to_numpy()
            passes_filter = np.zeros(len(encoded.dictionary), bool)
            passes_filter[
                broadcast_filter.value.passing(hash_words(encoded.dictionary))
            ] = True
            doc_term_keys = (offsets_to_segment_ids(offsets) << 32 | term_ids)[
                passes_filter[term_ids]
            ]
            doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
            doc_offsets = np.searchsorted(doc_term_keys, np.arange(len(offsets)) << 32)
            columns = {
                "doc_id": batch["doc_id"],
                "n_terms": np.diff(offsets),
                "terms": to_list_array(
                    encoded.dictionary.take(doc_term_keys % (1 << 32)), doc_offsets
                ),
                "counts": to_list_array(counts.astype(np.int32), doc_offsets),
            }
            yield pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id bigint, n_terms bigint, terms array<string>, counts array<int>"
    return materialize(texts.mapInArrow(count_terms, schema).where("n_terms > 0"))


def _weight_item_terms(
    item_terms: DataFrame, counts: DataFrame, idf: Column
) -> DataFrame:
    """Return ``(item_id, entries)``: the terms that can score, weighted by IDF times count."""
    doc_terms = counts.select(F.explode("terms").alias("term"))
    doc_freqs = materialize(doc_terms.groupBy("term").agg(F.count("*").alias("df")))
    matched_terms = skew_join(item_terms, doc_freqs, "term", spread_by="item_id").where(
        idf > 0
    )
    entry = F.struct("term", (idf * F.col("count")).alias("weight"))
    return materialize(
        matched_terms.groupBy("item_id").agg(F.collect_list(entry).alias("entries"))
    )


def _split_into_broadcast_blocks(
    items: DataFrame, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively split items until each block measures at most ``BLOCK_BYTES`` or has one item."""
    size = measure_table_size(items)
    if size.bytes <= BLOCK_BYTES or size.rows == 1:
        yield items
        return
    n_buckets = math.ceil(1.25 * size.bytes / BLOCK_BYTES)
    bucket = F.pmod(F.xxhash64(F.lit(depth), "item_id"), F.lit(n_buckets))
    for (bucket_id,) in items.select(bucket).distinct().collect():
        yield from _split_into_broadcast_blocks(
            items.where(bucket == bucket_id), depth + 1
        )


def _top_k_per_partition(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return each partition's top ``k`` ``(item_id, doc_id, score)`` rows per item in a block."""
    broadcast_block = broadcast_model(
        documents.sparkSession, _ItemBlock(items.toArrow())
    )
    schema = f"item_id {items.dtypes[0][1]}, doc_id bigint, score bigint"
    candidates = materialize(
        documents.mapInArrow(
            lambda batches: broadcast_block.value.search(batches, k), schema
        )
    )
    broadcast_block.unpersist()
    return candidates


def _top_k_per_group(
    candidates: DataFrame, k: int, *group_cols: Column | str
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("score"), "doc_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)
