"""Detect benchmark contamination with a prefix-filtered set join (Xiao et al., WWW 2008).

Each benchmark item is split into sliding word windows, represented as sets of shingles with their
offsets. A window matches an equal-length document span that has enough of those shingles at the
same offsets.

1. A first pass counts the corpus frequency of each benchmark shingle.
2. A window's prefix is its k + 1 rarest shingles, where k is the number of mismatches allowed.
3. A second pass locates prefix shingles in the documents and joins them to the prefix index.
4. Candidate pairs are dropped if the aligned window would extend past either end of the document.
5. The remaining pairs are verified on the actual words, so hash collisions cannot affect results.

Only rare shingles produce candidate rows, and the benchmark is a DataFrame of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.batches import to_list_array, concat_ranges
from wordloom.llm.columns import fingerprint, let, text_or_empty
from wordloom.llm.hash_filter import BloomFilter
from wordloom.llm.shipping import broadcast_model, configure_arrow_batch_size
from wordloom.llm.words import (
    NON_ALPHANUMERIC,
    hash_shingles,
    hash_words,
    split_words,
    slice_word_spans,
)
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize, materialize_with_cleanup

_SIGHTINGS_PER_BATCH = 1 << 14
# Matches a word or a run of separator characters.
_WORD_OR_SEPARATOR_PATTERN = r"[\p{Alnum}\P{ASCII}]++|[\p{ASCII}&&\P{Alnum}]++"


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching benchmark text in a document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches when at least a ``containment`` fraction of its shingles (``shingle_words`` words
    each) appear at the same offsets. A containment of 1 requires an exact match; lower values
    tolerate some word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                f"{self} needs positive widths and a containment in (0, 1]"
            )

    def width(self, words: Column) -> Column:
        """Return the number of words per shingle for the given window."""
        return F.least(F.size(words), F.lit(self.shingle_words))

    def may_lack(self, words: Column) -> Column:
        """Return the maximum number of mismatched shingles allowed for the given window."""
        numerator, denominator = (
            1 - Fraction(str(self.containment))
        ).as_integer_ratio()
        n_shingles = (F.size(words) - self.width(words) + 1).cast("decimal(10)")
        return F.call_function("div", n_shingles * numerator, F.lit(denominator))

    def occurs(self, words: Column, candidate: Column) -> Column:
        """Return whether an equal-length candidate span matches the given window."""
        width = self.width(words)
        starts = F.sequence(F.lit(1), F.size(words) - width + 1)
        mismatches = F.filter(
            starts, lambda i: F.slice(words, i, width) != F.slice(candidate, i, width)
        )
        return (words == candidate) | (F.size(mismatches) <= self.may_lack(words))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans)`` for each document.

    ``benchmark`` has columns ``(item_id, text)``. Words are runs of ASCII alphanumeric and
    non-ASCII characters, with A-Z lowercased. A word is a hit if any window match covers it.
    ``spans`` lists the maximal runs of hits as ``start`` and ``length`` in words, and ``item_ids``
    lists the matched items in sorted order.

    Null or empty text has no words, in either input. Each text is loaded whole by a single task,
    regardless of length. Rows are processed independently, so null and duplicate IDs pass through.
    Duplicate items and items sharing an ID are listed once; an item with a null ID produces hits
    but is not listed. Shingle frequency ties are broken by offset, which does not affect results.
    Other columns are ignored. An empty benchmark yields no hits, and an empty corpus no rows.
    """
    return _compute_contamination(docs, benchmark, matching).drop("node")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    max_hit_percent: int = 0,
) -> DataFrame:
    """Drop rows with more than ``max_hit_percent`` percent contaminated words, keeping all columns."""
    report = _compute_contamination(docs, benchmark, matching)
    contaminated = report.where(
        100 * F.col("n_hit") > max_hit_percent * F.col("n_words")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), "doc_id", _text_fingerprint())
    contaminated_nodes = materialize(contaminated.select("node").distinct())
    return skew_join(
        keyed_docs, contaminated_nodes, "node", "left_anti", spread_by="doc_id"
    ).select("row.*")


def redact_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    marker: str = "[cut]",
) -> DataFrame:
    """Replace each span reported by ``find_contamination`` with ``marker``, keeping all rows.

    This avoids dropping a long document that quotes a single item. A span runs from the start of
    its first word to the end of its last; the surrounding text is preserved. A marker containing a
    word prevents the words on either side from forming a new window. Null texts, texts with no
    hits, duplicate rows and all other columns pass through unchanged.
    """
    contaminated = _compute_contamination(docs, benchmark, matching).where("n_hit > 0")
    spans = materialize(contaminated.select("node", "spans").distinct())
    keyed_docs = docs.select(F.struct("*").alias("row"), "doc_id", _text_fingerprint())
    with_spans = skew_join(keyed_docs, spans, "node", "left", spread_by="doc_id")
    text = F.col("row.text")
    redacted = F.when(F.isnull("spans"), text).otherwise(
        _replace_spans(text, F.col("spans"), marker)
    )
    return with_spans.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def compute_item_exposure(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(item_id, n_documents, first_doc_id)`` to identify items leaked into the corpus.

    There is one row per distinct non-null item ID, with the number of document rows that match any
    of its windows and their minimum ``doc_id``. Unmatched items get 0 and null.
    """
    report = _compute_contamination(docs, benchmark, matching)
    item_matches = report.select(
        F.explode("item_ids").alias("item_id"), "doc_id", "node"
    )
    items = benchmark.select("item_id").dropna()
    by_item = item_matches.unionByName(items, allowMissingColumns=True).groupBy(
        "item_id"
    )
    return by_item.agg(
        F.count("node").alias("n_documents"), F.min("doc_id").alias("first_doc_id")
    )


class _ShingleScanner:
    """Scans batches of text for candidate shingle matches using a Bloom filter."""

    def __init__(self, shingles: DataFrame):
        self._filter = BloomFilter(shingles, "shingle")
        self._widths = [
            width for (width,) in shingles.select("width").distinct().collect()
        ] or [1]

    def scan(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return candidates as a 3 x N array of (text index, position, shingle), sorted by text."""
        word_hashes = hash_words(words)
        matches_by_width = []
        for width in self._widths:
            shingles, bounds = hash_shingles(word_hashes, offsets, width)
            match_idx = self._filter.passing(shingles)
            text_idx = np.searchsorted(bounds, match_idx, side="right") - 1
            matches_by_width.append(
                [
                    text_idx,
                    match_idx - bounds[text_idx],
                    shingles[match_idx].view(np.int64),
                ]
            )
        matches = np.hstack(matches_by_width)
        return matches[:, np.argsort(matches[0], kind="stable")]


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", _text_fingerprint(), text_or_empty().alias("text"))

    def build_report() -> DataFrame:
        item_windows = _build_item_windows(benchmark, matching)
        windows = item_windows.drop("item_id").dropDuplicates(["window"])
        shingles = materialize(
            windows.select(
                "window",
                matching.width(F.col("words")).alias("width"),
                F.posexplode("shingles").alias("offset", "shingle"),
            )
        )
        scanned_docs = _scan_documents(texts, _ShingleScanner(shingles))
        prefixes = _build_prefix_index(windows, shingles, scanned_docs, matching)
        hits = _aggregate_hits(_occurrences(texts, prefixes, matching), item_windows)
        report = skew_join(
            scanned_docs.drop("shingles"), hits, "node", "left", spread_by="doc_id"
        )
        array_cols = (
            F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
        )
        n_hit = F.zeroifnull("n_hit").cast("long").alias("n_hit")
        return report.select("doc_id", "node", "n_words", n_hit, *array_cols)

    return materialize_with_cleanup(docs.sparkSession, build_report)


def _text_fingerprint() -> Column:
    """Return a text fingerprint to use as a join key, so duplicate texts share their hits."""
    return fingerprint(text_or_empty()).alias("node")


def _build_item_windows(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``(item_id, words, shingles, window)``, where ``window`` fingerprints the words."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = split_words(batch["text"], NON_ALPHANUMERIC)
            n_words = np.diff(offsets)
            sizes = np.minimum(n_words, matching.window_words)
            n_windows = np.minimum(n_words, n_words - sizes + 1)
            item_idx = np.repeat(np.arange(len(batch)), n_windows)
            windows = slice_word_spans(
                words, concat_ranges(offsets[:-1], n_windows), sizes[item_idx]
            )
            shingles, bounds = hash_shingles(
                hash_words(windows.flatten()),
                windows.offsets.to_numpy(),
                matching.shingle_words,
            )
            columns = [
                batch[0].take(item_idx),
                windows,
                to_list_array(shingles.view(np.int64), bounds),
            ]
            yield pa.record_batch(columns, names=["item_id", "words", "shingles"])

    items = benchmark.select("item_id", text_or_empty().alias("text"))
    schema = (
        f"item_id {items.dtypes[0][1]}, words array<string>, shingles array<bigint>"
    )
    return materialize(
        items.mapInArrow(extract_windows, schema).withColumn(
            "window", fingerprint("words")
        )
    )


def _scan_documents(texts: DataFrame, scanner: _ShingleScanner) -> DataFrame:
    """Return ``(doc_id, node, n_words, shingles)``, keeping shingles that may be in the benchmark."""
    broadcast_scanner = broadcast_model(texts.sparkSession, scanner)

    @F.arrow_udf("n_words bigint, shingles array<bigint>")
    def scan_batch(batch: pa.Array) -> pa.Array:
        words, offsets = split_words(batch, NON_ALPHANUMERIC)
        text_idx, _, shingles = broadcast_scanner.value.scan(words, offsets)
        shingle_lists = to_list_array(
            shingles, np.searchsorted(text_idx, np.arange(len(offsets)))
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), shingle_lists], ["n_words", "shingles"]
        )

    scanned_docs = texts.select("doc_id", "node", scan_batch("text").alias("found"))
    return materialize(scanned_docs.select("doc_id", "node", "found.*"))


def _build_prefix_index(
    windows: DataFrame,
    shingles: DataFrame,
    scanned_docs: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Return ``(shingle, width, offset, window, words)`` for each window's rarest shingles.

    Every match of a window contains at least one of these shingles at its offset.
    """
    counts = materialize(
        scanned_docs.select(F.explode("shingles").alias("shingle")).groupBy(1).count()
    )
    with_counts = skew_join(shingles, counts, "shingle", "left", spread_by="window")
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = with_counts.withColumn("rank", F.row_number().over(rarest_first)).join(
        windows, "window"
    )
    prefixes = ranked.where(F.col("rank") <= matching.may_lack(F.col("words")) + 1)
    return materialize(prefixes.select("shingle", "width", "offset", "window", "words"))


def _occurrences(
    texts: DataFrame, prefixes: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``(node, window, start, length)`` for each verified match, measured in words."""
    broadcast_scanner = broadcast_model(texts.sparkSession, _ShingleScanner(prefixes))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, offsets = split_words(batch["text"], NON_ALPHANUMERIC)
            matches = broadcast_scanner.value.scan(words, offsets)
            for start in range(0, matches.shape[1], _SIGHTINGS_PER_BATCH):
                text_idx, positions, shingles = matches[
                    :, start : start + _SIGHTINGS_PER_BATCH
                ]
                lookback = np.minimum(
                    positions, max(0, matching.window_words - matching.shingle_words)
                )
                lookahead = np.minimum(
                    np.diff(offsets)[text_idx] - positions, matching.window_words
                )
                context = slice_word_spans(
                    words,
                    offsets[text_idx] + positions - lookback,
                    lookback + lookahead,
                )
                columns = [
                    batch["node"].take(text_idx),
                    shingles,
                    positions,
                    lookback,
                    context,
                ]
                yield pa.record_batch(
                    columns, ["node", "shingle", "place", "before", "context"]
                )

    schema = "node binary, shingle bigint, place bigint, before bigint, context array<string>"
    candidates = texts.select("node", "text").mapInArrow(find_candidates, schema)
    pairs = skew_join(candidates, prefixes, "shingle", spread_by=["node", "place"])
    length = F.size("words")
    context_offset = (F.col("before") - F.col("offset")).cast("int")
    in_bounds = (context_offset >= 0) & (context_offset + length <= F.size("context"))
    candidate_span = F.slice("context", context_offset + 1, length)
    is_verified = F.when(
        in_bounds,
        let(candidate_span, lambda span: matching.occurs(F.col("words"), span)),
    )
    start = (F.col("place") - F.col("offset")).alias("start")
    verified = pairs.where(is_verified).select(
        "node", "window", start, length.alias("length")
    )
    return materialize(verified.distinct())


def _aggregate_hits(occurrences: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return ``(node, n_hit, spans, item_ids)`` for each text with at least one match."""
    positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("place")
    by_text = occurrences.select("node", positions).groupBy("node")
    hit_positions = by_text.agg(F.sort_array(F.collect_set("place")).alias("hit"))

    def find_boundaries(step: int) -> Column:
        return F.filter(
            "hit", lambda pos, i: ~F.get("hit", i + step).eqNullSafe(pos + step)
        )

    def build_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last - first + 1).alias("length"))

    spans = F.zip_with(find_boundaries(-1), find_boundaries(1), build_span).alias(
        "spans"
    )
    item_lookup = materialize(item_windows.select("window", "item_id").distinct())
    matched_windows = occurrences.select("node", "window").distinct()
    matched_items = skew_join(
        matched_windows,
        item_lookup,
        "window",
        spread_by="node",
        spread_right_by="item_id",
    )
    items = matched_items.groupBy("node").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    hit_stats = hit_positions.select("node", F.size("hit").alias("n_hit"), spans)
    return materialize(hit_stats.join(items, "node"))


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each word span with ``marker`` in a single pass, regardless of the number of spans."""

    def join_segments(tokens: Column) -> Column:
        def extract_segment(start: Column, stop: Column) -> Column:
            return F.array_join(F.slice(tokens, start + 1, stop - start), "")

        span_ends = F.transform(
            spans, lambda span: (2 * (span.start + span.length)).cast("int")
        )
        span_starts = F.transform(spans, lambda span: (2 * span.start + 1).cast("int"))
        starts = F.array_prepend(span_ends, 0)
        stops = F.array_append(span_starts, F.size(tokens))
        return F.array_join(F.zip_with(starts, stops, extract_segment), marker)

    # Prepend a separator so that word i is always token 2i + 1.
    tokens = F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(_WORD_OR_SEPARATOR_PATTERN), 0
    )
    return F.substr(let(tokens, join_segments), F.lit(2))
