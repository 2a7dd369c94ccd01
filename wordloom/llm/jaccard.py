"""Exact Jaccard similarity self-join on word shingles, returned as document clusters.

1. Compute PartEnum signatures for each distinct text. Most texts share too few to be candidates.
2. Prefix-filter the candidates: keep only enough of the rarest shared signatures to miss no match.
3. Use the most central text with each signature as its pivot. Compare each text with the pivot it
   co-occurs with most often, and contract the matches into connected components.
4. Collect components that still share a signature into disjoint candidate groups. Compare each
   small group pairwise in a tile.
5. In a large group, compare each text with one reference text. The set difference bounds its
   possible matches, and only texts within those bounds and in different components go to tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.lists import collect_ordered
from wordloom.llm.batches import (
    iter_bounded_ranges,
    flatten_strings,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from wordloom.llm.candidates import (
    POSTING_DTYPE,
    TILE_COLUMNS,
    group_by_tile,
    merge_labels,
    find_shared_keys,
    tiles,
)
from wordloom.llm.columns import fingerprint, text_or_empty
from wordloom.llm.components import connected_components, assign_component_ids
from wordloom.llm.partenum import PartEnum
from wordloom.llm.shipping import configure_arrow_batch_size
from wordloom.llm.words import WHITE_SPACE, hash_shingles, hash_words, split_words
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import (
    materialize,
    materialize_with_cleanup,
    measure_table_size,
    sized_like,
)

_SLICE_BYTES = 2 << 20
_BYTES_PER_WORD = 6
# Up to this group size, comparing all pairs is cheaper than pruning candidates.
_CROWD = 64
# Bit flags. Two group members with the same flag need no comparison: either both are in the group's
# largest component, or each can only match a text smaller than itself.
_CONNECTED, _NEEDS_SMALLER = 1, 2


def cluster_by_jaccard(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of ``shingle_words``-word shingles, or by a single shingle if it has fewer words. Two documents
    match if their Jaccard similarity is at least ``threshold``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Shingles are compared by 64-bit hash.

    Null texts and texts with no words have an empty set and match nothing. Duplicate rows match
    each other; sharing a ``doc_id`` alone is not a match. Rows with a null ID are matched normally,
    and a cluster with only null IDs has a null ``component_id``. Each text, however long, is loaded
    in full by one task and needs about 40x its size in memory. Other columns are ignored, and empty
    input returns no rows.
    """

    @F.arrow_udf("bigint")
    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(np.diff(compute_shingle_sets(batch, shingle_words)[1]))

    clusters = _compute_clusters(docs, shingle_words, threshold, count_shingles("text"))
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ID in each ``cluster_by_jaccard`` cluster, with all columns.

    Null IDs sort last, and ties are broken by the remaining columns.
    """
    row_key = F.concat_ws(":", "doc_id", F.hex("node")).alias("row_key")
    # Shingle counts are not returned, so an estimate is enough and avoids a Python UDF pass.
    approx_size = F.when(
        F.col("text").rlike(r"\S"), F.octet_length("text") / _BYTES_PER_WORD
    )
    clustered = _compute_clusters(docs, shingle_words, threshold, approx_size).where(
        "component_size > 1"
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    keep_flags = materialize(
        clustered.select(row_key, "root", has_min_id.alias("is_first")).distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_fingerprint())
    rows = rows.select("row", row_key, F.col("row").cast("string").alias("content"))
    flagged = skew_join(rows, keep_flags, "row_key", "left", spread_by="content")
    retained = flagged.where(F.coalesce("is_first", F.lit(True)))

    ties = materialize(
        clustered.where(has_min_id).groupBy("root").count().where("count > 1")
    )
    if ties.isEmpty():
        return retained.select("row.*")
    untied_rows = skew_join(retained, ties, "root", "left_anti", spread_by="content")
    tied_rows = skew_join(retained, ties, "root", "left_semi", spread_by="content")
    resolved_rows = tied_rows.groupBy("root").agg(
        F.min_by("row", "content").alias("row")
    )
    return untied_rows.select("row.*").union(resolved_rows.select("row.*"))


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-null text's sorted, distinct shingle hashes as a flat array plus offsets."""
    words, offsets = split_words(texts, WHITE_SPACE)
    shingles, offsets = hash_shingles(hash_words(words), offsets, shingle_words)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _compute_clusters(
    docs: DataFrame, shingle_words: int, threshold: float, size: Column
) -> DataFrame:
    """Cluster documents. ``size`` estimates the shingle count and is positive iff the count is."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    configure_arrow_batch_size(docs.sparkSession)
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))

    def assign_clusters() -> DataFrame:
        members = materialize(
            texts.select("doc_id", _text_fingerprint(), size.alias("n_shingles"))
        )
        n_elements = members.agg(F.sum(F.col("n_shingles") + 8)).first()[0] or 0
        candidates = _find_candidates(texts, shingle_words, scheme, n_elements)
        with sized_like(candidates):
            prefix_keys = _select_prefix_keys(candidates)
        shingle_sets = _build_candidate_sets(prefix_keys, texts, shingle_words)
        with sized_like(shingle_sets):
            edges = _find_similarity_edges(prefix_keys, shingle_sets, scheme)
        node = F.when(F.col("n_shingles") > 0, F.col("node"))
        with sized_like(members):
            return assign_component_ids(
                members.withColumn("node", node), edges, "doc_id"
            )

    return materialize_with_cleanup(docs.sparkSession, assign_clusters)


def _text_fingerprint() -> Column:
    return fingerprint(text_or_empty()).alias("node")


def _short_text_hash() -> Column:
    """Return a 64-bit text hash. It is only used to generate candidates, so collisions are safe."""
    return F.xxhash64("text").alias("item")


def _find_candidates(
    texts: DataFrame, shingle_words: int, scheme: PartEnum, n_elements: int
) -> DataFrame:
    """Return ``(item, needed, keys)`` per text and band with enough shared signatures to match."""

    def generate_postings(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in iter_bounded_ranges(
            flatten_strings(batch["text"])[1], _SLICE_BYTES
        ):
            items, first_indices = np.unique(
                batch["item"][start:stop].to_numpy(), return_index=True
            )
            shingles, offsets = compute_shingle_sets(
                batch["text"].take(start + first_indices), shingle_words
            )
            keys, postings = [], []
            for item, elements in zip(items, np.split(shingles, offsets[1:-1])):
                for signatures, min_shared in scheme.sign(elements):
                    keys.append(signatures)
                    postings.append((item, min_shared))
            if keys:
                yield np.concatenate(keys), np.array(postings, POSTING_DTYPE).repeat(
                    list(map(len, keys))
                )

    n_keys = int(n_elements * scheme.signatures_per_element())
    shared_keys = find_shared_keys(
        texts.select(_short_text_hash(), "text"), generate_postings, n_keys
    )
    by_text = shared_keys.groupBy("item", F.col("tag").alias("needed"))
    key_sets = by_text.agg(F.collect_set("key").alias("keys"))
    return materialize(key_sets.where("size(keys) >= needed"))


def _select_prefix_keys(candidates: DataFrame) -> DataFrame:
    """Return ``(item, popularity, keys)`` per text and band, such that similar texts share a key.

    If two texts share ``needed`` signatures, each can drop its ``needed - 1`` most frequent ones
    and they still share at least one. Among near duplicates, the text with the most frequent
    signatures is the closest to the original.
    """
    postings = candidates.select("item", "needed", F.explode("keys").alias("key"))
    key_counts = materialize(postings.groupBy("key").count().where("count > 1"))
    with_counts = skew_join(
        postings, key_counts, "key", spread_by="item", may_broadcast=False
    )
    by_text = with_counts.groupBy("item", "needed")
    ranked = by_text.agg(
        collect_ordered("key", "count").alias("keys"),
        F.sum("count").alias("popularity"),
    )
    prefix = F.slice("keys", 1, F.size("keys") - F.col("needed") + 1).alias("keys")
    return materialize(
        ranked.where("size(keys) >= needed").select("item", "popularity", prefix)
    )


def _build_candidate_sets(
    prefix_keys: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``(item, node, size, elements)`` for each distinct text that has a prefix key."""

    @F.arrow_udf("array<bigint>")
    def extract_shingles(batch: pa.Array) -> pa.Array:
        shingles, offsets = compute_shingle_sets(batch, shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    items = materialize(prefix_keys.select("item").distinct())
    hashed_texts = texts.select("*", _short_text_hash(), _text_fingerprint())
    candidates = skew_join(hashed_texts, items, "item", "left_semi", spread_by="doc_id")
    shingle_sets = candidates.dropDuplicates(["node"]).withColumn(
        "elements", extract_shingles("text")
    )
    return materialize(
        shingle_sets.selectExpr(
            "item", "node", "bigint(size(elements)) size", "elements"
        )
    )


def _find_similarity_edges(
    prefix_keys: DataFrame, shingle_sets: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return edges that yield the same components as all matches between texts sharing a key.

    The small assignment tables are joined onto the shingle sets, so sets move only for comparison.
    """
    node_keys = skew_join(
        prefix_keys, materialize(shingle_sets.drop("elements")), "item", spread_by=()
    )
    postings = node_keys.select(
        "node", "size", "popularity", F.explode("keys").alias("key")
    )
    pivots = materialize(
        postings.groupBy("key").agg(_most_popular("node").alias("pivot"))
    )
    with_pivots = skew_join(
        postings, pivots, "key", spread_by="node", may_broadcast=False
    )
    pivot_counts = materialize(
        with_pivots.groupBy("node", "size", "popularity", "pivot").count()
    )

    best_pivot = F.max_by("pivot", F.struct("count", "pivot")).alias("reference")
    pivot_pairs = materialize(
        pivot_counts.where("node != pivot").groupBy("node").agg(best_pivot)
    )
    pivot_edges = (
        _compared(pivot_pairs, shingle_sets, scheme)
        .where("is_linked")
        .select("node", "reference")
    )
    roots = connected_components(pivot_edges)
    members = _build_candidate_groups(pivot_counts, roots)
    large_groups = materialize(members.where(F.col("n") > _CROWD).drop("n"))
    tile_members = members.where(F.col("n") <= _CROWD).selectExpr(
        "`group`", "node", "size", "0 AS part"
    )
    if measure_table_size(large_groups).rows:
        comparisons = materialize(_compared(large_groups, shingle_sets, scheme))
        roots = roots.union(comparisons.where("is_linked").select("node", "reference"))
        tile_members = tile_members.union(
            _mark_candidate_members(_build_prefix_groups(comparisons, scheme), scheme)
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _tile_links(tile.sort_by("node"), scheme)

    assignments = tiles(
        materialize(tile_members),
        lambda part_pairs: part_pairs.where("part & other = 0"),
    )
    node_sets = shingle_sets.select("node", "elements")
    tiled_sets = skew_join(
        node_sets,
        materialize(assignments),
        "node",
        spread_by=(),
        spread_right_by=TILE_COLUMNS,
    )
    return roots.union(
        group_by_tile(tiled_sets).applyInArrow(
            find_tile_edges, "node binary, other binary"
        )
    )


def _most_popular(column: str) -> Column:
    return F.max_by(column, F.struct("popularity", "node"))


def _compared(pairs: DataFrame, shingle_sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Add ``own`` (the node's shingles that are not in its ``reference``) and ``is_linked``."""
    members = skew_join(
        shingle_sets.select("node", "elements"), pairs, "node", spread_by=()
    )
    reference_ids = materialize(pairs.select("reference").distinct())
    references = shingle_sets.select("node", "elements").toDF("reference", "theirs")
    references = materialize(
        skew_join(references, reference_ids, "reference", "left_semi", spread_by=())
    )
    size, reference_size = (
        F.size(name).cast("long") for name in ("elements", "theirs")
    )
    is_linked = scheme.is_similar(size - F.size("own"), size, reference_size).alias(
        "is_linked"
    )
    return (
        skew_join(
            members, references, "reference", spread_by="node", may_broadcast=False
        )
        .withColumn("own", F.array_except("elements", "theirs"))
        .select(*pairs.columns, "own", is_linked)
    )


def _with_root(
    df: DataFrame, node_column: str, roots: DataFrame, name: str
) -> DataFrame:
    """Add the root of ``node_column``, defaulting to the node itself if it is not in ``roots``."""
    keyed = df.select(F.struct("*").alias("row"), F.col(node_column).alias("node"))
    joined = skew_join(keyed, roots, "node", "left", spread_by="row")
    return joined.select("row.*", F.coalesce("root", "node").alias(name))


def _build_candidate_groups(pivot_counts: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(group, node, size, component)`` for texts in components that share a key.

    Rows also include the group's size ``n``, its ``reference`` and that node's component, ``home``.
    """
    with_components = materialize(_with_root(pivot_counts, "node", roots, "component"))
    component_edges = _with_root(with_components, "pivot", roots, "other").select(
        "component", "other"
    )
    groups = connected_components(component_edges)
    texts = with_components.groupBy("node", "size", "component").agg(
        F.max("popularity").alias("popularity")
    )
    texts = materialize(_with_root(texts, "component", groups, "group"))
    group_stats = texts.groupBy("group").agg(
        F.count("*").alias("n"),
        _most_popular("node").alias("reference"),
        _most_popular("component").alias("home"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    group_stats = materialize(group_stats.where("is_open").drop("is_open"))
    return skew_join(
        texts.drop("popularity"), group_stats, "group", spread_by="node", reused=True
    )


def _build_prefix_groups(comparisons: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``(group, node, size, component, reach)``; ``reach`` bounds the overlap in a group.

    The overlap of two texts is at most one text's overlap with the reference, plus its
    non-reference shingles from the rarest shared one onward. They are therefore grouped by that
    shingle, or by the reference if they share none. Each shingle group is keyed by its smallest
    node hash, which merges most of these groups.
    """
    texts = comparisons.select(
        "group",
        "node",
        "size",
        F.when(F.col("is_linked"), F.col("home"))
        .otherwise(F.col("component"))
        .alias("component"),
        (F.col("size") - F.size("own")).alias("reach"),
        "own",
    )
    can_match = scheme.is_similar(F.col("reach"), F.col("size"), F.col("reach"))
    postings = _own_shingles(texts)
    shingle_key = ["group", "own"]
    shingle_counts = materialize(
        postings.groupBy(*shingle_key).count().where("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "own")
    prefixes = materialize(
        skew_join(postings, shingle_counts, shingle_key, spread_by="node")
        .withColumn("reach", F.col("reach") + F.row_number().over(frequency_window))
        .where(can_match)
    )
    group_ids = prefixes.groupBy(*shingle_key).agg(
        fingerprint(F.min(F.xxhash64("node"))).alias("name"), F.count("*").alias("n")
    )
    with_group_ids = skew_join(
        prefixes, materialize(group_ids.where("n > 1")), shingle_key, spread_by="node"
    )
    shingle_groups = with_group_ids.groupBy("name", "node", "size", "component").agg(
        F.max("reach")
    )
    return materialize(texts.drop("own").where(can_match).union(shingle_groups))


def _own_shingles(texts: DataFrame) -> DataFrame:
    return texts.withColumn("own", F.explode("own"))


def _mark_candidate_members(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``(group, node, size, part)`` for members that may match, with flags in ``part``.

    The smaller text of a matching pair could also match a text of its own size.
    """
    max_overlap, size = F.col("reach"), F.col("size")
    can_be_smaller = scheme.is_similar(max_overlap, size, size)
    min_sizes = (
        members.where(can_be_smaller)
        .groupBy("group")
        .agg(F.min(size).alias("smallest"))
    )
    with_min_sizes = skew_join(
        members, materialize(min_sizes), "group", spread_by="node", reused=True
    )
    candidates = with_min_sizes.where(
        scheme.is_similar(max_overlap, size, F.col("smallest"))
    )
    group_stats = (
        candidates.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("n"),
            F.count("*").alias("n_components"),
        )
    )
    flags = F.when(F.col("component") == F.col("largest"), _CONNECTED).otherwise(0)
    flags += F.when(can_be_smaller, 0).otherwise(_NEEDS_SMALLER)
    part = F.when(F.col("n") > _CROWD, flags).otherwise(0).alias("part")
    unresolved_groups = materialize(group_stats.where("n_components > 1"))
    unresolved_members = skew_join(
        candidates, unresolved_groups, "group", spread_by="node"
    )
    return unresolved_members.select("group", "node", "size", part)


def _tile_links(tile: pa.Table, scheme: PartEnum) -> pa.Table:
    """Link each node to the first node of its component within the tile, omitting self-loops."""
    values, offsets = flatten_lists(tile["elements"])
    _, shingle_ids, doc_freqs = np.unique(
        values, return_inverse=True, return_counts=True
    )
    sizes = np.diff(offsets).astype(np.int64)
    n_shared = np.add.reduceat(
        (doc_freqs > 1)[shingle_ids], offsets[:-1], dtype=np.int64
    )
    blocks = tile["block"].to_numpy()
    labels = np.arange(len(tile))
    in_high_block = blocks == tile["high"][0].as_py()
    for member in np.flatnonzero(blocks == tile["low"][0].as_py()):
        max_overlaps = np.minimum(n_shared, n_shared[member])
        is_candidate = in_high_block & (labels != labels[member])
        if (is_candidate & scheme.is_similar(max_overlaps, sizes, sizes[member])).any():
            has_shingle = np.zeros(len(doc_freqs), bool)
            has_shingle[shingle_ids[offsets[member] : offsets[member + 1]]] = True
            overlaps = np.add.reduceat(
                has_shingle[shingle_ids], offsets[:-1], dtype=np.int64
            )
            merge_labels(
                labels, member, scheme.is_similar(overlaps, sizes, sizes[member])
            )
    linked = np.flatnonzero(labels != np.arange(len(tile)))
    return pa.table(
        {"node": tile["node"].take(linked), "other": tile["node"].take(labels[linked])}
    )
