"""Find near-duplicate vectors with Euclidean p-stable LSH (Datar et al., SoCG 2004).

For unit vectors, a cosine threshold is equivalent to a distance threshold. Each hash table maps a
vector to a cell of a random grid, defined by several shifted and quantized Gaussian projections.
Similar vectors almost certainly collide in at least one table, and all collisions are verified
exactly.

Dense clusters within large candidate groups are summarized as balls. When angular bounds show that
all or none of the pairs between two balls link, those pairs are counted without being compared.
The remaining pairs are compared by matrix multiplication in large blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.lists import collect_ordered
from wordloom.llm.batches import flatten_lists, splitmix64, offsets_to_segment_ids
from wordloom.llm.candidates import (
    POSTING_DTYPE,
    TILE_COLUMNS,
    group_by_tile,
    merge_labels,
    find_shared_keys,
    tiles,
)
from wordloom.llm.columns import fingerprint, let
from wordloom.llm.components import assign_component_ids
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import (
    materialize,
    materialize_with_cleanup,
    measure_table_size,
    sized_like,
)

_BUCKET_WIDTH_IN_RADII = 5
_MIN_RADIUS = 0.01
# Expected number of collisions with unrelated vectors, per vector and table.
_FALSE_POSITIVE_RATE_PER_TABLE = 1e-3
_PROJECTIONS_PER_SLICE = 1 << 21
# For pivot groups up to this size, all-pairs comparison is cheaper than computing a centroid.
_CROWD = 256
# Maximum distinct lists of earlier pivots tracked per ball to count previously compared pairs.
_MAX_PIVOT_HISTORIES = 32
# Floating-point tolerance for angles, in radians.
_ROUNDING_TOLERANCE = 1e-6
_FINE_GRID_PROJECTIONS = 6
_BLOCK_GROWTH_FACTOR = 16
_PAIRS_PER_STRIP = 1 << 21
# Part IDs within a group: members outside any ball, members already compared with each other in an
# earlier group, and the central ball.
_LOOSE, _MET_BEFORE, _CORE = 0, 1, 2


@dataclass(frozen=True)
class PStableLSH:
    """LSH with ``n_tables`` tables, each using ``n_projections`` projections of bucket width ``step``."""

    step: float
    n_projections: int
    n_tables: int
    seed: int

    @classmethod
    def tuned(
        cls, min_cosine: float, n_vectors: int, miss_rate: float, seed: int
    ) -> PStableLSH:
        """Choose enough projections for ``n_vectors`` and enough tables to meet ``miss_rate``."""
        step = _BUCKET_WIDTH_IN_RADII * max(_MIN_RADIUS, math.sqrt(2 - 2 * min_cosine))
        p_near = _collision_probability(_BUCKET_WIDTH_IN_RADII)
        p_far = _collision_probability(step / math.sqrt(2))
        n_projections = math.ceil(
            math.log(_FALSE_POSITIVE_RATE_PER_TABLE / max(1, n_vectors), p_far)
        )
        n_tables = math.ceil(math.log(miss_rate) / math.log1p(-(p_near**n_projections)))
        return cls(step, n_projections, n_tables, seed)

    def cells(self, unit_vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(row slice, cell hashes)`` in batches, with one hash per vector and table."""
        rng = np.random.default_rng(self.seed)
        width = self.n_tables * self.n_projections
        directions = rng.standard_normal((unit_vectors.shape[1], width)) / self.step
        shifts = rng.random(width)
        weights = rng.integers(1 << 64, size=width + self.n_tables, dtype=np.uint64)
        batch_size = max(1, _PROJECTIONS_PER_SLICE // width)
        for start in range(0, len(unit_vectors), batch_size):
            rows = slice(start, start + batch_size)
            buckets = (
                np.floor(unit_vectors[rows] @ directions + shifts)
                .astype(np.int64)
                .view(np.uint64)
            )
            weighted = (buckets * weights[:width]).reshape(
                -1, self.n_tables, self.n_projections
            )
            yield rows, weighted.sum(axis=2) + weights[width:]


def cluster_embeddings(
    vectors: DataFrame, min_cosine: float = 0.98, miss_rate: float = 1e-6, seed: int = 0
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Two vectors are linked if their labels are equal and their double-precision cosine similarity
    is at least ``min_cosine``. There are no false positives. A pair at the threshold is missed with
    probability ``miss_rate``, and closer pairs far less often. ``component_id`` is the minimum
    ``vec_id`` in the connected component, and ``kept`` is true if it equals the row's own ID.

    A row has no links if its label is null, or if its vector is null, empty, all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows
    link to each other. A row with a null ID is linked as usual but is never marked ``kept``. Other
    columns are ignored.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_cosine must be in (0, 1] and miss_rate in (0, 1)")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, fingerprint("label", "embedding")).alias("node"),
        fingerprint("label", F.size("embedding")).alias("scope"),
        "embedding",
    )

    def assign_clusters() -> DataFrame:
        by_node = keyed_vectors.dropna(subset="node").groupBy("node", "scope")
        deduped = by_node.agg(
            F.first("embedding").alias("embedding"), F.count("*").alias("copies")
        )
        deduped = materialize(deduped.withColumn("item", F.xxhash64("node")))
        lsh = PStableLSH.tuned(
            min_cosine, measure_table_size(deduped).rows, miss_rate, seed
        )
        links = _compare_candidates(_neighbourhoods(deduped, lsh), deduped, min_cosine)

        duplicate_counts = deduped.select("node", F.col("copies") - 1)
        counts = (
            links.select("node", "n_links")
            .union(duplicate_counts)
            .where("n_links > 0")
            .groupBy("node")
        )
        edges = links.select("node", "other")
        with sized_like(deduped):
            totals = materialize(counts.agg(F.sum("n_links").alias("n_links")))
            members = assign_component_ids(
                keyed_vectors.select("vec_id", "node"), edges, "vec_id"
            )
        return skew_join(members, totals, "node", "left", spread_by="vec_id").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "component_id",
            F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias(
                "kept"
            ),
        )

    return materialize_with_cleanup(vectors.sparkSession, assign_clusters)


def _collision_probability(ratio: float) -> float:
    """Return the per-projection collision probability for ``ratio`` = bucket width / distance."""
    tail = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - tail


def _to_normalized_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of equal dimension into a matrix and L2-normalize its rows without overflow."""
    matrix = (
        flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _neighbourhoods(deduped: DataFrame, lsh: PStableLSH) -> DataFrame:
    """Return ``(item, pivots)``, where each pivot is the minimum item in a cell the vector shares."""

    def generate_postings(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_batch = batch.filter(pa.array(dims == dim))
            postings = np.zeros(len(dim_batch), POSTING_DTYPE)
            postings["item"] = dim_batch["item"].to_numpy()
            scopes = dim_batch["scope"].to_numpy().view(np.uint64)
            for rows, cells in lsh.cells(_to_normalized_matrix(dim_batch["embedding"])):
                keys = splitmix64(cells + scopes[rows, None]).ravel()
                yield keys, np.repeat(postings[rows], lsh.n_tables)

    scoped = deduped.select("item", F.xxhash64("scope").alias("scope"), "embedding")
    collisions = materialize(
        find_shared_keys(
            scoped, generate_postings, measure_table_size(deduped).rows * lsh.n_tables
        )
    )
    pivots = materialize(collisions.groupBy("key").agg(F.min("item").alias("pivot")))
    by_item = skew_join(collisions, pivots, "key", spread_by="item").groupBy("item")
    return materialize(
        by_item.agg(F.sort_array(F.collect_set("pivot")).alias("pivots"))
    )


def _compare_candidates(
    neighbourhoods: DataFrame, deduped: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``(node, n_links, other)``: each vector's link count and a connected node, per tile.

    Each pair is compared only in the group of its smallest shared pivot, to avoid double counting.
    """
    candidates = materialize(
        skew_join(deduped, neighbourhoods, "item", spread_by="node")
    )
    exploded = candidates.select("*", F.explode("pivots").alias("pivot")).select(
        F.struct("pivot", "scope").alias("group"),
        F.col("pivots")[0].alias("first"),
        F.filter("pivots", lambda pivot: pivot < F.col("pivot")).alias("earlier"),
        *deduped.columns,
    )
    is_first_group = F.col("first") == F.col("group.pivot")
    group_stats = (
        exploded.groupBy("group", "first")
        .count()
        .groupBy("group")
        .agg(
            F.max_by("first", F.struct("count", "first")).alias("usual"),
            (
                F.sum("count")
                - F.max(F.when(is_first_group, 0).otherwise(F.col("count")))
            ).alias("n_unmet"),
            F.sum("count").alias("n"),
        )
    )
    members = skew_join(
        exploded, materialize(group_stats), "group", spread_by="node", reused=True
    )
    # Nearly all vectors in a dense cluster share a first pivot, so other groups can skip their pairs.
    has_dominant_pivot = F.col("first") == F.col("usual")
    with_parts = members.select(
        "group",
        "node",
        F.size("embedding").alias("size"),
        F.when(has_dominant_pivot & ~is_first_group, _MET_BEFORE)
        .otherwise(_LOOSE)
        .cast("long")
        .alias("part"),
    )
    large_groups = materialize(members.where(F.col("n_unmet") > _CROWD))
    with sized_like(large_groups):
        ball_index = (
            _BallIndex(large_groups, math.acos(min_cosine))
            if measure_table_size(large_groups).rows
            else None
        )

    def prune_part_pairs(part_pairs: DataFrame) -> DataFrame:
        pending = part_pairs.where(
            (F.col("part") != _MET_BEFORE) | (F.col("other") != _MET_BEFORE)
        )
        return ball_index.unsettled(pending) if ball_index else pending

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _tile_links(tile.sort_by("node"), min_cosine)

    with_parts = materialize(
        ball_index.as_parts(with_parts) if ball_index else with_parts
    )
    with sized_like(with_parts):
        tile_assignments = materialize(
            tiles(with_parts, prune_part_pairs, _BLOCK_GROWTH_FACTOR)
        )
    tiled_vectors = skew_join(
        candidates, tile_assignments, "node", spread_by=(), spread_right_by=TILE_COLUMNS
    )
    links = group_by_tile(tiled_vectors).applyInArrow(
        compare_tile, "node binary, n_links long, other binary"
    )
    return materialize(links.union(ball_index.links()) if ball_index else links)


class _BallIndex:
    """Indexes dense clusters in large groups as balls, for pruning by the triangle inequality.

    Balls are built from fine-grid cells dense enough that a group has far fewer ball pairs than
    members. A second grid captures vectors that the first split off from their clusters, and a
    wider ball is placed at the centroid of the remainder. All members of a ball link to each other.
    """

    def __init__(self, large_groups: DataFrame, threshold: float):
        as_doubles = F.col("embedding").cast("array<double>")
        max_abs = F.greatest(F.array_max(as_doubles), -F.array_min(as_doubles))
        scaled = let(
            max_abs, lambda scale: F.transform(as_doubles, lambda x: x / scale)
        )
        unit = let(scaled, _l2_normalize).alias("unit")
        unit_vectors = materialize(
            large_groups.select("group", "node", "copies", "earlier", "n", unit)
        )
        dense_members, remaining = _find_dense_balls(unit_vectors, threshold, grid=0)
        if measure_table_size(dense_members).rows and not remaining.isEmpty():
            counts = materialize(
                remaining.groupBy("group").agg(F.count("*").alias("n"))
            )
            recounted = skew_join(
                remaining.drop("n"), counts, "group", spread_by="node", reused=True
            )
            second_pass_members, remaining = _find_dense_balls(
                recounted, threshold, grid=1
            )
            dense_members = dense_members.union(second_pass_members)
        core_candidates = remaining.withColumns(
            {"ball": F.lit(_CORE).cast("long"), "least": F.lit(1)}
        )
        self._members = materialize(
            dense_members.union(
                _select_ball_members(
                    core_candidates, threshold / 2 - _ROUNDING_TOLERANCE
                )
            )
        )
        self._settled = _resolve_ball_pairs(self._members, threshold)

    def as_parts(self, members: DataFrame) -> DataFrame:
        """Set ``part`` to the ball ID for members that belong to a ball."""
        balls = self._members.select("group", "node", "ball")
        with_balls = skew_join(members, balls, ["group", "node"], "left", spread_by=())
        return with_balls.withColumn("part", F.coalesce("ball", "part")).drop("ball")

    def unsettled(self, part_pairs: DataFrame) -> DataFrame:
        """Return the ``(group, part, other)`` rows whose members still need to be compared."""
        return part_pairs.join(self._settled, ["group", "part", "other"], "left_anti")

    def links(self) -> DataFrame:
        """Return ``(node, n_links, other)`` for links resolved without pairwise comparison."""
        linked = self._settled.dropna(subset="n_links").withColumnRenamed(
            "part", "ball"
        )
        totals = linked.groupBy("group", "ball", "first").agg(
            F.sum("n_links").alias("total"),
            F.flatten(F.collect_list("histories")).alias("histories"),
            F.bool_or(F.col("ball") == F.col("other")).alias("has_itself"),
        )
        members = skew_join(self._members, totals, ["group", "ball"], spread_by="node")
        overlapping = F.filter(
            "histories", lambda history: F.arrays_overlap(history["earlier"], "earlier")
        )
        n_already_counted = F.aggregate(
            overlapping,
            F.lit(0).cast("long"),
            lambda acc, history: acc + history["total"],
        )
        # Exclude self-links. For members with an earlier pivot, n_already_counted includes them.
        self_links = F.when(
            F.col("has_itself") & (F.size("earlier") == 0), F.col("copies")
        )
        link_counts = members.select(
            "node",
            F.col("total") - n_already_counted - F.zeroifnull(self_links),
            "first",
        )
        return link_counts.union(linked.select("first", F.lit(0), "their_first"))


def _find_dense_balls(
    unit_vectors: DataFrame, threshold: float, grid: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(ball members, remaining vectors)`` for one grid. Column ``n`` is the group size."""
    cell = _fine_cell_hash(2 * threshold + _ROUNDING_TOLERANCE, grid)
    min_size = _CROWD * F.sqrt("n") / 32
    members = _select_ball_members(
        unit_vectors.withColumns({"ball": cell, "least": min_size}),
        threshold / 8 - _ROUNDING_TOLERANCE,
    )
    remaining = skew_join(
        unit_vectors, members, ["group", "node"], "left_anti", spread_by=(), reused=True
    )
    return members, remaining


def _select_ball_members(unit_vectors: DataFrame, max_angle: float) -> DataFrame:
    """Select vectors within ``max_angle`` of their ball's centroid.

    Balls with fewer than ``least`` such members are dropped. Only the first member of each ball
    stores the centroid, in ``centre``.
    """
    ball_keys = ["group", "ball"]
    meets_min_size = (F.count("*") >= F.max("least")).alias("is_full")
    coordinates = unit_vectors.select(
        *ball_keys, "least", F.posexplode("unit").alias("axis", "x")
    )
    sums = (
        coordinates.groupBy(*ball_keys, "axis")
        .agg(F.sum("x").alias("x"), meets_min_size)
        .where("is_full")
    )
    centroids = sums.groupBy(*ball_keys).agg(
        let(collect_ordered("x", by="axis"), _l2_normalize).alias("centre")
    )
    candidates = skew_join(
        unit_vectors, materialize(centroids), ball_keys, spread_by="node"
    )
    candidates = candidates.withColumn(
        "angle", _angle(F.col("unit"), F.col("centre"))
    ).drop("unit")
    inliers = materialize(candidates.where(F.col("angle") <= max_angle))
    valid_balls = (
        inliers.groupBy(*ball_keys)
        .agg(F.min("node").alias("first"), meets_min_size)
        .where("is_full")
    )
    centroid = F.when(F.col("node") == F.col("first"), F.col("centre")).alias("centre")
    members = skew_join(inliers, materialize(valid_balls), ball_keys, spread_by="node")
    return materialize(
        members.select(*ball_keys, "node", "copies", "earlier", "angle", centroid)
    )


def _resolve_ball_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the ball pairs that need no pairwise comparison.

    The output columns are ``(group, part, other, n_links, first, their_first, histories)``.
    ``n_links`` is the number of links each member of ``part`` gains from ``other``. It is null if
    the balls are too far apart, or if all their pairs were counted under an ``earlier`` pivot. If
    only some were, the other ball's ``histories`` are included so each member can subtract them.
    """
    ball_keys = ["group", "ball"]
    earlier_pivots = members.select(
        *ball_keys, F.explode_outer("earlier").alias("pivot")
    )
    pivot_counts = (
        earlier_pivots.groupBy(*ball_keys, "pivot").count().groupBy(*ball_keys)
    )
    summaries = members.groupBy(*ball_keys).agg(
        F.max("centre").alias("centre"),
        F.max("angle").alias("radius"),
        F.sum("copies").alias("total"),
        F.min("node").alias("first"),
        F.count("*").alias("n"),
    )
    entry = F.when(F.col("pivot").isNotNull(), F.struct("pivot", "count"))
    balls = summaries.join(
        pivot_counts.agg(F.collect_list(entry).alias("of_any")), ball_keys
    )
    balls = balls.join(_count_pivot_histories(members), ball_keys, "left")
    balls = materialize(
        balls.withColumn("of_all", F.expr("filter(of_any, p -> p.count = n)"))
    )

    left, right = (
        balls.select("group", F.struct("*").alias(name)) for name in ("one", "two")
    )
    is_same_ball = F.col("one.ball") == F.col("two.ball")
    distance = F.when(is_same_ball, 0).otherwise(
        _angle(F.col("one.centre"), F.col("two.centre"))
    )
    margin = F.col("one.radius") + F.col("two.radius") + _ROUNDING_TOLERANCE
    all_counted = F.arrays_overlap("one.of_all.pivot", "two.of_all.pivot")
    none_counted = ~F.arrays_overlap("one.of_any.pivot", "two.of_any.pivot")
    has_histories = (
        F.col("one.histories").isNotNull() & F.col("two.histories").isNotNull()
    )
    all_linked = (
        ~all_counted & (none_counted | has_histories) & (distance + margin <= threshold)
    )
    resolved = left.join(right, "group").where(
        all_counted | all_linked | (distance - margin >= threshold)
    )
    return materialize(
        resolved.select(
            "group",
            F.col("one.ball").alias("part"),
            F.col("two.ball").alias("other"),
            F.when(all_linked, F.col("two.total")).alias("n_links"),
            F.col("one.first").alias("first"),
            F.col("two.first").alias("their_first"),
            F.when(all_linked & ~none_counted, F.col("two.histories")).alias(
                "histories"
            ),
        )
    )


def _count_pivot_histories(members: DataFrame) -> DataFrame:
    """Sum ``copies`` per ball and list of ``earlier`` pivots, skipping balls with too many lists."""
    ball_keys = ["group", "ball"]
    history_totals = members.groupBy(*ball_keys, "earlier").agg(
        F.sum("copies").alias("total")
    )
    eligible_balls = materialize(
        history_totals.groupBy(*ball_keys)
        .count()
        .where(F.col("count") <= _MAX_PIVOT_HISTORIES)
    )
    by_ball = skew_join(
        history_totals, eligible_balls, ball_keys, "left_semi", spread_by="earlier"
    ).groupBy(*ball_keys)
    return by_ball.agg(F.collect_list(F.struct("earlier", "total")).alias("histories"))


def _fine_cell_hash(step: float, grid: int) -> Column:
    """Hash the ``unit`` vector to a grid cell using a few random sign projections."""

    def quantize_projection(seed: int) -> Column:
        signs = F.transform(
            "unit", lambda _, axis: 2 * F.pmod(F.hash(F.lit(seed), axis), 2) - 1
        )
        return F.floor(
            _dot_product(F.col("unit"), signs) / step + seed / _FINE_GRID_PROJECTIONS
        )

    seeds = range(grid * _FINE_GRID_PROJECTIONS, (grid + 1) * _FINE_GRID_PROJECTIONS)
    return F.xxhash64(F.lit(grid), *map(quantize_projection, seeds))


def _angle(left: Column, right: Column) -> Column:
    """Return the angle between two unit vectors, or null if either contains nulls."""
    return let(
        _dot_product(left, right),
        lambda dot: F.acos(dot / F.greatest(F.abs(dot), F.lit(1))),
    )


def _dot_product(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    l2_norm = F.sqrt(_dot_product(vector, vector))
    return let(
        l2_norm, lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm))
    )


def _tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    unit_vectors = _to_normalized_matrix(tile["embedding"])
    blocks = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    pivots, offsets = flatten_lists(tile["pivots"])
    is_earlier = pivots < tile["group"][0]["pivot"].as_py()
    pivots = pivots[is_earlier]
    pivot_rows = offsets_to_segment_ids(offsets)[is_earlier]
    high_matrix = unit_vectors[high_rows].T
    high_pivots = np.unique(pivots[np.isin(pivot_rows, high_rows)])

    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for chunk in np.array_split(
        low_rows, len(low_rows) * len(high_rows) // _PAIRS_PER_STRIP + 1
    ):
        is_link = (unit_vectors[chunk] @ high_matrix >= min_cosine) & (
            chunk[:, None] != high_rows
        )
        for earlier_pivot in np.intersect1d(
            pivots[np.isin(pivot_rows, chunk)], high_pivots
        ):
            has_pivot = (
                np.bincount(pivot_rows[pivots == earlier_pivot], minlength=len(tile))
                > 0
            )
            is_link[np.ix_(has_pivot[chunk], has_pivot[high_rows])] = False
        n_links[chunk] += is_link @ copies[high_rows]
        if tile["low"][0] != tile["high"][0]:
            n_links[high_rows] += np.einsum("i,ij->j", copies[chunk], is_link)
        for row in np.flatnonzero(
            (is_link & (labels[chunk, None] != labels[high_rows])).any(axis=1)
        ):
            merge_labels(labels, chunk[row], high_rows[is_link[row]])
    columns = {
        "node": tile["node"],
        "n_links": n_links,
        "other": tile["node"].take(labels),
    }
    return pa.table(columns).filter(pa.array(n_links > 0))
