"""Term centrality in the word adjacency graph (weighted PageRank)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.tokens import extract_bigrams
from wordloom.scaling import blocks
from wordloom.scaling.blocks import Block, EdgeBlocks, block_count
from wordloom.scaling.scratch import materialize, measure_table_size

# Each batch of iterations runs as one query. The scores are then materialized to truncate the
# lineage and checked for convergence.
_STEPS_PER_CHECK = 4
_MAX_CHECKS = 100


def term_centrality(
    corpus: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``(term, n_neighbours, strength, centrality)`` for every term adjacent to another.

    The edge between two distinct terms is weighted by how often they are adjacent, and a term's
    ``strength`` is the sum of its edge weights. Centrality solves

        c(a) = 1 - damping + damping * sum(c(b) * weight(a, b) / strength(b))

    and has a mean of 1. Iteration stops once every score is guaranteed to be within the relative
    ``tolerance`` of the solution.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    edges = _build_edges(corpus)
    terms = materialize(
        edges.selectExpr("stack(2, left, right) AS name", "weight")
        .groupBy("name")
        .agg(F.count("*").alias("n_neighbours"), F.sum("weight").alias("strength"))
    )
    with closing(_partition_edges(edges, terms)) as graph:
        node_stats = materialize(graph.nodes.join(terms, "name"))
        nodes = node_stats.repartition(graph.n_tasks, "name").persist()
        try:
            scores = node_stats.selectExpr("*", "1D AS score", "1D AS previous")
            relaxation_factors = _chebyshev_relaxation_factors(damping)
            for _ in range(_MAX_CHECKS):
                for relaxation_factor in islice(relaxation_factors, _STEPS_PER_CHECK):
                    scores = _run_iteration(
                        scores, graph, nodes, damping, relaxation_factor
                    )
                scores = materialize(scores)
                if _has_converged(scores, damping, tolerance):
                    return scores.selectExpr(
                        "name AS term",
                        "n_neighbours",
                        "strength",
                        "target_score AS centrality",
                    )
        finally:
            nodes.unpersist()
    raise RuntimeError(f"centrality did not reach a tolerance of {tolerance}")


def _build_edges(corpus: DataFrame) -> DataFrame:
    """Return one undirected ``(left, right, weight)`` edge per pair of adjacent terms."""
    pairs = extract_bigrams(corpus).where(F.col("term") != F.col("following"))
    edges = pairs.selectExpr(
        "least(term, following) AS left", "greatest(term, following) AS right"
    )
    return materialize(edges.groupBy("left", "right").agg(F.count("*").alias("weight")))


def _partition_edges(edges: DataFrame, terms: DataFrame) -> EdgeBlocks:
    """Partition the edges so that a low-degree term's edges are mostly co-located in one block.

    Each iteration then shuffles about one row per term, regardless of the number of edges.
    """
    hubs = materialize(
        terms.orderBy(F.desc("n_neighbours"), "name").limit(blocks.N_HUBS)
    )
    n_blocks = block_count(edges.sparkSession, measure_table_size(edges).rows)
    for endpoint in ("left", "right"):
        hub_flags = hubs.selectExpr(f"name AS {endpoint}", f"true AS {endpoint}_is_hub")
        edges = edges.join(F.broadcast(hub_flags), endpoint, "left")
    hash_expr = """CASE WHEN left_is_hub AND right_is_hub THEN xxhash64(left, right)
        WHEN left_is_hub THEN xxhash64(right) ELSE xxhash64(left) END"""
    block = f"int(pmod({hash_expr}, {n_blocks})) AS block"
    return EdgeBlocks(
        edges.selectExpr(block, "left", "right", "double(weight) weight"), n_blocks
    )


def _chebyshev_relaxation_factors(damping: float) -> Iterator[float]:
    """Yield the over-relaxation factors for Chebyshev acceleration.

    At a damping of 0.85, they cut the number of iterations to less than a third. The method applies
    because the graph is undirected, so all eigenvalues of the iteration matrix are real and lie
    within ``damping`` of zero (Golub and Varga, 1961).
    """
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def _run_iteration(
    scores: DataFrame,
    graph: EdgeBlocks,
    nodes: DataFrame,
    damping: float,
    relaxation_factor: float,
) -> DataFrame:
    """Run one PageRank iteration, sending node state with the messages to avoid a third shuffle."""

    def propagate_scores(
        block: Block, values: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        outgoing = values[0]
        return block.names, np.vstack(
            [values, block.to_left(outgoing) + block.to_right(outgoing)]
        )

    messages = scores.selectExpr(
        "name", "blocks", "array(score / strength, previous) AS vector"
    )
    aggregated = graph.gather(
        graph.apply(propagate_scores, messages),
        F.expr("max(vector[0]) AS passed"),
        F.expr("max(vector[1]) AS before"),
        F.expr(f"{1 - damping}D + {damping}D * sum(vector[2]) AS target_score"),
    )
    return aggregated.join(nodes.hint("shuffle_hash"), "name").selectExpr(
        *nodes.columns,
        f"before + {relaxation_factor}D * (target_score - before) AS score",
        "passed * strength AS previous",
        "target_score",
    )


def _has_converged(scores: DataFrame, damping: float, tolerance: float) -> bool:
    """Check whether the latest residuals guarantee every ``target_score`` is within ``tolerance``.

    Residuals of at most ``(1 - damping) * (a + b * strength)`` imply errors of at most
    ``a * solution + b * strength``, because propagation is monotone and preserves the strengths.
    """
    max_error = tolerance / (1 + tolerance)
    excess = (
        F.abs(F.col("target_score") - F.col("previous")) / (1 - damping) - max_error / 2
    )
    b = F.max(excess / F.col("strength"))
    is_converged = b <= max_error / 2 * F.min(F.col("target_score") / F.col("strength"))
    return scores.agg(F.coalesce(is_converged, F.lit(True))).first()[0]
