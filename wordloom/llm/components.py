"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize, measure_table_size

_LINKS_PER_CONTRACTION = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; ``root`` is its component's smallest node.

    ``edges`` has two columns of the same orderable type. Each iteration first contracts edges
    within each partition. It then moves each node's edges to its smallest neighbour and shortcuts
    to that neighbour's parent (Liu and Tarjan, 2019), so even long chains converge in few
    iterations. Every iteration is materialized, and no step collects a node's adjacency list.
    """
    directed_edges = _orient_edges(edges, *map(F.col, edges.columns))
    while True:
        roots = materialize(
            directed_edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        with_parent = skew_join(
            directed_edges, roots, "node", spread_by="other", reused=True
        )
        by_neighbour = with_parent.selectExpr(
            "node AS start", "root AS parent", "other AS node"
        )
        joined = skew_join(
            by_neighbour, roots, "node", "left", spread_by="start", reused=True
        )
        is_parent_edge = F.col("node") == F.col("parent")
        if not joined.where(~is_parent_edge | F.col("root").isNotNull()).count():
            return roots
        src = F.when(is_parent_edge, F.col("start")).otherwise(F.col("parent"))
        directed_edges = _orient_edges(joined, src, F.coalesce("root", "node"))


def assign_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``: the smallest member id in the connected component of each ``node``.

    Also adds ``component_size`` (the member count) and ``root`` (the component's smallest node).
    Members that share a node are connected. A member with a null node is a singleton component.
    """
    with_root = skew_join(
        members, connected_components(edges), "node", "left", spread_by=id_column
    )
    with_root = materialize(with_root.withColumn("root", F.coalesce("root", "node")))
    by_root = with_root.dropna(subset="root").groupBy("root")
    stats = by_root.agg(
        F.min(id_column).alias("first"), F.count("*").alias("n_members")
    )
    labelled = skew_join(
        with_root,
        materialize(stats.where("n_members > 1")),
        "root",
        "left",
        spread_by=id_column,
    )
    return labelled.select(
        *members.columns,
        "root",
        F.coalesce("first", id_column).alias("component_id"),
        F.coalesce("n_members", F.lit(1)).alias("component_size"),
    )


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Direct edges from the larger ``node`` to the smaller ``other``, then contract them.

    Self-loops and duplicate input edges are dropped. Connectivity is preserved.
    """
    oriented = edges.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        "node", "other"
    )
    unique_edges = materialize(
        oriented.where(F.col("node") != F.col("other")).distinct()
    )
    # Larger partitions let each task contract more edges.
    coalesced = unique_edges.coalesce(
        measure_table_size(unique_edges).rows // _LINKS_PER_CONTRACTION + 1
    )
    return materialize(coalesced.mapInArrow(_contract_edges, unique_edges.schema))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded batches, linking each node to its local component's minimum."""
    for first_batch in batches:
        buffer = [first_batch]
        while sum(map(len, buffer)) < _LINKS_PER_CONTRACTION and (
            batch := next(batches, None)
        ):
            buffer.append(batch)
        endpoints = pa.concat_arrays(pa.concat_batches(buffer).columns)
        nodes = endpoints.unique().sort()
        edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
        )
