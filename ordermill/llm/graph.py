"""Graph helpers that build spanning forests within a task and connected components across the cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.components import connected_components
from ordermill.operators.joins import splittable_join
from ordermill.sources.folders import ScratchStorage

LINK_SUMMARY_SCHEMA = "node long, other long, n_links long"


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def summarize_links(
    node_ids: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the links between indices `left` and `right` into one row per linked node.

    Each row holds the node's degree, weighted by its neighbors' copy counts, and one edge of a forest
    with the same connected components. A dense block therefore yields a row per node, not per pair.
    """
    num_nodes = len(node_ids)
    degrees = np.bincount(left, copy_counts[right], num_nodes) + np.bincount(
        right, copy_counts[left], num_nodes
    )
    is_linked = degrees > 0
    root_ids = node_ids[_find_roots(num_nodes, left, right)]
    return pa.record_batch(
        {
            "node": node_ids[is_linked],
            "other": root_ids[is_linked],
            "n_links": degrees[is_linked].astype(np.int64),
        }
    )


def summarize_clique_links(cliques: DataFrame) -> DataFrame:
    """Build link summaries from (node, copies, crowd) rows, where nodes with the same `crowd` form a clique."""
    totals = cliques.groupBy("crowd").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return splittable_join(cliques, totals, ["crowd"]).select("node", "other", n_links)


def assign_components(
    nodes: DataFrame, link_summaries: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Add the component representative (`leader`) and link count (`n_links`) to `nodes` (node, copies, first).

    Each node represents `copies` identical rows, which all link to each other. `leader` is the
    minimum `first` in the node's connected component.
    """
    is_edge = F.col("node") != F.col("other")
    link_summaries, num_edges = scratch.keep_and_count(link_summaries, is_edge)
    duplicate_links = F.col("copies") - 1
    if not num_edges:
        return nodes.withColumns({"leader": F.col("first"), "n_links": duplicate_links})

    components = connected_components(
        link_summaries.filter(is_edge).select("node", "other"), scratch
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled_nodes = nodes.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    labeled_nodes = scratch.keep(
        labeled_nodes.withColumns(
            {
                "component": F.coalesce("component", "node"),
                "n_links": F.coalesce("n_links", F.lit(0)) + duplicate_links,
            }
        )
    )
    representatives = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return splittable_join(labeled_nodes, representatives, ["component"]).drop(
        "component"
    )
