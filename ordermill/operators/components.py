"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import splittable_join
from ordermill.sources.folders import ScratchStorage


def connected_components(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Label each `node` in `edges` (node, other) with its connected `component`.

    Each iteration maps every node to a representative, its neighbor with the smallest hash, and keeps
    only the edges between different representatives. This removes a constant fraction of the nodes,
    so even a long chain takes O(log n) iterations, and none collects a whole component in one task.
    On odd iterations a node may represent itself. On even ones it must pick a neighbor, which
    contracts a star graph in a single step.
    """
    mappings = []
    for seed in count():
        both_directions = F.array(
            F.struct("node", "other"),
            F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
        )
        edges = edges.select(F.inline(both_directions)).distinct()
        endpoints = [F.col(name).alias("id") for name in edges.columns]
        hashed_endpoints = [
            F.struct(F.xxhash64(endpoint, F.lit(seed)), endpoint)
            for endpoint in endpoints
        ]
        candidate = F.least(*hashed_endpoints) if seed % 2 else hashed_endpoints[1]
        representatives = edges.groupBy("node").agg(
            F.min(candidate)["id"].alias("component")
        )

        labeled_edges = splittable_join(edges, representatives, ["node"])
        labeled_edges = splittable_join(
            labeled_edges, representatives.toDF("other", "other_component"), ["other"]
        )
        is_cross_edge = F.col("component") != F.col("other_component")
        labeled_edges, cross_edge_count = scratch.keep_and_count(
            labeled_edges, is_cross_edge
        )
        mappings.append(labeled_edges.select("node", "component").distinct())
        if not cross_edge_count:
            break
        edges = (
            labeled_edges.filter(is_cross_edge)
            .select("component", "other_component")
            .toDF("node", "other")
        )

    labels = mappings.pop()
    while mappings:
        joined = splittable_join(
            mappings.pop(), labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
