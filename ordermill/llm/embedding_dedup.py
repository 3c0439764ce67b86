"""Near-duplicate detection for embeddings using a random projection forest.

Identical vectors are deduplicated into one node. Each node is assigned to its leaves in every tree,
and vectors within a leaf are compared exactly. Oversized leaves are split into parts, and each pair
of parts is processed separately. A link is counted only in the first leaf its endpoints share, so
counts can be summed without materializing a row per link. Vectors within half the threshold angle
of the same pivot form a clique (the `crowd` column): they are guaranteed to link to each other, so
comparisons between them are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ordermill.errors import SettingsError
from ordermill.llm.arrays import to_list_array, from_list_array, offsets_to_row_indices
from ordermill.llm.frames import Workspace, bounded_sample, let
from ordermill.llm.graph import (
    LINK_SUMMARY_SCHEMA,
    summarize_clique_links,
    summarize_links,
    assign_components,
)
from ordermill.llm.projection_forest import (
    Tree,
    build_forest,
    rescale_vectors,
    l2_normalize,
)
from ordermill.operators.joins import splittable_join

# A leaf id stores the node index in this many low bits and the tree index in the high bits.
_NODE_BITS = 48
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the approximate similarity search.

    `cosine` is the minimum cosine similarity for a link; pairs below it are never reported. `recall`
    is the target recall for pairs exactly at that threshold; more similar pairs have higher recall.
    Splits are fitted on `sample_size` vectors. Only `trees_per_pass` trees are shuffled at a time to
    limit disk usage, and each task compares a block of about `part_size` by `part_size` vectors.
    """

    cosine: float = 0.9
    recall: float = 0.97
    leaf_size: int = 256
    part_size: int = 768
    sample_size: int = 2000
    trees_per_pass: int = 2
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.cosine <= 1 and 0 < self.recall < 1):
            raise SettingsError("cosine must lie in (0, 1] and recall in (0, 1)")


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(column)[0].reshape(len(column), -1)


def _build_forests(nodes: DataFrame, config: SearchConfig) -> dict[int, list[Tree]]:
    """Build one forest per vector dimensionality, skipping sampling when the vectors fit in one leaf."""
    forests = {}
    for dims, count in nodes.groupBy("dims").count().collect():
        sample = np.ones((1, dims))
        if count > config.leaf_size:
            vectors = nodes.filter(F.col("dims") == dims).select("vector")
            sample = _to_matrix(
                bounded_sample(vectors, config.sample_size).toArrow()["vector"]
            )
        forests[dims] = build_forest(
            sample, count, config.leaf_size, config.cosine, config.recall, config.seed
        )
    return forests


def _assign_leaves(nodes: DataFrame, forests: dict[int, list[Tree]]) -> DataFrame:
    """Return each node with a `leaves` column holding its leaf ids in ascending order."""

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_dims = batch["dims"].to_numpy()
            for dims in np.unique(row_dims).tolist():
                sub_batch = batch.filter(row_dims == dims)
                vectors = l2_normalize(_to_matrix(sub_batch["vector"]))
                assignments = [tree.leaves(vectors) for tree in forests[dims]]
                row_indices = np.concatenate(
                    [row_indices for row_indices, _ in assignments]
                )
                leaf_ids = np.concatenate(
                    [ids + (n << _NODE_BITS) for n, (_, ids) in enumerate(assignments)]
                )
                order = np.lexsort((leaf_ids, row_indices))
                offsets = np.searchsorted(
                    row_indices[order], np.arange(len(sub_batch) + 1)
                )
                yield sub_batch.append_column(
                    "leaves", to_list_array(leaf_ids[order], offsets)
                )

    nodes = nodes.select("node", "copies", "dims", "vector")
    return nodes.mapInArrow(
        route_to_leaves,
        StructType([*nodes.schema]).add("leaves", ArrayType(LongType())),
    )


def _cosine_similarity(left: str, right: str) -> Column:
    def rescale(column: str) -> Column:
        max_abs = F.greatest(F.array_max(column), -F.array_min(column)).cast("double")
        return let(max_abs, lambda scale: F.transform(column, lambda x: x / scale))

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
        )

    scaled_pair = F.array(rescale(left), rescale(right))
    return let(
        scaled_pair,
        lambda v: dot(v[0], v[1]) / F.sqrt(dot(v[0], v[0]) * dot(v[1], v[1])),
    )


def _find_cliques(routed_nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Find nodes in oversized leaves within half the threshold angle of the leaf's pivot (lowest node id)."""
    members = routed_nodes.select(
        "node", "copies", "dims", F.explode("leaves").alias("leaf")
    )
    leaves = members.groupBy("dims", "leaf").agg(
        F.count("*").alias("size"), F.min("node").alias("crowd")
    )
    pairs = splittable_join(
        members, leaves.filter(F.col("size") > config.part_size), ["dims", "leaf"]
    )
    vectors = routed_nodes.select("node", "vector")
    pairs = pairs.select("node", "copies", "crowd").distinct().join(vectors, "node")
    pairs = splittable_join(pairs, vectors.toDF("crowd", "pivot"), ["crowd"])
    matches = pairs.filter(
        _cosine_similarity("vector", "pivot")
        >= math.sqrt((1 + config.cosine) / 2) + _ROUNDING_TOLERANCE
    )
    return matches.groupBy("node", "copies").agg(F.min("crowd").alias("crowd"))


def _plan_leaf_splits(members: DataFrame, part_size: int) -> DataFrame:
    """Return each oversized leaf's largest clique (`main`) and the part counts for it and the other nodes."""
    clique_sizes = members.groupBy("dims", "leaf", "crowd").agg(
        F.count("*").alias("size")
    )
    largest_clique = F.max(
        F.when(F.isnotnull("crowd"), F.struct("size", "crowd"))
    ).alias("largest")
    leaves = clique_sizes.groupBy("dims", "leaf").agg(
        F.sum("size").alias("size"), largest_clique
    )
    main_size = F.coalesce("largest.size", F.lit(0))
    return leaves.filter(F.col("size") > part_size).select(
        "dims",
        "leaf",
        F.col("largest.crowd").alias("main"),
        F.ceil(main_size / part_size).alias("main_parts"),
        F.ceil((F.col("size") - main_size) / part_size).alias("other_parts"),
    )


def _shares_earlier_leaf(
    earlier_leaves: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the links whose endpoints share a leaf in `earlier_leaves`."""
    endpoints = np.flatnonzero(np.bincount(np.append(left, right)))
    leaf_ids, offsets = from_list_array(earlier_leaves.take(endpoints))
    unique_leaves, col_indices = np.unique(leaf_ids, return_inverse=True)
    incidence = np.zeros((len(endpoints), len(unique_leaves)), np.float32)
    incidence[offsets_to_row_indices(offsets), col_indices] = 1
    node_to_row = np.zeros(len(earlier_leaves), np.int64)
    node_to_row[endpoints] = np.arange(len(endpoints))
    return (incidence @ incidence.T)[node_to_row[left], node_to_row[right]] > 0


def _compare_leaves(
    routed_nodes: DataFrame, tree_ids: range, config: SearchConfig, workspace: Workspace
) -> DataFrame:
    """Compare vectors within each leaf of the given trees and summarize links not found by earlier trees."""
    threshold = config.cosine

    def compare_block(block: pa.Table) -> pa.Table:
        vectors = rescale_vectors(_to_matrix(block["vector"]))
        dot_products = vectors @ vectors.T
        squared_norms = dot_products.diagonal()
        is_linked = (
            dot_products / np.sqrt(np.outer(squared_norms, squared_norms)) >= threshold
        )
        clique_ids = block["side"].to_numpy()
        part_ids = block["part"].to_numpy()
        is_linked &= clique_ids[:, None] != clique_ids
        if block["low"][0] != block["high"][0]:
            is_linked &= part_ids[:, None] != part_ids
        left, right = np.nonzero(np.triu(is_linked, 1))
        is_new = ~_shares_earlier_leaf(block["earlier"], left, right)
        node_ids = block["node"].to_numpy()
        copy_counts = block["copies"].to_numpy()
        return pa.table(
            summarize_links(node_ids, copy_counts, left[is_new], right[is_new])
        )

    members = routed_nodes.select("*", F.posexplode("leaves").alias("position", "leaf"))
    members = members.filter(
        F.shiftright("leaf", _NODE_BITS).between(tree_ids[0], tree_ids[-1])
    )
    leaf_splits = workspace.keep(_plan_leaf_splits(members, config.part_size))
    members = splittable_join(members, leaf_splits, ["dims", "leaf"], "left")

    # The largest clique's parts are numbered last and paired only with parts outside that clique.
    in_main = F.col("crowd") == F.col("main")
    node_hash = F.xxhash64("node")
    other_parts = F.greatest("other_parts", F.lit(1))
    main_parts = F.coalesce("main_parts", F.lit(0))
    part_id = F.when(in_main, other_parts + F.pmod(node_hash, main_parts)).otherwise(
        F.pmod(node_hash, other_parts)
    )
    paired_parts = F.sequence(
        F.lit(0), F.when(in_main, other_parts).otherwise(other_parts + main_parts) - 1
    )
    blocks = (
        members.withColumn("part", part_id)
        .withColumn("partner", F.explode(paired_parts))
        .select(
            "dims",
            "leaf",
            F.least("part", "partner").alias("low"),
            F.greatest("part", "partner").alias("high"),
            "part",
            F.coalesce("crowd", -1 - F.col("node")).alias("side"),
            "node",
            "copies",
            "vector",
            F.slice("leaves", 1, F.col("position")).alias("earlier"),
        )
    )
    link_summaries = blocks.groupBy("dims", "leaf", "low", "high").applyInArrow(
        compare_block, LINK_SUMMARY_SCHEMA
    )
    return workspace.keep(link_summaries)


def cluster_embeddings(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Cluster (vec_id, embedding) rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    `n_links` counts the other directly linked rows, `component_id` is the smallest vec_id in the
    connected component, and the row with that id is kept. Cosine similarity uses double precision.

    Vectors that are null, empty, all zeros, or contain a null or non-finite element have no links, and
    vectors of different lengths never link. Duplicate rows count as ordinary copies. A row with a null
    id links as usual, but never supplies the component id and is not kept. Other columns are ignored,
    and empty input produces empty output.
    """
    workspace = Workspace(embeddings.sparkSession, "embedding-dedup")
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = F.coalesce(
        is_finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    nodes = vectors.filter(is_valid).groupBy("vector")
    nodes = nodes.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes = nodes.withColumns(
        {"node": F.monotonically_increasing_id(), "dims": F.size("vector")}
    )
    nodes = workspace.keep(nodes)

    forests = _build_forests(nodes, config)
    routed_nodes = workspace.keep(_assign_leaves(nodes, forests))
    cliques = workspace.keep(_find_cliques(routed_nodes, config))
    labeled_nodes = workspace.keep(
        routed_nodes.join(cliques.drop("copies"), "node", "left")
    )
    workspace.release(routed_nodes)

    tree_ids = range(max(map(len, forests.values()), default=0))
    step = config.trees_per_pass
    pass_results = [
        _compare_leaves(labeled_nodes, tree_ids[i : i + step], config, workspace)
        for i in tree_ids[::step]
    ]
    link_summaries = reduce(
        DataFrame.union, pass_results, summarize_clique_links(cliques)
    )
    components = assign_components(
        nodes.drop("vector", "dims"), link_summaries, workspace
    )

    members = (
        vectors.filter(is_valid)
        .join(nodes.select("vector", "node"), "vector")
        .drop("vector")
    )
    clustered_df = splittable_join(members, components, ["node"]).select(
        "vec_id", "n_links", "leader"
    )
    invalid_df = vectors.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    result = clustered_df.union(invalid_df).withColumnRenamed("leader", "component_id")
    return result.withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )
