"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents that share too few shingles with the rest of the corpus to match anything.
2. Deduplicate identical shingle sets into a single node.
3. Partition the nodes into tiles of bounded size, each within one band of set sizes. Likely matches
   are co-located in a tile.
4. Generate candidate tile pairs: tiles in the same or adjacent bands whose members share one of their
   rarest shingles. This is the prefix filter of Chaudhuri et al. (2006), which has no false negatives.
5. Within each tile or tile pair, compute an upper bound on the overlaps from bitmap signatures
   (Sandes et al., 2020), then verify the remaining pairs by intersecting sorted arrays.

Links (similar pairs) are never materialized as rows: each task returns link counts and a spanning
forest. Large clusters of near-duplicates are first compared with a pivot, which resolves intra-cluster
links without comparing the cluster's tiles. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.errors import SettingsError
from ordermill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    iter_text_batches,
)
from ordermill.llm.frames import Workspace, disable_broadcast, select_id_and_text, let
from ordermill.llm.graph import (
    LINK_SUMMARY_SCHEMA,
    summarize_clique_links,
    summarize_links,
    assign_components,
)
from ordermill.llm.shared_shingles import count_shared_shingles
from ordermill.llm.shingles import build_shingle_sets, similar_pairs
from ordermill.operators.components import connected_components
from ordermill.operators.joins import splittable_join

_ANCHOR_CANDIDATES = 9
# Sentinel cluster ID for sets that overlap heavily but cannot match each other. Never a valid node ID.
_STRANGERS = 2**63 - 1
_ROWS = "doc_id long, row_key long, n_shingles long, n_own long, digest binary, shingles array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tile size limits for the Jaccard join.

    Documents are linked when 100 * intersection >= `percent` * union of their `width`-word shingles.
    The tile limits bound per-task memory and do not affect the result.
    """

    width: int = 5
    percent: int = 75
    tile_sets: int = 384
    tile_shingles: int = 200_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "A similarity needs a width of at least 1 and a percent from 1 to 100"
            )

    def band(self, size: Column) -> Column:
        """Return the band for a set size. Similar sets fall in the same or adjacent bands."""
        return F.floor(F.log(size) / math.log(100.01 / self.percent))


def _row_key() -> Column:
    return F.xxhash64(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).bitwiseOR(1)


def _rank() -> Column:
    """Build a sort key on doc_id, nulls last, with row_key as the tiebreaker for texts sharing an ID."""
    return F.struct(F.col("doc_id").isNull().alias("anonymous"), "doc_id", "row_key")


def _shingle_documents(
    documents: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Compute each row's shingle count. Only match candidates get `shingles` and a `digest` of them."""
    width, percent = config.width, config.percent

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            shingles, offsets = build_shingle_sets(texts, width)
            sizes = np.diff(offsets)
            shared_counts = batch["n_shared"].fill_null(0).to_numpy()
            candidate_sizes = np.where(100 * shared_counts >= percent * sizes, sizes, 0)
            digests = [
                xxhash.xxh3_128_digest(shingles[start : start + size]) if size else None
                for start, size in zip(offsets, candidate_sizes)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": sizes,
                    "n_own": sizes - shared_counts,
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": to_list_array(
                        shingles[concat_ranges(offsets[:-1], candidate_sizes)],
                        lengths_to_offsets(candidate_sizes),
                    ),
                }
            )

    texts = select_id_and_text(documents).withColumn("row_key", _row_key())
    shared_counts = workspace.keep(count_shared_shingles(texts, width))
    return workspace.keep(
        texts.join(shared_counts, "row_key", "left").mapInArrow(shingle_batches, _ROWS)
    )


def _deduplicate_sets(rows: DataFrame) -> DataFrame:
    sets = rows.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min(_rank()).alias("first"),
        F.min("n_shingles").alias("size"),
        F.min("n_own").alias("n_own"),
        F.any_value("shingles").alias("shingles"),
    )
    return sets.withColumn("node", F.monotonically_increasing_id())


def _count_anchor_votes(sets: DataFrame) -> DataFrame:
    """Return each set's anchor candidates (its smallest hashes) with their `votes` and `pivot`.

    `votes` is the number of sets with that candidate, and `pivot` is the most duplicated of those sets.
    """
    candidate = F.explode(F.slice("shingles", 1, _ANCHOR_CANDIDATES)).alias("candidate")
    candidates = sets.select("node", "size", "n_own", "copies", candidate)
    pivot = F.max(F.struct("copies", "node")).alias("pivot")
    votes = candidates.groupBy("candidate").agg(F.count("*").alias("votes"), pivot)
    return splittable_join(candidates, votes, ["candidate"])


def _compute_pivot_distances(
    sets: DataFrame, votes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute each set's `distance` (symmetric difference size) to its anchor candidates' pivots.

    Only candidates shared by more sets than fit in one tile are considered.
    """
    hot_nodes = (
        votes.filter(F.col("votes") > config.tile_sets)
        .drop("candidate", "votes")
        .distinct()
    )
    shingles = disable_broadcast(sets.select("node", "shingles"))
    pairs = hot_nodes.withColumn("other", F.col("pivot.node")).join(shingles, "node")
    pairs = splittable_join(pairs, shingles.toDF("other", "others"), ["other"])
    combined_size = F.col("size") + F.size("others")
    distance = combined_size - 2 * F.size(F.array_intersect("shingles", "others"))
    return pairs.withColumns({"both_sizes": combined_size, "distance": distance}).drop(
        "shingles", "others"
    )


def _find_pivot_clusters(
    distances: DataFrame, percent: int, count_links: bool, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return clusters (node, crowd) whose members need no pairwise comparison, and their link summaries.

    For connected components alone, members only need to be connected through pivots. To count links,
    each member must be within its own half of the distance threshold from the same pivot, which makes
    the cluster a clique. Of the remaining sets, those whose unique shingles alone exceed that half
    cannot match each other and are assigned to the sentinel cluster `_STRANGERS`.
    """

    def is_within_threshold(distance_col: str, size_col: str) -> Column:
        return (100 + percent) * F.col(distance_col) <= (100 - percent) * F.col(
            size_col
        )

    if count_links:
        near_pivot = distances.filter(is_within_threshold("distance", "size")).groupBy(
            "node", "copies"
        )
        cliques = near_pivot.agg(F.max("pivot")["node"].alias("crowd"))
        clusters = cliques.drop("copies")
        link_summaries = summarize_clique_links(cliques)
    else:
        pivot_edges = distances.filter(
            is_within_threshold("distance", "both_sizes")
        ).select("node", "other")
        clusters = connected_components(pivot_edges, workspace).withColumnRenamed(
            "component", "crowd"
        )
        link_summaries = pivot_edges.withColumn("n_links", F.lit(0))
    dissimilar_nodes = distances.filter(~is_within_threshold("n_own", "size")).select(
        "node", F.lit(_STRANGERS)
    )
    return (
        workspace.keep(
            clusters.union(dissimilar_nodes)
            .groupBy("node")
            .agg(F.min("crowd").alias("crowd"))
        ),
        link_summaries,
    )


def _build_tiles(
    sets: DataFrame,
    votes: DataFrame,
    clusters: DataFrame | None,
    config: SimilarityConfig,
) -> DataFrame:
    """Partition the sets into tiles by size band and anchor. A tile never mixes `clusters` (node, crowd).

    A set's anchor is its smallest candidate with a vote count near the median, so neither its unique
    edits nor boilerplate shared with unrelated documents separate it from its near-duplicates.
    """

    def select_anchor(median: Column) -> Column:
        near_median = F.filter(
            "named", lambda entry: entry["votes"].between(median / 1.5, median * 1.5)
        )
        return F.array_min(near_median["candidate"])

    candidates = votes.groupBy("node", "size").agg(
        F.collect_list(F.struct("votes", "candidate")).alias("named")
    )
    anchor = let(
        F.get(F.sort_array("named.votes"), (F.size("named") / 2).cast("int")),
        select_anchor,
    )
    band = config.band(F.col("size"))
    assignments = candidates.select(
        "node", "size", anchor.alias("anchor"), band.alias("band")
    )
    if clusters is None:
        assignments = assignments.withColumn("crowd", F.lit(None).cast("long"))
    else:
        assignments = assignments.join(clusters, "node", "left")
    assignments = assignments.withColumn("cell", F.xxhash64("anchor", "band", "crowd"))

    load_factor = F.greatest(
        F.count("*") / config.tile_sets, F.sum("size") / config.tile_shingles
    )
    assignments = splittable_join(
        assignments,
        assignments.groupBy("cell").agg(F.ceil(load_factor).alias("parts")),
        ["cell"],
    )
    members = assignments.join(
        disable_broadcast(sets.select("node", "copies", "shingles")), "node"
    )
    tiles = members.groupBy(
        "cell", "band", "crowd", F.pmod(F.xxhash64("node"), "parts").alias("part")
    ).agg(F.collect_list(F.struct("node", "copies", "shingles")).alias("members"))
    return tiles.select(
        F.monotonically_increasing_id().alias("tile"), "band", "crowd", "members"
    )


def _build_prefix_postings(tiles: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index from prefix shingles to tiles, omitting shingles found in only one tile.

    A set's prefix is its rarest shingles, enough that any similar set must contain one of them.
    Frequency is the number of tiles that contain the shingle.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = []
            for members, shared_shingles in zip(batch["members"], batch["common"]):
                shingles, offsets = from_list_array(members.values.field("shingles"))
                shared_hashes, counts = (
                    field.to_numpy() for field in shared_shingles.values.flatten()
                )
                positions = np.searchsorted(shared_hashes, shingles).clip(
                    max=len(shared_hashes) - 1
                )
                tile_counts = np.where(
                    shared_hashes[positions] == shingles, counts[positions], 1
                )
                sizes = np.diff(offsets)
                rarest_first = np.lexsort(
                    (tile_counts, offsets_to_row_indices(offsets))
                )
                prefix_indices = rarest_first[
                    concat_ranges(offsets[:-1], sizes * (100 - percent) // 100 + 1)
                ]
                prefixes.append(
                    np.unique(shingles[prefix_indices][tile_counts[prefix_indices] > 1])
                )
            prefixes = pa.array(prefixes, pa.list_(pa.int64()))
            yield batch.select(["tile", "band", "crowd"]).append_column(
                "prefix", prefixes
            )

    tile_shingles = tiles.select(
        "tile",
        F.explode(F.array_distinct(F.flatten("members.shingles"))).alias("shingle"),
    )
    counts = (
        tile_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    shared_by_tile = splittable_join(tile_shingles, counts, ["shingle"]).groupBy("tile")
    shared_by_tile = shared_by_tile.agg(
        F.sort_array(F.collect_list(F.struct("shingle", "holders"))).alias("common")
    )
    schema = "tile long, band long, crowd long, prefix array<long>"
    tile_prefixes = tiles.join(disable_broadcast(shared_by_tile), "tile").mapInArrow(
        extract_prefixes, schema
    )
    side = F.coalesce("crowd", -1 - F.col("tile")).alias("side")
    return tile_prefixes.select(
        F.explode("prefix").alias("shingle"), "band", side, "tile"
    )


def _find_candidate_tile_pairs(postings: DataFrame) -> DataFrame:
    """Return the tile pairs to compare. Tiles in the same cluster share a `side` and are never paired."""
    expanded_postings = postings.withColumn(
        "band", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1))
    )
    other_postings = postings.toDF("shingle", "band", "other_side", "other")
    matches = splittable_join(
        expanded_postings, other_postings.drop("other").distinct(), ["shingle", "band"]
    )
    matches = matches.filter(F.col("side") < F.col("other_side"))
    return (
        splittable_join(matches, other_postings, ["shingle", "band", "other_side"])
        .select("tile", "other")
        .distinct()
    )


def _compare_tile_pairs(tiles: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Summarize the links within each tile and between each candidate pair of tiles."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_summaries = []
            for members, split in zip(batch["members"], batch["split"].to_pylist()):
                nodes, copies, shingles = members.values.flatten()
                links = similar_pairs(*from_list_array(shingles), split, percent)
                link_summaries.append(
                    summarize_links(nodes.to_numpy(), copies.to_numpy(), *links)
                )
            yield pa.concat_batches(link_summaries)

    split = F.size("members").alias("split")
    single_tiles = (
        tiles.filter("crowd IS NULL")
        .select(split, "members")
        .filter(F.col("split") > 1)
    )
    tiles = disable_broadcast(tiles.select("tile", "members"))
    paired_tiles = splittable_join(pairs, tiles, ["tile"])
    paired_tiles = splittable_join(
        paired_tiles, tiles.toDF("other", "others"), ["other"]
    )
    blocks = single_tiles.union(
        paired_tiles.select(split, F.concat("members", "others"))
    )
    return blocks.mapInArrow(compare_batches, LINK_SUMMARY_SCHEMA)


def _assign_row_components(
    documents: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row with `n_links` and its component's representative (`leader`, null for pruned rows).

    If `count_links` is false, pivots can resolve looser clusters, but the link counts are not valid.
    """
    workspace = Workspace(documents.sparkSession, "jaccard-join")
    rows = _shingle_documents(documents, config, workspace)
    is_candidate = F.col("digest").isNotNull()
    sets = workspace.keep(_deduplicate_sets(rows.filter(is_candidate)))
    votes = workspace.keep(_count_anchor_votes(sets))
    distances, distance_count = workspace.keep_and_count(
        _compute_pivot_distances(sets, votes, config)
    )
    clusters = cluster_summaries = None
    if distance_count:
        clusters, cluster_summaries = _find_pivot_clusters(
            distances, config.percent, count_links, workspace
        )

    tiles = workspace.keep(_build_tiles(sets, votes, clusters, config))
    postings = workspace.keep(_build_prefix_postings(tiles, config.percent))
    link_summaries = _compare_tile_pairs(
        tiles, _find_candidate_tile_pairs(postings), config.percent
    )
    if distance_count:
        link_summaries = link_summaries.union(cluster_summaries)

    components = assign_components(
        sets.select("node", "digest", "copies", "first"), link_summaries, workspace
    )
    rows = rows.drop("shingles")
    components = components.select("digest", "leader", "n_links")
    pruned_rows = rows.filter(~is_candidate).withColumn("n_links", F.lit(0))
    assigned_rows = splittable_join(rows.filter(is_candidate), components, ["digest"])
    return assigned_rows.unionByName(pruned_rows, allowMissingColumns=True)


def cluster_similar_documents(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, `n_shingles`, `component_id` and `n_links` for each (doc_id, text) row.

    `n_links` is the number of other rows directly linked to the row. `component_id` is the smallest
    doc_id in its connected component, including its own.

    A text that is null or has no words has no shingles and no links. Duplicate rows are treated like
    any other exact match. Rows with a null ID are linked as usual but never supply the component ID.
    Other columns are ignored, and empty input produces empty output.
    """
    component_id = F.coalesce("leader.doc_id", "doc_id").alias("component_id")
    assigned_rows = _assign_row_components(documents, config, count_links=True)
    return assigned_rows.select("doc_id", "n_shingles", component_id, "n_links")


def deduplicate_by_jaccard(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each connected component, preserving all columns.

    Null IDs sort last. Rows with the same ID and text are deduplicated, but rows without words are all kept.
    """
    assigned_rows = _assign_row_components(documents, config, count_links=False).filter(
        F.col("leader").isNotNull()
    )
    dedup_flags = assigned_rows.groupBy(_rank().alias("rank")).agg(
        F.bool_or(_rank() == F.col("leader")).alias("leads"),
        F.count("*").alias("repeats"),
    )
    dedup_flags, duplicate_leader_count = Workspace(
        documents.sparkSession, "near-copies"
    ).keep_and_count(
        dedup_flags.filter(~F.col("leads") | (F.col("repeats") > 1)), F.col("leads")
    )
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id").cast("long"),
        _row_key().alias("row_key"),
    )
    flagged_rows = rows.select("document", _rank().alias("rank")).join(
        dedup_flags, "rank", "left"
    )
    deduplicated = flagged_rows.filter(F.col("leads").isNull())
    if duplicate_leader_count:
        deduplicated = deduplicated.union(
            flagged_rows.filter("leads").dropDuplicates(["rank"])
        )
    return deduplicated.select("document.*")
