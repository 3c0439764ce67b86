"""Deterministic deduplication to one row per key.

A plain ranking window would send all rows of a key to one task. Partial aggregation avoids that skew,
so a key with a third of all rows costs no more than any other. It does sort whole input splits, so
for large inputs only the hot keys are aggregated, and the rest are range-partitioned by key and ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ordermill.functions.dates import newest_first_sort_key
from ordermill.functions.logic import all_of
from ordermill.operators.ranges import (
    KEY_BUCKETS,
    LANE,
    SaltedPartitioner,
    hash_bucket,
    repartition_by_key_range,
    is_large_input,
)
from ordermill.sources.folders import ScratchStorage

DUPLICATE_KEY = "duplicate_key"

# A key is hot if its row count exceeds both this value and 1 / _MAX_HOT_KEYS of all rows.
MIN_HOT_ROWS = 1_000
_MAX_HOT_KEYS = 10_000


def first_per_key(
    rows: DataFrame, key: Sequence[str], priority: Sequence[Column] = ()
) -> DataFrame:
    """Return the first row per key, ordered by `priority` and then by each column (strings by code point)."""
    return _first_and_count(rows, key, priority).drop("_candidates")


def latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    ordering: str = "loaded_at",
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Return the row with the greatest `ordering` per key, nulls lowest. Break ties as in `first_per_key`."""
    if ordering in key:
        return first_per_key(rows, key, tiebreakers)
    if isinstance(rows.schema[ordering].dataType, TimestampType):
        return first_per_key(rows, key, [newest_first_sort_key(ordering), *tiebreakers])
    # Not every type can be negated, so break ties first and then take the maximum.
    deduped_df = first_per_key(rows, [*key, ordering], tiebreakers)
    latest = F.max_by(F.struct(*rows.columns), F.struct(ordering)).alias("_latest")
    return deduped_df.groupBy(*key).agg(latest).select("_latest.*")


def latest_in_drops(
    batches: DataFrame, key: Sequence[str], lanes: SaltedPartitioner | None = None
) -> DataFrame:
    """Return the latest row per key while keeping task size bounded. `batches` must be cheap to rescan.

    If `lanes` is given for the same key, the salt is kept as the last column for `SaltedPartitioner.join`.
    """
    if not lanes and not is_large_input(batches):
        return latest_per_key(batches, key)
    return _first_per_key_large(
        batches, key, key, [newest_first_sort_key("loaded_at")], lanes
    )


def first_per_drop(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the smallest row per key and batch. Large inputs are partitioned by key only, for later windows."""
    batch_key = [*key, "loaded_at"]
    return (
        _first_per_key_large(batches, key, batch_key, ())
        if is_large_input(batches)
        else first_per_key(batches, batch_key)
    )


def first_row(columns: Sequence[str], window: WindowSpec) -> Column:
    """Return `columns` of the window's first row as a struct. Building it before the sort would double row size."""
    return F.struct(*[F.first(name).over(window).alias(name) for name in columns])


@dataclass(frozen=True)
class DeduplicationResult:
    """The selected row per key, and the conflicting rows from the same batch with a rejection reason."""

    winners: DataFrame
    tie_losers: DataFrame


def deduplicate_latest(
    batches: DataFrame,
    key: Sequence[str],
    scratch: ScratchStorage,
    lanes: SaltedPartitioner | None = None,
) -> DeduplicationResult:
    """Deduplicate like `latest_per_key`, and also return the rows rejected only by tie-breaking.

    Passing `lanes` for the same key avoids the extra scan Spark needs to compute range boundaries.
    """
    if not is_large_input(batches):
        return _deduplicate_by_aggregate(batches, key, scratch)
    regular_df, hot_df = _split_hot_keys(batches, key, lanes)
    partitioned_df = (
        lanes.sized_for(batches, headroom=2).dealt(regular_df)
        if lanes
        else repartition_by_key_range(regular_df, key)
    )
    result = _deduplicate_by_rank(partitioned_df, key, scratch)
    if hot_df is None:
        return result
    hot_result = _deduplicate_by_aggregate(hot_df, key, scratch)
    return DeduplicationResult(
        result.winners.union(hot_result.winners),
        result.tie_losers.union(hot_result.tie_losers),
    )


def _deduplicate_by_rank(
    batches: DataFrame, key: Sequence[str], scratch: ScratchStorage
) -> DeduplicationResult:
    columns = batches.drop(LANE).columns
    partition_cols = [*key, LANE] if LANE in batches.columns else key
    window = _ranking_window(
        batches, partition_cols, [newest_first_sort_key("loaded_at")]
    )
    row_struct = F.struct(*columns)
    is_winner = F.col("_wins")
    winner = F.col("_winner")
    ranked_df = batches.withColumns(
        {
            "_wins": F.row_number().over(window) == 1,
            "_winner": first_row(columns, window),
        }
    )
    is_conflict = all_of(
        F.col(name) == winner[name] for name in [*key, "loaded_at"]
    ) & (row_struct != winner)
    materialized_df = scratch.keep(
        ranked_df.filter(is_winner | is_conflict).drop("_winner", LANE)
    )
    conflicts_df = materialized_df.filter(~is_winner).select(
        *columns, F.lit(DUPLICATE_KEY).alias("reason")
    )
    return DeduplicationResult(
        materialized_df.filter(is_winner).drop("_wins"), conflicts_df
    )


def _deduplicate_by_aggregate(
    batches: DataFrame, key: Sequence[str], scratch: ScratchStorage
) -> DeduplicationResult:
    observation = Observation()
    candidate_count = F.col("_candidates")
    counted_df = scratch.keep(
        _first_and_count(batches, key, [newest_first_sort_key("loaded_at")]).observe(
            observation,
            F.sum(candidate_count).alias("all_rows"),
            F.max(candidate_count).alias("largest_key"),
        )
    )
    batch_key = list(dict.fromkeys([*key, "loaded_at"]))
    row_struct = F.struct(*batches.columns)

    def get_winners_above_count(rows: int) -> DataFrame:
        return counted_df.filter(candidate_count > rows).select(
            *batch_key, row_struct.alias("_winner")
        )

    hot_threshold = max(
        MIN_HOT_ROWS, (observation.get.get("all_rows") or 0) // _MAX_HOT_KEYS
    )
    if (observation.get.get("largest_key") or 0) <= hot_threshold:
        candidates_df = batches.join(get_winners_above_count(1), batch_key)
    else:
        # Duplicates compress too well for Spark to detect the skew, so keep hot keys out of the shuffle.
        hot_df = F.broadcast(get_winners_above_count(hot_threshold))
        regular_df = batches.join(hot_df, list(key), "left_anti").join(
            get_winners_above_count(1), batch_key
        )
        candidates_df = regular_df.unionByName(batches.join(hot_df, batch_key))
    conflicts_df = candidates_df.filter(row_struct != F.col("_winner"))
    return DeduplicationResult(
        counted_df.drop("_candidates"),
        conflicts_df.select(*batches.columns, F.lit(DUPLICATE_KEY).alias("reason")),
    )


def flag_duplicates(rows: DataFrame, key: Sequence[str], eligible: Column) -> DataFrame:
    """Keep all rows and set `is_repeat` on every eligible row except the smallest per key.

    Rows are ranked within each input partition first, and only the top rows are then ranked across
    partitions. Unlike an aggregation, this distinguishes exact duplicates and needs only one scan.
    """
    window = Window.partitionBy(*key, "_heat").orderBy(~eligible, *rows.columns)
    is_first = eligible & (F.row_number().over(window) == 1)
    local_df = rows.withColumn("_heat", F.spark_partition_id())
    # A null partition ID puts each partition's top row into the key's global ranking.
    global_df = local_df.withColumn("_heat", F.when(~is_first, F.col("_heat")))
    return global_df.withColumn(
        "is_repeat", eligible & ~(F.isnull("_heat") & is_first)
    ).drop("_heat")


def _first_per_key_large(
    rows: DataFrame,
    partition_key: Sequence[str],
    key: Sequence[str],
    priority: Sequence[Column],
    lanes: SaltedPartitioner | None = None,
) -> DataFrame:
    regular_df, hot_df = _split_hot_keys(rows, partition_key, lanes)
    partitioned_df = (
        lanes.dealt(regular_df)
        if lanes
        else repartition_by_key_range(regular_df, partition_key)
    )
    rank = F.row_number().over(
        _ranking_window(partitioned_df, [*key, LANE] if lanes else key, priority)
    )
    deduped_df = (
        partitioned_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
    )
    if hot_df is None:
        return deduped_df
    hot_deduped_df = first_per_key(hot_df, key, priority)
    if lanes:
        hot_deduped_df = (
            lanes.dealt(hot_deduped_df)
            if lanes.for_merging
            else lanes.assigned(hot_deduped_df)
        )
    return deduped_df.union(hot_deduped_df)


def _split_hot_keys(
    rows: DataFrame, key: Sequence[str], lanes: SaltedPartitioner | None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys and keys that may be too large for one task (None if there are none).

    Keys are hashed into a fixed number of buckets, and a hot key shows up as a bucket with over twice
    the average count. The rows are scanned for these counts only if `lanes` does not provide them.
    """
    bucket, bucket_counts = hash_bucket(key, KEY_BUCKETS), (
        lanes.key_sizes if lanes else None
    )
    if bucket_counts is None:
        bucket_counts = dict(rows.groupBy(bucket).count().collect())
    hot_threshold = max(MIN_HOT_ROWS, 2 * sum(bucket_counts.values()) // KEY_BUCKETS)
    if not (
        hot_buckets := [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > hot_threshold
        ]
    ):
        return rows, None
    return rows.filter(~bucket.isin(hot_buckets)), rows.filter(bucket.isin(hot_buckets))


def _ranking_window(
    rows: DataFrame, key: Sequence[str], priority: Sequence[Column]
) -> WindowSpec:
    """Build a window ordered like `first_per_key`. Keys sharing a first column stay adjacent in task output."""
    order_cols = [*priority, *[name for name in rows.columns if name not in key]] or key
    key_window = Window.partitionBy(F.xxhash64(key[0]), *key)
    return key_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _first_and_count(
    rows: DataFrame, key: Sequence[str], priority: Sequence[Column]
) -> DataFrame:
    priority_cols = [
        expr.alias(f"_rank{position}") for position, expr in enumerate(priority)
    ]
    value_cols = [name for name in rows.columns if name not in key]
    # This aggregation sorts by its keys, and IDs that share a long prefix sort much faster by hash.
    aggregated_df = rows.groupBy(F.xxhash64(*key), *key).agg(
        F.min(F.struct(*priority_cols, *value_cols)).alias("_first"),
        F.count("*").alias("_candidates"),
    )
    output_cols = [name if name in key else f"_first.{name}" for name in rows.columns]
    return aggregated_df.select(*output_cols, "_candidates")
