"""Market basket analysis. A basket is the set of items in one order's clean rows."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.operators.cleaning import clean
from ordermill.operators.joins import splittable_join
from ordermill.sources.folders import ScratchStorage

_MASK_BITS = 63
_ITEMS_PER_CHUNK = 64


def find_frequent_pairs(
    order_drops: DataFrame, scratch: ScratchStorage, min_baskets: int = 3
) -> DataFrame:
    """Return item pairs found in at least `min_baskets` baskets, with the confidence and lift of a => b.

    To limit candidate pairs, infrequent items are pruned and identical baskets merged first.
    A frequent pair must also occur outside the `min_baskets` - 1 largest baskets, so those are
    excluded from pair generation; a per-item bitmask records membership in them instead.
    """
    basket_items = _get_basket_items(order_drops, scratch)
    observation = Observation()
    sizes = (
        basket_items.groupBy("order_id")
        .count()
        .observe(observation, F.count("*").alias("baskets"))
    )
    largest_ids = [
        row.order_id
        for row in sizes.orderBy(F.desc("count"), "order_id").take(_MASK_BITS)
    ]
    largest_ids = largest_ids[: min_baskets - 1]
    basket_count = observation.get.get("baskets", 0)

    size_rank = F.array_position(
        F.lit(largest_ids).cast("array<string>"), F.col("order_id")
    )
    items = scratch.keep(
        basket_items.withColumn("place", size_rank.cast("int"))
        .groupBy("item_name")
        .agg(
            F.count("*").alias("baskets"),
            F.expr("bit_or(shiftleft(1L, place)) >>> 1").alias("mask"),
        )
    )
    baskets = _build_basket_arrays(
        basket_items.filter(~F.col("order_id").isin(largest_ids)), items, min_baskets, 2
    )
    pairs = _count_item_pairs(baskets)
    for side in "ab":
        item_stats = items.toDF(f"item_{side}", f"baskets_{side}", f"mask_{side}")
        pairs = splittable_join(pairs, item_stats, [f"item_{side}"])

    support_count = F.col("count") + F.bit_count(
        F.col("mask_a").bitwiseAND(F.col("mask_b"))
    )
    confidence = support_count / F.col("baskets_a")
    return pairs.filter(support_count >= min_baskets).select(
        "item_a",
        "item_b",
        support_count.alias("pair_baskets"),
        confidence.alias("confidence"),
        (confidence / (F.col("baskets_b") / basket_count)).alias("lift"),
    )


def find_frequent_itemsets(
    order_drops: DataFrame,
    scratch: ScratchStorage,
    min_size: int = 3,
    min_baskets: int = 2,
    min_percent: float = 0.02,
) -> DataFrame:
    """Find all frequent itemsets of at least `min_size` items using parallel FP-growth."""
    basket_items = _get_basket_items(order_drops, scratch)
    basket_count = basket_items.select("order_id").distinct().count()
    min_count = max(
        min_baskets, math.ceil(basket_count * Fraction(str(min_percent)) / 100)
    )
    items = scratch.keep(
        basket_items.groupBy("item_name").agg(F.count("*").alias("baskets"))
    )
    baskets, filtered_count = scratch.keep_and_count(
        _build_basket_arrays(basket_items, items, min_count, min_size)
    )

    # Subtract 0.5 so the support fraction rounds back to exactly `min_count` baskets.
    min_support = min(1.0, (min_count - 0.5) / max(filtered_count, 1))
    num_partitions = int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(
        (F.size("items") >= min_size) & (F.col("freq") >= min_count)
    ).select(
        F.sort_array("items").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("freq").alias("basket_count"),
    )


def _get_basket_items(order_drops: DataFrame, scratch: ScratchStorage) -> DataFrame:
    return scratch.keep(clean(order_drops).select("order_id", "item_name").distinct())


def _build_basket_arrays(
    basket_items: DataFrame, items: DataFrame, min_baskets: int, min_size: int
) -> DataFrame:
    """Collect each basket into a sorted array, excluding infrequent items.

    Array length is bounded by the number of frequent items, regardless of order size.
    """
    frequent_items = items.filter(F.col("baskets") >= min_baskets)
    return (
        splittable_join(basket_items, frequent_items, ["item_name"], "left_semi")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("item_name")).alias("items"))
        .filter(F.size("items") >= min_size)
        .select("items")
    )


def _count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Return the basket `count` per (item_a, item_b), partially aggregated before the shuffle.

    Large baskets are split across tasks: each gets one chunk plus all subsequent items.
    """

    def slice_items_from(start: Column) -> Column:
        return F.slice("items", start, F.size("items"))

    chunk_starts = F.sequence(F.lit(1), F.size("items") - 1, F.lit(_ITEMS_PER_CHUNK))
    return (
        baskets.withColumn("strip_start", F.explode(chunk_starts))
        .groupBy(slice_items_from(F.col("strip_start")).alias("items"))
        .count()
        .select(
            "*",
            F.posexplode(F.slice("items", 1, _ITEMS_PER_CHUNK)).alias(
                "index", "item_a"
            ),
        )
        .select(
            "item_a",
            F.explode(slice_items_from(F.col("index") + 2)).alias("item_b"),
            "count",
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("count").alias("count"))
    )
