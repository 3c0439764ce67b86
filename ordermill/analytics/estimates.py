"""Single-pass approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import month_of
from ordermill.functions.text import has_value
from ordermill.operators.cleaning import clean
from ordermill.operators.spend import active_amounts, dated

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_MERGE_GROUPS = 256


def estimate_distinct_buyers(order_drops: DataFrame) -> DataFrame:
    """Estimate distinct buyers per item and month, per item, per month and overall.

    HyperLogLog sketches are built once at the finest grain, then unioned for the coarser grains.
    """
    sketches = (
        dated(clean(order_drops))
        .groupBy("item_name", month_of("order_day").alias("order_month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("cust_id", _HLL_BITS).alias("sketch"),
        )
    )
    grains = F.array(*map(F.lit, ["item_month", "item", "month", "all"]))
    return (
        sketches.cube("item_name", "order_month")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("grain", "item_name", "order_month", "row_count", "buyers")
    )


def estimate_amount_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of active order amounts per region."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        active_amounts(history)
        .groupBy("cust_region")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("amount", probabilities, _RANK_ACCURACY).alias(
                "amount"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("cust_region", "row_count", F.inline(F.arrays_zip("pct", "amount")))
        .select("cust_region", "pct", "row_count", "amount")
    )


def find_heavy_hitter_customers(
    order_drops: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return every cust_id with at least `min_share` of the rows, and none below half that threshold.

    A frequent-items sketch tracking m ids has an error of at most 3.5 / m of all rows, here a fifth of
    `min_share`. Sketches are merged in two stages so that no task receives one from every partition.
    """
    max_tracked = math.ceil(17.5 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        order_drops.filter(has_value(F.col("cust_id")))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.expr(f"approx_top_k_accumulate(cust_id, {max_tracked})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant; a global aggregate would also merge in tasks with no sketch, which fails.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_customers = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    counts = merged.select(
        F.inline(top_customers).alias("cust_id", "estimated_rows"), "total_rows"
    )
    return counts.filter(
        F.col("estimated_rows") >= F.col("total_rows") * (0.75 * min_share)
    )
