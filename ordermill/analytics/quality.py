"""Data quality reports for the nightly drops."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.logic import sum_where
from ordermill.functions.money import line_amount
from ordermill.functions.text import NULL_MARKERS
from ordermill.operators.cleaning import (
    clean,
    cleaning_count_aggregates,
    count_and_classify_rows,
)
from ordermill.operators.joins import splittable_join
from ordermill.operators.quantiles import compute_exact_quantiles
from ordermill.schemas import ORDER, SUMMARY_KEY, TEXT, TOTAL, Feed

logger = logging.getLogger(__name__)


def count_removed_per_drop(
    drops: DataFrame, feed: Feed, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Count the rows per drop that cleaning retains or removes for nulls, null markers or duplication."""
    counts = (
        count_and_classify_rows(drops, markers)
        .groupBy("loaded_at")
        .agg(*cleaning_count_aggregates())
    )
    return counts.select(F.lit(feed.name).alias("feed"), "*").drop("malformed_rows")


def warn_on_emptied_drops(removal_counts: DataFrame) -> None:
    """Log a warning for each drop in the `count_removed_per_drop` output with no rows left."""
    empty_drops = removal_counts.filter("kept_rows = 0").orderBy(
        F.desc("loaded_at"), "feed"
    )
    for drop in empty_drops.collect():
        logger.warning(
            "Cleaning leaves no row of the %s drop of %s", drop.feed, drop.loaded_at
        )


def profile_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Compute null, blank, null marker and exact distinct counts and max length per column in one scan."""

    def build_cell(name: str, value: Column, weight: int) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            value.cast("string").alias("value"),
            F.lit(weight).alias("copies"),
        )

    cells = df.select(
        F.inline(F.array(*[build_cell(name, F.col(name), 1) for name in feed.columns]))
    )
    # Zero-weight placeholders ensure one output row per column even when the table is empty.
    placeholders = F.inline(
        F.array(*[build_cell(name, F.lit(None), 0) for name in feed.columns])
    )
    value_counts = (
        cells.union(df.sparkSession.range(1, numPartitions=1).select(placeholders))
        .groupBy("column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    is_text = F.col("column_name").isin(
        [c.name for c in feed.schema if c.dataType == TEXT]
    )
    return value_counts.groupBy(F.lit(feed.name).alias("feed"), "column_name").agg(
        F.sum("copies").alias("row_count"),
        sum_where(F.isnull("value"), "copies").alias("null_count"),
        sum_where(F.trim("value") == "", "copies").alias("blank_count"),
        sum_where(F.col("value").isin(*NULL_MARKERS), "copies").alias("marker_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_text, F.length("value"))).alias("max_length"),
    )


def find_conflicting_keys(order_drops: DataFrame) -> DataFrame:
    """Find keys with conflicting rows within a drop, and the amount lost by deduplicating to one row."""
    key = ["loaded_at", *SUMMARY_KEY]
    # These aggregations are sort-based, and sorting is much faster with a hash as the leading key.
    variants = clean(order_drops).distinct().withColumn("key_hash", F.xxhash64(*key))
    per_item = variants.groupBy("key_hash", *key, "item_name").agg(
        F.count("*").alias("variants"),
        F.sum(line_amount()).alias("amount"),
        F.min_by(line_amount(), F.struct("price_per_unit", "qty")).alias(
            "first_amount"
        ),
    )
    kept_amount = F.min_by("first_amount", "item_name")
    return (
        per_item.groupBy("key_hash", *key)
        .agg(
            F.sum("variants").alias("variants"),
            F.count("*").alias("item_count"),
            kept_amount.cast(TOTAL).alias("kept_amount"),
            (F.sum("amount") - kept_amount).cast(TOTAL).alias("lost_amount"),
        )
        .filter("variants > 1")
        .drop("key_hash")
    )


def find_price_outliers(order_drops: DataFrame, factor: int = 5) -> DataFrame:
    """Return distinct clean rows priced more than `factor` times above or below their item's exact median."""
    orders = (
        clean(order_drops)
        .filter("price_per_unit > 0")
        .select(*ORDER.columns)
        .distinct()
    )
    medians = compute_exact_quantiles(
        orders, "item_name", "price_per_unit", steps=2
    ).select("item_name", F.col("price_per_unit").alias("median_price"))
    price = F.col("price_per_unit")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        splittable_join(orders, medians, ["item_name"])
        .select(*ORDER.columns, median, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )
