"""Spend aggregates over order lines and over the order summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import instant, parse_iso_date
from ordermill.functions.logic import first_matching_label
from ordermill.functions.money import line_amount, total
from ordermill.operators.versioning import in_force

# Spend is reported by name, so customers who share a name are merged.
SPEND_KEY = ["cust_name", "order_date"]
LEVELS = ("daily", "monthly", "total")


def compute_order_totals(order_lines: DataFrame) -> DataFrame:
    """Compute spend, line count, unweighted mean price and min/max quantity per order."""
    # Spark averages low-precision decimals as doubles, which can round an exact half the wrong way.
    mean_price = F.sum("price_per_unit") / F.count("price_per_unit")
    return order_lines.groupBy("order_id").agg(
        total(line_amount()).alias("total_order_spend"),
        F.count("item_name").alias("item_count"),
        mean_price.cast("decimal(14,6)").alias("avg_price_per_unit"),
        F.max("qty").alias("max_qty"),
        F.min("qty").alias("min_qty"),
    )


def active_amounts(history: DataFrame) -> DataFrame:
    """Return active versions with a non-null price and quantity, adding an `amount` column."""
    priced_df = history.filter(
        "is_active AND price_per_unit IS NOT NULL AND qty IS NOT NULL"
    )
    return priced_df.withColumn("amount", line_amount())


def dated(rows: DataFrame) -> DataFrame:
    """Return rows with a valid order_date, adding the parsed date as `order_day`."""
    parsed_date = parse_iso_date(F.col("order_date"))
    return rows.filter(parsed_date.isNotNull()).withColumn(
        "order_day", F.col("order_date").try_cast("date")
    )


def filter_valid_purchases(history: DataFrame) -> DataFrame:
    """Return active versions with a positive price and quantity and a valid date, which excludes refunds."""
    return dated(active_amounts(history).filter("price_per_unit > 0 AND qty > 0"))


def period(level: str) -> Column:
    """Return the period of order_date at one of the `LEVELS`, or "unknown" if a required date is invalid."""
    if level == "total":
        return F.lit("all")
    label = {"daily": F.col("order_date"), "monthly": F.substring("order_date", 1, 7)}[
        level
    ]
    return F.when(parse_iso_date(F.col("order_date")).isNotNull(), label).otherwise(
        "unknown"
    )


def aggregate_spend(
    history: DataFrame, key: Sequence[str] = tuple(SPEND_KEY)
) -> DataFrame:
    """Aggregate active versions by `key`. total_amount is null if no row in the group has an amount."""
    return (
        history.filter("is_active")
        .groupBy(*key)
        .agg(
            total(line_amount()).alias("total_amount"),
            F.count("*").alias("active_rows"),
            F.count_if(line_amount().isNull()).alias("null_amounts"),
        )
    )


def rollup_spend(history: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Roll up spend per customer name to each of `levels` in a single pass over the history."""
    daily_df = (
        active_amounts(history).groupBy(*SPEND_KEY).agg(total("amount").alias("amount"))
    )
    periods = [
        F.struct(F.lit(level).alias("spend_level"), period(level).alias("spend_period"))
        for level in levels
    ]
    return (
        daily_df.select("cust_name", "amount", F.inline(F.array(*periods)))
        .groupBy("spend_level", "cust_name", "spend_period")
        .agg(total("amount").alias("total_amount"))
    )


def spend_findings(spend: DataFrame) -> DataFrame:
    """Check `aggregate_spend` output for negative totals, and groups or customers without a spend row."""
    finding = first_matching_label(
        {
            "negative_total": F.col("total_amount") < 0,
            "missing_group": F.isnull("total_amount"),
        }
    )
    group_findings_df = spend.select(
        finding.alias("finding"), *SPEND_KEY, "active_rows", "total_amount"
    )
    customer_findings_df = (
        spend.groupBy("cust_name")
        .agg(
            F.sum("active_rows").alias("active_rows"),
            F.count("total_amount").alias("spend_rows"),
        )
        .filter("spend_rows = 0")
        .select(F.lit("missing_customer").alias("finding"), "cust_name", "active_rows")
    )
    return group_findings_df.filter("finding IS NOT NULL").unionByName(
        customer_findings_df, allowMissingColumns=True
    )


def compute_spend_deltas(
    history: DataFrame, since: datetime | None, until: datetime
) -> DataFrame:
    """Compute the signed change in spend and version count per group between two timestamps.

    Only versions that opened or closed in between are read. Without `since`, all spend is new.
    """
    sign = in_force(instant(until)).cast("int")
    if since is not None:
        has_changed = (F.col("start_date") > instant(since)) | (
            F.col("end_date") > instant(since)
        )
        history = history.filter(has_changed)
        sign = sign - in_force(instant(since)).cast("int")
    return (
        history.filter((sign != 0) & line_amount().isNotNull())
        .groupBy(*SPEND_KEY)
        .agg(
            F.sum(sign).alias("version_count"),
            total(F.when(sign > 0, line_amount()).otherwise(-line_amount())).alias(
                "total_amount"
            ),
        )
    )
