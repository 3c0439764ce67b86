"""Current and point-in-time revenue reports by region and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import (
    next_month_start,
    month_of,
    parse_iso_date,
    add_microseconds,
    utc_day,
    utc_midnight,
)
from ordermill.functions.money import line_amount, total, sum_or_zero
from ordermill.operators.cleaning import clean
from ordermill.operators.enrichment import current_orders
from ordermill.operators.joins import splittable_join
from ordermill.operators.spend import active_amounts, dated
from ordermill.operators.timeline import Timeline, as_of_join
from ordermill.operators.versioning import in_force
from ordermill.schemas import SUMMARY_KEY, TOTAL

# Analytical query for `Database.ask`: revenue by current region and item, with subtotals.
# Orders are pre-aggregated per customer and item so that large customers do not skew the join.
REGION_REVENUE_QUERY = """
WITH bought AS (
    SELECT cust_id, item_name, count(*) AS row_count, sum(price_per_unit * qty) AS revenue
    FROM order_summary
    WHERE is_active AND price_per_unit IS NOT NULL AND qty IS NOT NULL AND item_name IS NOT NULL
    GROUP BY cust_id, item_name
)
SELECT
    CASE grouping_id(cust_region, item_name)
        WHEN 0 THEN 'region_item' WHEN 1 THEN 'region' WHEN 2 THEN 'item' ELSE 'all'
    END AS grain,
    cust_region,
    item_name,
    sum(row_count) AS row_count,
    count(DISTINCT cust_id) AS customer_count,
    CAST(sum(revenue) AS DECIMAL(31, 2)) AS revenue
FROM bought JOIN customer_snapshot USING (cust_id)
GROUP BY CUBE (cust_region, item_name)
"""

CURRENT_ORDERS_QUERY = """
WITH per_customer AS (
    SELECT cust_id, count(*) AS order_count, sum(price_per_unit * qty) AS amount
    FROM orders GROUP BY cust_id)
SELECT c.cust_region, sum(o.order_count) AS order_count, count(*) AS customer_count,
    CAST(sum(o.amount) AS DECIMAL(31, 2)) AS revenue
FROM per_customer o LEFT JOIN customers c ON o.cust_id = c.cust_id
GROUP BY c.cust_region
"""


def attribute_orders(order_drops: DataFrame, customer_drops: DataFrame) -> DataFrame:
    """Enrich each current order with its customer's name and region as of the end of the order day.

    Orders that predate the customer's earliest record fall back to that record.
    """
    orders = dated(current_orders(order_drops)).select(
        *SUMMARY_KEY,
        "order_day",
        line_amount().alias("amount"),
        add_microseconds(utc_midnight(F.date_add("order_day", 1)), -1).alias("day_end"),
    )
    timeline = Timeline.of(customer_drops, ["cust_id"], "loaded_at")
    customer = F.coalesce("in_effect", "upcoming")
    basis = F.when(F.isnotnull("in_effect"), "as_of").when(
        F.isnotnull("upcoming"), "earliest"
    )
    return as_of_join(orders, clean(customer_drops), "day_end", timeline).select(
        *SUMMARY_KEY,
        "order_day",
        "amount",
        customer["cust_name"].alias("cust_name"),
        customer["cust_region"].alias("cust_region"),
        basis.otherwise("unknown").alias("basis"),
    )


def compute_month_end_positions(history: DataFrame) -> DataFrame:
    """Compute the month-end order book per region for every month in which a version starts.

    Instead of being exploded across the months it spans, a version emits a positive delta when it starts
    and a negative one when it ends. Positions are running sums of the deltas, at most one row per month.
    """

    def get_closing_month(timestamp_col: str) -> Column:
        return month_of(utc_day(add_microseconds(timestamp_col, -1)))

    def build_delta(month_col: str, version_delta: int, amount: Column) -> Column:
        return F.struct(
            F.col(month_col).alias("month"),
            F.lit(version_delta).alias("versions"),
            amount.alias("amount"),
        )

    intervals = history.withColumns(
        {
            "enters": get_closing_month("start_date"),
            "leaves": get_closing_month("end_date"),
        }
    ).filter("leaves IS NULL OR leaves > enters")
    deltas = F.array(
        build_delta("enters", 1, line_amount()),
        build_delta("leaves", -1, -line_amount()),
    )
    per_customer = (
        intervals.select("cust_region", "cust_id", F.inline(deltas))
        .filter("month IS NOT NULL")
        .groupBy("cust_region", "cust_id", "month")
        .agg(F.sum("versions").alias("versions"), total("amount").alias("amount"))
    )
    active_versions = F.sum("versions").over(
        Window.partitionBy("cust_region", "cust_id").orderBy("month")
    )
    customer_delta = (active_versions > 0).cast("int") - (
        active_versions - F.col("versions") > 0
    ).cast("int")
    per_region = (
        per_customer.withColumn("customers", customer_delta)
        .groupBy("cust_region", "month")
        .agg(*[F.sum(name).alias(name) for name in ("versions", "customers", "amount")])
    )

    region_window = Window.partitionBy("cust_region").orderBy("month")
    report_months = history.select(
        month_of(utc_day("start_date")).alias("month")
    ).distinct()
    return (
        per_region.select(
            "cust_region",
            "month",
            F.lead("month").over(region_window).alias("next_month"),
            F.sum("versions").over(region_window).alias("version_count"),
            F.sum("customers").over(region_window).alias("customer_count"),
            F.coalesce(F.sum("amount").over(region_window), F.lit(0))
            .cast(TOTAL)
            .alias("total_amount"),
        )
        .withColumn(
            "report_months", report_months.agg(F.collect_list("month")).scalar()
        )
        .withColumn("report_month", F.explode("report_months"))
        .filter("version_count > 0 AND report_month >= month")
        .filter("next_month IS NULL OR report_month < next_month")
        .select(
            "report_month",
            "cust_region",
            "version_count",
            "customer_count",
            "total_amount",
        )
    )


def compute_revenue_restatement(history: DataFrame) -> DataFrame:
    """Compare month-end and current revenue per order month, splitting the change into late orders and corrections."""
    month = F.when(
        line_amount().isNotNull(), month_of(parse_iso_date(F.col("order_date")))
    )
    month_close = next_month_start("order_month")
    per_key = (
        history.withColumn("order_month", month)
        .groupBy(*SUMMARY_KEY, "order_month")
        .agg(
            F.min("start_date").alias("first_start"),
            total(F.when(in_force(month_close), line_amount())).alias("reported"),
            total(F.when(F.col("is_active"), line_amount())).alias("current"),
        )
    )
    # After aggregation, each key has one row per order month in its history.
    is_late = F.min("first_start").over(Window.partitionBy(*SUMMARY_KEY)) > month_close
    return (
        per_key.withColumn("late", F.when(is_late, F.col("current")))
        .filter("order_month IS NOT NULL")
        .groupBy("order_month")
        .agg(
            *[
                sum_or_zero(n).alias(f"{n}_amount")
                for n in ("reported", "current", "late")
            ]
        )
        .withColumn(
            "corrected_amount",
            F.expr("current_amount - reported_amount - late_amount").cast(TOTAL),
        )
    )


def find_name_collisions(history: DataFrame) -> DataFrame:
    """Find names shared by multiple customers and break down their spend by customer."""
    per_customer = (
        active_amounts(history)
        .filter("cust_name IS NOT NULL")
        .groupBy("cust_name", "cust_id")
        .agg(total("amount").alias("customer_amount"))
    )
    shared_names = (
        per_customer.groupBy("cust_name")
        .agg(
            total("customer_amount").alias("name_amount"),
            F.count("*").alias("customers_sharing"),
        )
        .filter("customers_sharing > 1")
    )
    return splittable_join(per_customer, shared_names, ["cust_name"])


def get_top_customers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by spend for each region and month.

    Spark applies the rank limit in every task before the shuffle, which avoids sorting an entire region.
    """
    spend = (
        dated(active_amounts(history).filter("cust_region IS NOT NULL"))
        .groupBy("cust_region", month_of("order_day").alias("order_month"), "cust_id")
        .agg(
            total("amount").alias("total_amount"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    rank_window = Window.partitionBy("cust_region", "order_month")
    rank = F.row_number().over(rank_window.orderBy(F.desc("total_amount"), "cust_id"))
    return spend.select(
        "cust_region",
        "order_month",
        rank.alias("spend_rank"),
        "cust_id",
        "total_amount",
        "order_count",
    ).filter(F.col("spend_rank") <= top_n)
