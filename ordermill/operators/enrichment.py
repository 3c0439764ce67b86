"""Enrich orders with customer data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import parse_iso_date
from ordermill.functions.logic import any_column_differs
from ordermill.functions.text import full_name
from ordermill.operators.cleaning import clean
from ordermill.operators.joins import splittable_join
from ordermill.operators.picking import latest_in_drops
from ordermill.operators.ranges import LANE, SaltedPartitioner
from ordermill.schemas import CUSTOMER, CUSTOMER_DETAILS, SUMMARY_COLUMNS, SUMMARY_KEY


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each accepted order to its customer, adding the customer's full name and order count.

    The counts are joined onto the customers to avoid skew: a window over cid would send all of the
    largest customer's orders to one task.
    """
    order_counts = orders.groupBy("cid").agg(F.count("oid").alias("order_count"))
    enriched_customers = customers.join(order_counts, "cid").withColumn(
        "full_name", full_name("fname", "lname")
    )
    return splittable_join(orders, enriched_customers, ["cid"]).select(
        "cid", "fname", "lname", "full_name", "oid", "oname", "order_count"
    )


def current_customers(raw_customers: DataFrame) -> DataFrame:
    """Return the latest clean row for each customer."""
    return latest_in_drops(clean(raw_customers), ["cust_id"])


def plan_order_lanes(raw_orders: DataFrame) -> SaltedPartitioner | None:
    """Build a salted partitioner that lets `current_orders` and `build_order_summary` share one shuffle."""
    return SaltedPartitioner.of(clean(raw_orders), SUMMARY_KEY, for_picking=True)


def current_orders(
    raw_orders: DataFrame, lanes: SaltedPartitioner | None = None
) -> DataFrame:
    """Return the latest clean row for each customer and order."""
    return latest_in_drops(clean(raw_orders), SUMMARY_KEY, lanes)


def build_order_summary(
    customers: DataFrame,
    orders: DataFrame,
    lanes: SaltedPartitioner | None = None,
    keep_lane: bool = False,
) -> DataFrame:
    """Join orders to customers and select the order summary columns. Unmatched rows are dropped.

    With `keep_lane`, the `LANE` column is appended so that a downstream merge can reuse the partitioning.
    """
    customers = customers.select(*CUSTOMER.columns)
    line_no_columns = ["line_no"] if "line_no" in orders.columns else []
    joined = (
        lanes.join(orders, customers)
        if lanes
        else splittable_join(orders, customers, ["cust_id"])
    )
    return joined.select(
        *SUMMARY_COLUMNS, *line_no_columns, *([LANE] if keep_lane else [])
    )


def with_partition_column(df: DataFrame, column: str | None) -> DataFrame:
    """Derive order_day from order_date (null if invalid) when it is the partition column and is missing."""
    is_derivable = (
        column == "order_day"
        and column not in df.columns
        and "order_date" in df.columns
    )
    return (
        df.withColumn(column, parse_iso_date(F.col("order_date")))
        if is_derivable
        else df
    )


def find_changed_customers(customers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return customers that are new or modified since the snapshot, flagging which attributes changed."""
    previous = snapshot.select("cust_id", F.struct(*CUSTOMER_DETAILS).alias("before"))
    in_snapshot = F.isnotnull("before")
    change_flags = dict(
        zip(["name_changed", "email_changed", "region_changed"], CUSTOMER_DETAILS)
    )
    return (
        customers.alias("now")
        .join(previous, "cust_id", "left")
        .filter(~in_snapshot | any_column_differs("now", "before", CUSTOMER_DETAILS))
        .select(
            *CUSTOMER.columns,
            F.when(in_snapshot, "modified").otherwise("new").alias("change_type"),
            *[
                F.when(in_snapshot, any_column_differs("now", "before", [c])).alias(n)
                for n, c in change_flags.items()
            ],
        )
    )
