"""Reconciliation of row counts and amounts between source deliveries and job outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import newest_first_sort_key
from ordermill.functions.logic import (
    any_column_differs,
    first_matching_label,
    sum_where,
)
from ordermill.functions.money import line_amount, sum_or_zero
from ordermill.functions.text import normalize_text
from ordermill.operators.cleaning import clean, is_clean
from ordermill.operators.joins import splittable_join
from ordermill.operators.picking import latest_per_key
from ordermill.operators.timeline import Timeline
from ordermill.operators.validation import accepted, is_valid
from ordermill.operators.versioning import business_columns
from ordermill.schemas import (
    CUSTOMER_DETAILS,
    CUSTOMER_MASTER,
    ORDER,
    ORDER_DETAILS,
    ORDER_ENTRIES,
    SUMMARY_KEY,
    TEXT,
    TOTAL,
)


def compute_control_totals(orders: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute control totals that must match between two copies of the same order data."""
    text_cols = [c.name for c in ORDER.schema if c.dataType == TEXT]
    lengths = [F.coalesce(F.length(name), F.lit(0)).cast("long") for name in text_cols]
    missing_flags = [length == 0 for length in lengths] + [
        F.isnull("price_per_unit"),
        F.isnull("qty"),
    ]
    return orders.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.sum(sum(flag.cast("int") for flag in missing_flags)).alias("missing_values"),
        F.sum(sum(lengths)).alias("text_length"),
        sum_or_zero(line_amount()).alias("total_amount"),
    )


def reconcile_row_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the customer-order job's input rows by entity and outcome, without a join."""
    is_valid_order = is_valid(ORDER_ENTRIES)
    per_oid = orders.groupBy(F.when(is_valid_order, F.col("oid"))).agg(
        F.min(F.when(is_valid_order, F.col("cid"))).alias("cid"),
        F.count("*").alias("read_rows"),
    )
    # Invalid rows from both inputs are grouped under a null cid.
    valid_cid = F.when(is_valid(CUSTOMER_MASTER), F.col("cid"))
    combined = per_oid.select("cid", "read_rows", F.lit(True).alias("is_order")).union(
        customers.select(valid_cid, F.lit(1), F.lit(False))
    )
    per_cid = combined.groupBy("cid").agg(
        sum_where(~F.col("is_order"), "read_rows").alias("customers_read"),
        F.max((~F.col("is_order")).cast("long")).alias("customers_kept"),
        sum_where(F.col("is_order"), "read_rows").alias("orders_read"),
        F.count_if("is_order").alias("orders_kept"),
    )

    def count_outcomes(entity: str, other_entity: str) -> Column:
        read_count = F.col(f"{entity}_read")
        deduped_count = F.col(f"{entity}_kept")
        valid = F.isnotnull("cid")
        matched = F.col(f"{other_entity}_kept") > 0
        return F.struct(
            F.lit(entity).alias("entity"),
            sum_where(F.lit(True), read_count).alias("read_rows"),
            sum_where(~valid, read_count).alias("invalid_rows"),
            sum_where(valid, read_count - deduped_count).alias("duplicate_rows"),
            sum_where(valid & ~matched, deduped_count).alias("unmatched_rows"),
            sum_where(valid & matched, deduped_count).alias("matched_rows"),
        )

    entity_counts = F.array(
        count_outcomes("customers", "orders"), count_outcomes("orders", "customers")
    )
    return per_cid.agg(entity_counts.alias("accounts")).select(F.inline("accounts"))


def orphans(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return accepted orders whose customer is rejected or unknown."""
    customer_validity = customers.groupBy("cid").agg(
        F.bool_or(is_valid(CUSTOMER_MASTER)).alias("is_valid")
    )
    reason = F.when(F.isnull("is_valid"), "customer_unknown").otherwise(
        "customer_rejected"
    )
    return (
        splittable_join(
            accepted(orders, ORDER_ENTRIES), customer_validity, ["cid"], "left"
        )
        .filter("is_valid IS NOT TRUE")
        .select(*ORDER_ENTRIES.columns, reason.alias("reason"))
    )


def compute_upsert_outcomes(drops: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the per-drop outcomes of upserting the drops in order, without replaying them."""
    record = F.struct(*business_columns(drops, without=key))
    upserts = clean(drops).groupBy(*key, "loaded_at")
    upserts = upserts.agg(
        F.min(record).alias("incoming"), F.count("*").alias("clean_rows")
    )
    timeline = Timeline.of(drops, key, "loaded_at")
    upserts = timeline.look(upserts, back={"stored": F.col("incoming")})
    per_drop = upserts.groupBy("loaded_at").agg(
        F.count_if(F.isnull("stored")).alias("inserted"),
        F.count_if(F.col("stored") != F.col("incoming")).alias("updated"),
        F.count_if(F.col("stored") == F.col("incoming")).alias("unchanged"),
        F.sum(F.col("clean_rows") - 1).alias("discarded"),
    )
    return timeline.running_total(per_drop, "inserted", "table_rows")


def find_stale_customers(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Find customers with active versions whose details do not match the snapshot."""
    active_details = (
        history.filter("is_active")
        .groupBy("cust_id", *CUSTOMER_DETAILS)
        .agg(F.count("*").alias("versions"), F.min("start_date").alias("since"))
    )
    snapshot_details = snapshot.select(
        "cust_id", F.struct(*CUSTOMER_DETAILS).alias("current")
    )
    is_stale = F.isnull("current") | any_column_differs(
        "shown", "current", CUSTOMER_DETAILS
    )
    return (
        splittable_join(active_details, snapshot_details, ["cust_id"], "left")
        .alias("shown")
        .groupBy("cust_id", F.isnotnull("current").alias("in_snapshot"))
        .agg(
            F.sum("versions").alias("active_rows"),
            sum_where(is_stale, "versions").alias("stale_rows"),
            F.min(F.when(is_stale, F.col("since"))).alias("oldest_stale_start"),
        )
        .filter("stale_rows > 0")
    )


def find_unmatched_orders(
    order_drops: DataFrame, customer_drops: DataFrame
) -> DataFrame:
    """Return current orders excluded from the order summary for having no customer match, with the reason.

    If the id matches a known id apart from case or padding, that id is returned as `likely_cust_id`.
    """
    has_clean_row = F.bool_or(is_clean(customer_drops)).alias("usable")
    customers = customer_drops.groupBy("cust_id").agg(has_clean_row)
    id_lookup = (
        customers.filter("usable")
        .groupBy(normalize_text("cust_id").alias("plain_id"))
        .agg(F.min("cust_id").alias("likely_cust_id"))
    )
    unmatched = splittable_join(order_drops, customers, ["cust_id"], "left").filter(
        "usable IS NOT TRUE"
    )
    unmatched = unmatched.select(
        *order_drops.columns, F.isnotnull("usable").alias("seen")
    )
    orders = latest_per_key(clean(unmatched), SUMMARY_KEY)
    reason = first_matching_label(
        {
            "misspelled_id": F.isnotnull("likely_cust_id"),
            "customer_unclean": F.col("seen"),
            "customer_unknown": F.lit(True),
        }
    )
    orders = orders.withColumn("plain_id", normalize_text("cust_id"))
    return splittable_join(orders, id_lookup, ["plain_id"], "left").select(
        *SUMMARY_KEY,
        line_amount().alias("amount"),
        reason.alias("reason"),
        "likely_cust_id",
    )


def amount_bridge(order_drops: DataFrame, customer_drops: DataFrame) -> DataFrame:
    """Compute the row count and amount after each step from the order drops to the active order summary.

    The final total matches the spend table, so the entire difference between delivered and
    reported amounts is attributed to individual steps. The drops are scanned once.
    """
    variants = order_drops.groupBy(
        *ORDER.columns, is_clean(order_drops).alias("is_clean")
    ).agg(F.count("*").alias("copies"), F.max("loaded_at").alias("loaded_at"))
    sort_key = F.struct(
        newest_first_sort_key("loaded_at"),
        *ORDER_DETAILS,
        line_amount().alias("amount"),
    )
    per_key = variants.groupBy(*SUMMARY_KEY, "is_clean").agg(
        F.sum("copies").alias("all_rows"),
        F.sum(line_amount() * F.col("copies")).alias("all_amount"),
        F.count("*").alias("distinct_rows"),
        F.sum(line_amount()).alias("distinct_amount"),
        F.lit(1).alias("current_rows"),
        F.min(sort_key)["amount"].alias("current_amount"),
    )
    customers = (
        clean(customer_drops).groupBy("cust_id").agg(F.lit(True).alias("has_customer"))
    )
    # Step name -> (metric column prefix, filter condition).
    steps = {
        "delivered": ("all", F.lit(True)),
        "clean": ("all", F.col("is_clean")),
        "distinct": ("distinct", F.col("is_clean")),
        "one_per_order": ("current", F.col("is_clean")),
        "with_customer": ("current", F.col("is_clean") & F.col("has_customer")),
    }
    totals = splittable_join(per_key, customers, ["cust_id"], "left").agg(
        *[
            F.struct(
                sum_where(condition, f"{prefix}_rows").alias("rows"),
                sum_or_zero(F.when(condition, F.col(f"{prefix}_amount"))).alias(
                    "amount"
                ),
            ).alias(name)
            for name, (prefix, condition) in steps.items()
        ]
    )

    def build_step_row(step_no: int, name: str, previous_name: str) -> Column:
        after, before = F.col(name), F.col(previous_name)
        return F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("step"),
            after["rows"].alias("row_count"),
            after["amount"].alias("total_amount"),
            (before["rows"] - after["rows"]).alias("removed_rows"),
            (before["amount"] - after["amount"]).cast(TOTAL).alias("removed_amount"),
        )

    names = list(steps)
    step_rows = [
        build_step_row(index + 1, name, names[max(index - 1, 0)])
        for index, name in enumerate(names)
    ]
    return totals.select(F.inline(F.array(*step_rows)))
