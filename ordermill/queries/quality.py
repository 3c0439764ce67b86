"""Data quality queries for the nightly batches and the stored order history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import deliveries, quality, reconciliation
from ordermill.functions.text import NULL_MARKERS
from ordermill.operators.validation import order_line_rules, find_violations
from ordermill.queries.common import RUN_DATE
from ordermill.schemas import CUSTOMER, ORDER
from ordermill.sources.folders import ScratchStorage, new_temp_path
from ordermill.sources.quarantine import Quarantine
from ordermill.sources.tables import read_table


def cleaning_removed_counts(
    spark: SparkSession, data_dir: str, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Count rows removed and kept by cleaning per feed and batch, and warn if a batch ends up empty."""
    customers, orders = (
        quality.count_removed_per_drop(
            read_table(spark, data_dir, f"{feed.name}_drops"), feed, markers
        )
        for feed in (CUSTOMER, ORDER)
    )
    report = ScratchStorage(spark, "cleaning-report").keep(customers.union(orders))
    quality.warn_on_emptied_drops(report)
    return report


def order_rule_violations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Quarantine and return order rows that fail price, quantity or date validation, with all reasons."""
    violations = find_violations(
        read_table(spark, data_dir, "order_drops"), order_line_rules()
    )
    quarantine = Quarantine(new_temp_path(spark, "rule-violations"), "parquet")
    quarantine.store(violations, run_date)
    return quarantine.read(spark, violations.schema).drop("run_date")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both feeds to show which ones cause rows to be removed during cleaning."""
    customers, orders = (
        quality.profile_columns(read_table(spark, data_dir, f"{feed.name}_drops"), feed)
        for feed in (CUSTOMER, ORDER)
    )
    return customers.union(orders)


def conflicting_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history keys with conflicting rows in one batch, and the amount lost by deduplicating them."""
    return quality.find_conflicting_keys(read_table(spark, data_dir, "order_drops"))


def summary_stale_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose attributes in the active order history differ from the snapshot."""
    snapshot = read_table(spark, data_dir, "customer_snapshot")
    return reconciliation.find_stale_customers(
        read_table(spark, data_dir, "order_summary"), snapshot
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid prices that differ from their item's median by more than a factor of five."""
    return quality.find_price_outliers(read_table(spark, data_dir, "order_drops"))


def drop_volume_alerts(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare each feed's daily row count to its baseline to flag missing, partial or duplicated batches."""
    customers, orders = (
        deliveries.compute_daily_volumes(
            read_table(spark, data_dir, f"{feed.name}_drops"), feed
        )
        for feed in (CUSTOMER, ORDER)
    )
    return deliveries.detect_volume_anomalies(customers.union(orders), as_of=as_of)


def order_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-arrival delays by order month, to show when a month's spend has stabilized."""
    return deliveries.compute_arrival_delays(read_table(spark, data_dir, "order_drops"))


def summary_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders excluded from the order summary because no customer matches, with the reason."""
    customers = read_table(spark, data_dir, "customer_drops")
    return reconciliation.find_unmatched_orders(
        read_table(spark, data_dir, "order_drops"), customers
    )


def order_amount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order amounts with the spend table total, one pipeline step at a time."""
    customers = read_table(spark, data_dir, "customer_drops")
    return reconciliation.amount_bridge(
        read_table(spark, data_dir, "order_drops"), customers
    )
