"""Queries that build, update, read and audit SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import instant
from ordermill.operators import enrichment, history_audit
from ordermill.operators.cleaning import clean
from ordermill.operators.versioning import in_force, preview_merge
from ordermill.plans import customer_changes, history_upkeep, order_summary, time_travel
from ordermill.queries.common import (
    RUN_TIME,
    SECOND_QUARTER,
    drops_input,
    create_temp_database,
    split_at,
    clone_order_summary,
)
from ordermill.schemas import (
    CUSTOMER_DETAILS,
    LINE_SUMMARY_KEY,
    ORDER_DETAILS,
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
)
from ordermill.sources.folders import new_temp_path
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.quarantine import Quarantine
from ordermill.sources.tables import read_table

_MIDSUMMER_DROP = datetime(2023, 6, 20, 23, tzinfo=UTC)
_SEPTEMBER_CLOSE = datetime(2023, 9, 30, 23, tzinfo=UTC)
_NOVEMBER_CLOSE = datetime(2023, 11, 30, 23, tzinfo=UTC)


def _merge_drops(
    history: HistoryTable,
    data_dir: str,
    base_dir: str,
    run_time: datetime,
    orders: str = "order_drops",
    change_columns: Sequence[str] = (),
) -> DataFrame:
    settings = order_summary.Settings(
        customers=drops_input(data_dir, "customer_drops"),
        orders=drops_input(data_dir, orders),
        history_path=history.log.path,
        quarantine_path=f"{base_dir}/quarantine",
        database=create_temp_database(history.spark, base_dir).name,
        run_time=run_time,
        key=history.key,
        change_columns=change_columns,
    )
    order_summary.run(history.spark, settings)
    return history.read()


def order_summary_initial_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load of the order summary from the source batches and return the stored table."""
    base_dir = new_temp_path(spark, "initial-load")
    history = HistoryTable(spark, f"{base_dir}/history", SUMMARY_KEY)
    return _merge_drops(history, data_dir, base_dir, run_time)


def order_line_summary_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build an order summary at order-line grain from the feed with line numbers.

    Lines for the same item stay separate. A correction replaces its line even if the item name changes.
    """
    base_dir = new_temp_path(spark, "line-load")
    history = HistoryTable(spark, f"{base_dir}/history", LINE_SUMMARY_KEY)
    return _merge_drops(
        history, data_dir, base_dir, run_time, orders="order_line_drops"
    )


def order_summary_merge_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the source batches into the stored order summary and return all its versions."""
    base_dir = new_temp_path(spark, "merge")
    history = clone_order_summary(spark, data_dir, f"{base_dir}/history")
    return _merge_drops(history, data_dir, base_dir, run_time)


def customer_change_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Update the order summary for customers changed since the snapshot and return the full table."""
    base_dir = new_temp_path(spark, "customer-changes")
    settings = customer_changes.Settings(
        customers=drops_input(data_dir, "customer_drops"),
        orders=drops_input(data_dir, "order_drops"),
        snapshot_path=f"{base_dir}/snapshot",
        history_path=f"{base_dir}/history",
        run_time=run_time,
    )
    history = clone_order_summary(spark, data_dir, settings.history_path)
    snapshot = customer_changes.snapshot_table(spark, settings.snapshot_path)
    snapshot.update(read_table(spark, data_dir, "customer_snapshot"))
    customer_changes.run(spark, settings)
    return history.read()


def order_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge, classifying each key as new, changed, unchanged or absent."""
    order_drops = read_table(spark, data_dir, "order_drops")
    salt_plan = enrichment.plan_order_lanes(order_drops)
    incoming = enrichment.build_order_summary(
        enrichment.current_customers(read_table(spark, data_dir, "customer_drops")),
        enrichment.current_orders(order_drops, salt_plan),
        salt_plan,
    )
    active_versions = read_table(spark, data_dir, "order_summary").filter("is_active")
    change_flags = {
        "customer_changed": CUSTOMER_DETAILS,
        "order_changed": ORDER_DETAILS,
    }
    return preview_merge(active_versions, incoming, SUMMARY_KEY, change_flags)


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers added or modified since the snapshot, with their affected order counts."""
    changed_customers = enrichment.find_changed_customers(
        enrichment.current_customers(read_table(spark, data_dir, "customer_drops")),
        read_table(spark, data_dir, "customer_snapshot"),
    )
    orders_by_customer = clean(read_table(spark, data_dir, "order_drops")).groupBy(
        "cust_id"
    )
    order_counts = orders_by_customer.agg(
        F.count_distinct("order_id").alias("affected_orders")
    )
    return changed_customers.join(order_counts, "cust_id", "left").fillna(
        {"affected_orders": 0}
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer history from all source batches."""
    base_dir = new_temp_path(spark, "customer-history")
    history = HistoryTable(spark, f"{base_dir}/history", ["cust_id"])
    customer_drops = read_table(spark, data_dir, "customer_drops")
    history_upkeep.extend_history(
        history, customer_drops, Quarantine(f"{base_dir}/quarantine"), RUN_TIME
    )
    return history.read()


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order history through the first quarter, then incrementally load the later batches."""
    base_dir = new_temp_path(spark, "order-history")
    history = HistoryTable(spark, f"{base_dir}/history", ["order_id"])
    loads = split_at(read_table(spark, data_dir, "order_drops"), SECOND_QUARTER)
    for order_drops, run_time in zip(loads, (SECOND_QUARTER, RUN_TIME)):
        history_upkeep.extend_history(
            history, order_drops, Quarantine(f"{base_dir}/quarantine"), run_time
        )
    return history.read()


def order_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the order summary from all source batches, as if the merge had run after each one."""
    settings = history_upkeep.BackfillSettings(
        customers=drops_input(data_dir, "customer_drops"),
        orders=drops_input(data_dir, "order_drops"),
        history_path=new_temp_path(spark, "backfill"),
        run_time=RUN_TIME,
    )
    history_upkeep.backfill(spark, settings)
    return HistoryTable(spark, settings.history_path, SUMMARY_KEY).read()


def order_summary_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = _MIDSUMMER_DROP
) -> DataFrame:
    """Return the order summary as of the given timestamp."""
    versions = read_table(spark, data_dir, "order_summary").filter(
        in_force(instant(moment))
    )
    return versions.select(*SUMMARY_COLUMNS, "start_date", "end_date")


def live_history_time_travel(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = (_SEPTEMBER_CLOSE, RUN_TIME),
    change_columns: Sequence[str] = ("cust_region", *ORDER_DETAILS),
) -> DataFrame:
    """Merge batches without versioning name or email changes, then read the table as of each timestamp."""
    base_dir = new_temp_path(spark, "time-travel")
    history = clone_order_summary(spark, data_dir, f"{base_dir}/history")
    _merge_drops(history, data_dir, base_dir, RUN_TIME, change_columns=change_columns)
    return time_travel.as_of(spark, history.log.path, instants)


def order_summary_rollback(
    spark: SparkSession, data_dir: str, restore_point: datetime = _NOVEMBER_CLOSE
) -> DataFrame:
    """Roll back loads after the restore point and label each version as withdrawn, reopened or kept."""
    history = clone_order_summary(spark, data_dir, new_temp_path(spark, "rollback"))
    settings = history_upkeep.RollbackSettings(
        history_path=history.log.path, restore_point=restore_point, run_time=RUN_TIME
    )
    return history_upkeep.roll_back(spark, settings)


def history_invariant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 invariant violations, one row per stored version and violated rule."""
    return history_audit.breaches(
        read_table(spark, data_dir, "order_summary"), SUMMARY_KEY
    )


def history_timeline_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Repair timeline gaps and overlaps in the stored order summary and flag the modified versions."""
    history = clone_order_summary(spark, data_dir, new_temp_path(spark, "repair"))
    settings = history_upkeep.RepairSettings(
        history_path=history.log.path, run_time=run_time
    )
    return history_upkeep.repair(spark, settings)


def history_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of field changes between order versions, with old and new values."""
    return history_audit.find_field_changes(
        read_table(spark, data_dir, "order_summary"), SUMMARY_KEY
    )


def history_redundant_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions unchanged from the previous one, which indicate that a load was applied twice."""
    return history_audit.find_redundant_versions(
        read_table(spark, data_dir, "order_summary"), SUMMARY_KEY
    )
