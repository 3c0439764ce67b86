"""Incrementally update the order summary for customers that changed since the last snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import SourceError
from ordermill.functions.dates import instant
from ordermill.operators.cleaning import clean
from ordermill.operators.enrichment import (
    find_changed_customers,
    current_customers,
    build_order_summary,
)
from ordermill.operators.joins import bloom_split, splittable_join
from ordermill.operators.picking import latest_in_drops
from ordermill.operators.ranges import SaltedPartitioner, is_large_input
from ordermill.plans import order_summary
from ordermill.schemas import CUSTOMER, SUMMARY_KEY
from ordermill.sources.catalog import publish
from ordermill.sources.files import Input, failing_as
from ordermill.sources.folders import temporary_scratch
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.keyed_table import UpsertTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Settings for the customer change job.

    If `database` is set, the history table's catalog entry is also refreshed. A new version is
    opened only when one of `change_columns` differs; by default, all columns are compared.
    """

    customers: Input
    orders: Input
    snapshot_path: str
    history_path: str
    run_time: datetime
    change_columns: Sequence[str] = ()
    database: str | None = None
    table: str = order_summary.TABLE


@dataclass(frozen=True)
class Report:
    changed_customers: int = 0
    affected_orders: int = 0
    opened_versions: int = 0
    closed_versions: int = 0


def snapshot_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of customer records as of the last order summary update."""
    return UpsertTable(spark, path, [CUSTOMER.key], ordering="process_date")


def refresh_snapshot(
    snapshot: UpsertTable, customers: DataFrame, run_time: datetime
) -> None:
    snapshot.update(
        customers.select(*CUSTOMER.columns, instant(run_time).alias("process_date"))
    )


def run(spark: SparkSession, settings: Settings) -> Report:
    """Merge the orders of new and modified customers into the history table.

    If no snapshot exists, all customers are treated as new. The snapshot is refreshed last, so if
    the run fails earlier, the next run detects the same changes and repeats the idempotent merge.
    """
    snapshot = snapshot_table(spark, settings.snapshot_path)
    history = HistoryTable.at(spark, settings.history_path, key_if_new=SUMMARY_KEY)
    base_commit = history.latest()
    changed_df = current_customers(
        settings.customers.read_drops(spark, CUSTOMER, settings.run_time)
    )
    if snapshot.log.latest().version:
        changed_df = find_changed_customers(changed_df, snapshot.read())

    def filter_by_changed_customers(df: DataFrame) -> DataFrame:
        if is_large_input(df):
            df = bloom_split(df, changed_df, ["cust_id"])[0]
            # With cust_id in the key, Bloom filter false positives have distinct keys and are
            # dropped by the later join with `changed_df`.
            if "cust_id" in history.key:
                return df
        return splittable_join(
            df, changed_df.select("cust_id"), ["cust_id"], "left_semi"
        )

    with temporary_scratch(spark) as scratch:
        with failing_as(SourceError, "Customer change detection failed"):
            changed_df, changed_count = scratch.keep_and_count(
                changed_df.select(*CUSTOMER.columns)
            )
        if not changed_count:
            logger.info("No customer changes detected; nothing to update")
            return Report()

        feed = order_summary.order_feed(history.key)
        run_time = settings.run_time
        order_records = clean(settings.orders.read_drops(spark, feed, run_time))
        order_records = filter_by_changed_customers(order_records).select(
            *order_records.columns
        )
        partitioner = (
            SaltedPartitioner.of(order_records, history.key, for_picking=True)
            if history.key[0] == "cust_id"
            else None
        )
        latest_orders = latest_in_drops(order_records, history.key, partitioner)
        active_df = (
            filter_by_changed_customers(history.active(base_commit))
            if base_commit.version
            else None
        )
        incoming_df = build_order_summary(changed_df, latest_orders, partitioner)
        merge_report = order_summary.merge(
            history,
            base_commit,
            incoming_df,
            run_time,
            settings.change_columns,
            active_df,
        )
        opened_count = merge_report.new + merge_report.changed
        order_summary.verify_history(history)
        publish(spark, settings.database, settings.table, history)
        refresh_snapshot(snapshot, changed_df, run_time)

    report = Report(
        changed_count,
        opened_count + merge_report.unchanged,
        opened_count,
        merge_report.closed,
    )
    logger.info("Applied customer changes to %s: %s", history.log.path, report)
    return report
