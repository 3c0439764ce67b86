"""Queries for the daily customer-order job, which reads customer_master and order_entries."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics import reconciliation
from ordermill.operators import enrichment
from ordermill.operators.validation import accepted
from ordermill.plans import customer_orders, delivery_gate
from ordermill.plans.quarantine_replay import read_statuses, replay
from ordermill.queries.common import RUN_DATE
from ordermill.schemas import CUSTOMER_MASTER, ORDER_ENTRIES, Feed
from ordermill.sources.files import read_rows
from ordermill.sources.folders import new_temp_path, temporary_scratch
from ordermill.sources.tables import read_table, table_path

_SECOND_WEEK = date(2024, 7, 8)


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("customer_master", "order_entries")
    ]


def _build_load_settings(
    spark: SparkSession, run_date: date
) -> customer_orders.LoadSettings:
    base_dir = new_temp_path(spark, "customer-orders")
    return customer_orders.LoadSettings(
        target_path=f"{base_dir}/table",
        quarantine_path=f"{base_dir}/quarantine",
        run_date=run_date,
    )


def customer_orders_preview(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the rows the customer-order job would load, without writing anything."""
    customers, orders = _read_inputs(spark, data_dir)
    enriched_orders = enrichment.customer_orders(
        accepted(customers, CUSTOMER_MASTER), accepted(orders, ORDER_ENTRIES)
    )
    return enriched_orders.withColumn("processed_date", F.lit(run_date))


def customer_orders_daily_rerun(
    spark: SparkSession, data_dir: str, last_date: date = RUN_DATE
) -> DataFrame:
    """Backfill three days from the data received by each date, then rerun the second with all data.

    Returns the stored row count and `order_count` for each date and customer.
    """
    inputs = _read_inputs(spark, data_dir)
    settings = _build_load_settings(spark, last_date)
    run_dates = [last_date - timedelta(days=offset) for offset in (2, 1, 0)]
    customer_orders.backfill_runs(*inputs, run_dates, settings)
    customer_orders.load(*inputs, replace(settings, run_date=run_dates[1]))
    return (
        customer_orders.read_table(spark, settings)
        .groupBy("processed_date", "cid")
        .agg(
            F.count("*").alias("stored_rows"), F.max("order_count").alias("order_count")
        )
    )


def _quarantine_rejects(rows: DataFrame, feed: Feed, run_date: date) -> DataFrame:
    settings = _build_load_settings(rows.sparkSession, run_date)
    with temporary_scratch(rows.sparkSession) as scratch:
        validation_result = customer_orders.validate_input(
            rows, feed, settings, scratch
        )
    return settings.quarantine(feed).read(
        rows.sparkSession, validation_result.rejected.schema
    )


def customer_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Quarantine invalid and duplicate customers and return the stored rows with rejection reasons."""
    return _quarantine_rejects(
        read_table(spark, data_dir, "customer_master"), CUSTOMER_MASTER, run_date
    )


def order_quarantine(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Quarantine invalid and duplicate orders and return the stored rows with rejection reasons."""
    return _quarantine_rejects(
        read_table(spark, data_dir, "order_entries"), ORDER_ENTRIES, run_date
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, second_stage: date = _SECOND_WEEK
) -> DataFrame:
    """Run the daily job, replay corrections in two stages, and return the status of quarantined rows."""
    settings = replace(
        _build_load_settings(spark, RUN_DATE),
        replay_path=new_temp_path(spark, "replay"),
    )
    customer_orders.load(*_read_inputs(spark, data_dir), settings)
    corrections = [
        read_table(spark, data_dir, f"{entity}_corrections")
        for entity in ("customer", "order")
    ]
    replay(
        *(df.filter(F.col("corrected_on") < second_stage) for df in corrections),
        settings,
    )
    replay(*corrections, settings)
    customers, orders = (
        read_statuses(spark, settings, feed).withColumn("entity", F.lit(feed.name))
        for feed in (CUSTOMER_MASTER, ORDER_ENTRIES)
    )
    return customers.unionByName(orders, allowMissingColumns=True).select(
        "entity",
        "oid",
        "cid",
        "fname",
        "lname",
        "oname",
        "rejected_rows",
        "status",
        "correction_id",
    )


def error_rate_gate(
    spark: SparkSession, data_dir: str, max_error_percentage: float = 10
) -> DataFrame:
    """Publish the daily batches within the error threshold and return each batch's pass/fail result."""
    base_dir = new_temp_path(spark, "delivery-gate")
    settings = delivery_gate.Settings(
        customers_path=table_path(data_dir, "customer_master"),
        orders_path=table_path(data_dir, "order_entries"),
        target_path=f"{base_dir}/released",
        verdicts_path=f"{base_dir}/verdicts",
        max_error_percentage=max_error_percentage,
    )
    delivery_gate.run(spark, settings)
    return read_rows(spark, settings.verdicts_path)


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the job's input row counts against invalid, duplicate, unmatched and matched rows."""
    return reconciliation.reconcile_row_counts(*_read_inputs(spark, data_dir))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders the job drops because no customer matches, with the reason for each."""
    return reconciliation.orphans(*_read_inputs(spark, data_dir))
