"""Validate incoming orders and maintain a running order count per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.logic import first_matching_label
from ordermill.operators.validation import entry_rules, is_valid
from ordermill.schemas import ORDER_ENTRIES, TEXT, extend_schema
from ordermill.sources.catalog import publish
from ordermill.sources.keyed_table import TotalsTable
from ordermill.streaming import runtime
from ordermill.streaming.runtime import MicroBatch, StreamSettings


def run(spark: SparkSession, settings: StreamSettings) -> None:
    """Count each oid once, for the customer of its first valid row; quarantine invalid rows by day."""
    entries = runtime.read_feed_stream(
        spark, settings.inbox, ORDER_ENTRIES.dated(), settings
    )
    first_row = F.min(F.struct("received_on", "cid")).alias("first_row")
    new_orders = runtime.deduplicate_stream(
        entries.filter(is_valid(ORDER_ENTRIES)), ["oid"], first_row
    )
    invalid = entries.filter(~is_valid(ORDER_ENTRIES))
    invalid = invalid.withColumn(
        "reason", first_matching_label(entry_rules(ORDER_ENTRIES))
    )

    def update_counts(batch: MicroBatch) -> None:
        increments = batch.rows.select(
            "first_row.cid",
            F.lit(1).alias("order_count"),
            F.col("first_row.received_on").alias("first_received_on"),
            F.col("first_row.received_on").alias("last_received_on"),
        )
        counts = counts_table(spark, settings)
        batch.update(increments, counts)
        publish(spark, settings.database, "order_counts", counts)

    def quarantine_batch(batch: MicroBatch) -> None:
        batch.append(
            batch.rows, settings.folder("quarantine"), partition_by=["received_on"]
        )
        runtime.register_append_table(
            spark, settings, "invalid_orders", settings.folder("quarantine")
        )

    runtime.await_queries(
        runtime.start(new_orders, settings, "order_counts", update_counts),
        runtime.start(invalid, settings, "invalid_orders", quarantine_batch),
    )


def counts_table(spark: SparkSession, settings: StreamSettings) -> TotalsTable:
    aggregates = {"first_received_on": "min", "last_received_on": "max"}
    return TotalsTable(
        spark, settings.folder("order_counts"), ["cid"], "order_count", aggregates
    )


def quarantined(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    schema = extend_schema(ORDER_ENTRIES.dated().schema, reason=TEXT)
    return runtime.read_append_table(spark, settings.folder("quarantine"), schema)
