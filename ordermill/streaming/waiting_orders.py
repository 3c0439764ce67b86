"""Join the order and customer streams, buffering each order until its customer record arrives.

A stream-stream join would put all of the largest customer's orders in one skewed state partition,
and cannot look up a customer's latest row. Instead, customers and pending orders are stored in
tables, and each batch matches them with a regular as-of join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import add_microseconds
from ordermill.operators.cleaning import clean
from ordermill.operators.joins import splittable_join
from ordermill.operators.timeline import Timeline, as_of_join
from ordermill.schemas import CUSTOMER_DROP, ORDER_DROP, SUMMARY_KEY
from ordermill.sources.catalog import publish
from ordermill.sources.commits import (
    Commit,
    CommitLog,
    ProgressMarkers,
    RoleFilteredTable,
    merge_parts,
)
from ordermill.sources.folders import temporary_scratch
from ordermill.sources.keyed_table import MAX_PARTS
from ordermill.streaming import runtime
from ordermill.streaming.runtime import MicroBatch, StreamSettings

RELEASED = "released"
UNMATCHED = "unmatched"
WAITING = "waiting"

_MICROSECONDS_PER_HOUR = 3_600_000_000
_KNOWN_UNTIL = "newest_customer_micros"


@dataclass(frozen=True, kw_only=True)
class Settings(StreamSettings):
    """Settings for the order-customer join. `inbox` is the input directory for orders."""

    customer_inbox: str
    max_wait_hours: int = 168


def match_orders(
    orders: DataFrame,
    customers: DataFrame,
    max_wait_hours: int,
    known_until: Column | None,
) -> DataFrame:
    """Join orders to customers and assign each a status: ready, waited, unmatched or waiting.

    `known_until` is the customer feed's watermark, or None if the feed is complete. A status is only
    finalized once future data cannot change it, so a lagging customer feed delays orders but never
    causes an incorrect match.
    """
    timestamps = customers.select("loaded_at").union(orders.select("arrived_at"))
    timeline = Timeline.of(timestamps, ["cust_id"], "loaded_at")
    matched = as_of_join(orders, customers, "arrived_at", timeline)

    deadline = add_microseconds("arrived_at", max_wait_hours * _MICROSECONDS_PER_HOUR)
    is_ready = F.isnotnull("in_effect")
    within_deadline = F.col("upcoming.loaded_at") <= deadline
    customer = F.when(is_ready, F.col("in_effect")).when(
        within_deadline, F.col("upcoming")
    )
    released_at = F.when(is_ready, F.col("arrived_at")).when(
        within_deadline, F.col("upcoming.loaded_at")
    )
    status = (
        F.when(is_ready, "ready").when(within_deadline, "waited").otherwise(UNMATCHED)
    )
    if known_until is not None:
        status = F.when(
            F.coalesce(released_at, deadline) <= known_until, status
        ).otherwise(WAITING)
    return matched.select(
        *SUMMARY_KEY,
        "arrived_at",
        status.alias("status"),
        released_at.alias("released_at"),
        customer["cust_name"].alias("cust_name"),
        customer["cust_region"].alias("cust_region"),
    )


def run(spark: SparkSession, settings: Settings) -> None:
    """Deduplicate orders and route each to released, unmatched or waiting as data arrives on both feeds."""
    orders = clean(
        runtime.read_feed_stream(spark, settings.inbox, ORDER_DROP, settings)
    )
    new_orders = runtime.deduplicate_stream(
        orders, SUMMARY_KEY, F.min("loaded_at").alias("arrived_at")
    )
    customers = clean(
        runtime.read_feed_stream(
            spark, settings.customer_inbox, CUSTOMER_DROP, settings
        )
    )

    def on_batch(batch: MicroBatch) -> None:
        with temporary_scratch(spark) as scratch:
            observation = Observation()
            max_loaded_at = F.unix_micros(F.max("loaded_at")).alias(_KNOWN_UNTIL)
            batch_df = scratch.keep(batch.rows.observe(observation, max_loaded_at))
            customer_updates = batch_df.filter("order_id IS NULL").select(
                *CUSTOMER_DROP.columns
            )
            batch.append(customer_updates, settings.folder("customers"))
            if not batch.is_in(base := _orders(spark, settings).latest()):
                watermarks = {
                    marks.get(_KNOWN_UNTIL) for marks in (base.marks, observation.get)
                } - {None}
                marks = {**batch.marks, _KNOWN_UNTIL: max(watermarks, default=None)}
                watermark = _get_customer_watermark(marks[_KNOWN_UNTIL], settings)
                _route_orders(
                    spark,
                    settings,
                    base,
                    batch_df.filter("order_id IS NOT NULL"),
                    watermark,
                    marks,
                )
        _publish_outputs(spark, settings)

    combined_stream = new_orders.unionByName(customers, allowMissingColumns=True)
    runtime.await_queries(
        runtime.start(combined_stream, settings, "waiting_orders", on_batch)
    )


def close(spark: SparkSession, settings: Settings) -> None:
    """Finalize any orders still waiting after both feeds have ended."""
    log = _orders(spark, settings)
    if (base := log.latest()).parts_of(WAITING):
        _route_orders(spark, settings, base, log.scan(base), known_until=None)
    if base.version:
        _publish_outputs(spark, settings)


def read(spark: SparkSession, settings: Settings, *outputs: str) -> DataFrame:
    """Read orders from the given outputs (any of RELEASED, UNMATCHED and WAITING)."""
    return RoleFilteredTable(_orders(spark, settings), outputs).read()


def _publish_outputs(spark: SparkSession, settings: Settings) -> None:
    log = _orders(spark, settings)
    for output in (RELEASED, UNMATCHED, WAITING):
        publish(
            spark,
            settings.database,
            f"{output}_orders",
            RoleFilteredTable(log, [output]),
        )


def _route_orders(
    spark: SparkSession,
    settings: Settings,
    base: Commit,
    arrivals: DataFrame,
    known_until: Column | None,
    marks: ProgressMarkers | None = None,
) -> None:
    """Route new and waiting orders to their outputs in one commit to prevent data loss or duplicates."""
    log = _orders(spark, settings)
    columns = [*SUMMARY_KEY, "arrived_at"]
    pending_orders = arrivals.select(*columns)
    if base.version:
        pending_orders = pending_orders.union(log.scan(base, WAITING).select(*columns))
    output = F.when(
        F.col("status").isin(UNMATCHED, WAITING), F.col("status")
    ).otherwise(RELEASED)
    with temporary_scratch(spark) as scratch:
        customer_ids = pending_orders.select("cust_id").distinct()
        customers = splittable_join(
            _read_customers(spark, settings), customer_ids, ["cust_id"], "left_semi"
        )
        customers = scratch.keep(customers)
        classified_orders = match_orders(
            pending_orders, customers, settings.max_wait_hours, known_until
        )
        new_parts = log.write(classified_orders, output)
    finalized_parts = (
        log.with_small_parts_merged(base, role, MAX_PARTS)
        for role in (RELEASED, UNMATCHED)
    )
    log.publish(
        base, classified_orders.schema, merge_parts(*finalized_parts, new_parts), marks
    )


def _get_customer_watermark(
    max_loaded_at_micros: int | None, settings: Settings
) -> Column:
    max_micros = F.lit(max_loaded_at_micros).cast("long")
    # maxFilesPerTrigger may have split the latest file drop across batches.
    return F.timestamp_micros(
        max_micros - 1 if settings.max_files_per_batch else max_micros
    )


def _orders(spark: SparkSession, settings: Settings) -> CommitLog:
    return CommitLog(spark, settings.folder("orders"))


def _read_customers(spark: SparkSession, settings: Settings) -> DataFrame:
    return runtime.read_append_table(
        spark, settings.folder("customers"), CUSTOMER_DROP.schema
    )
