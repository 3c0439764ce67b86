"""Continuously version the order summary history table as customer changes arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from ordermill.operators.cleaning import clean
from ordermill.operators.versioning import propagate_parent_changes
from ordermill.schemas import CUSTOMER_DROP
from ordermill.sources.catalog import publish
from ordermill.sources.folders import temporary_scratch
from ordermill.sources.history_table import HistoryTable
from ordermill.streaming import runtime
from ordermill.streaming.runtime import MicroBatch, StreamSettings


@dataclass(frozen=True, kw_only=True)
class Settings(StreamSettings):
    history_path: str
    table: str = "order_summary"


def run(spark: SparkSession, settings: Settings) -> None:
    """Create a new version of each active order whose customer changed, with one commit per batch."""
    history = HistoryTable.at(spark, settings.history_path)

    def on_batch(batch: MicroBatch) -> None:
        if not batch.is_in(base := history.latest()):
            with temporary_scratch(spark) as scratch:
                customer_updates = scratch.keep(clean(batch.rows))
                active_orders = history.active(base)
                latest_start = history.census(base).latest_start
                changes = propagate_parent_changes(
                    active_orders,
                    customer_updates,
                    history.key,
                    ["cust_id"],
                    latest_start,
                )
                history.apply(base, changes, batch.marks)
        publish(spark, settings.database, settings.table, history)

    stream = runtime.read_feed_stream(spark, settings.inbox, CUSTOMER_DROP, settings)
    runtime.await_queries(runtime.start(stream, settings, "customer_changes", on_batch))
