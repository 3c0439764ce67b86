"""Raising an alarm when too many of three days' order rows fail cleaning."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import utc_day
from ordermill.functions.logic import exceeds_percentage
from ordermill.operators.cleaning import is_clean
from ordermill.schemas import ORDER_DROP
from ordermill.sources.catalog import publish
from ordermill.sources.keyed_table import UpsertTable
from ordermill.streaming import runtime
from ordermill.streaming.runtime import MicroBatch, StreamSettings

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Settings(StreamSettings):
    period_hours: int = 72
    max_error_percentage: float = 10
    state_partitions: int | None = 2


def reject_rates(
    orders: DataFrame, period_hours: int, max_error_percentage: float
) -> DataFrame:
    """Compute the percentage of rows that fail cleaning in sliding windows starting each UTC midnight."""
    window = F.window("loaded_at", f"{period_hours} hours", "24 hours").alias("period")
    counts = (
        orders.select("loaded_at", (~is_clean(orders)).alias("is_rejected"))
        .groupBy(window)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if("is_rejected").alias("rejected_rows"),
        )
    )
    rejected_rows = F.col("rejected_rows")
    total_rows = F.col("total_rows")
    return counts.select(
        F.col("period.start").alias("period_start"),
        total_rows,
        rejected_rows,
        (rejected_rows * 100 / total_rows).alias("error_percentage"),
        exceeds_percentage(rejected_rows, total_rows, max_error_percentage).alias(
            "alarm"
        ),
    )


def run(spark: SparkSession, settings: Settings) -> None:
    """Upsert metrics for the windows affected by each batch and log newly triggered alarms.

    No watermark is set: the state is only one row per day, and late rows should still count.
    """
    orders = runtime.read_feed_stream(spark, settings.inbox, ORDER_DROP, settings)
    rates = reject_rates(orders, settings.period_hours, settings.max_error_percentage)

    def on_batch(batch: MicroBatch) -> None:
        table = metrics_table(spark, settings)
        base = table.log.latest()
        batch.update(batch.rows, table, one_per_key=True)
        publish(spark, settings.database, "reject_rates", table)
        new_alarms = table.read().filter("alarm")
        if base.version:
            new_alarms = new_alarms.join(
                table.read(base).filter("alarm"), "period_start", "left_anti"
            )
        for (day,) in sorted(new_alarms.select(utc_day("period_start")).collect()):
            logger.warning(
                "Over %s%% of the order rows in the %s hours from %s fail cleaning",
                settings.max_error_percentage,
                settings.period_hours,
                day,
            )

    runtime.await_queries(runtime.start(rates, settings, "reject_alarms", on_batch))


def metrics_table(spark: SparkSession, settings: Settings) -> UpsertTable:
    """Return the table holding the latest reject metrics, with one row per window."""
    return UpsertTable(
        spark, settings.folder("reject_rates"), ["period_start"], "period_start"
    )
