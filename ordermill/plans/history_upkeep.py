"""Jobs to backfill, repair, roll back and compact SCD Type 2 history tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import HistoryError
from ordermill.functions.dates import in_utc
from ordermill.operators import history_audit
from ordermill.operators.cleaning import clean
from ordermill.operators.enrichment import with_partition_column
from ordermill.operators.picking import first_per_drop, deduplicate_latest
from ordermill.operators.timeline import Timeline
from ordermill.operators.versioning import (
    business_columns,
    join_histories,
    build_versions_from_drops,
)
from ordermill.plans import order_summary
from ordermill.schemas import (
    CUSTOMER,
    HISTORY_COLUMNS,
    ORDER,
    ORDER_SUMMARY,
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
)
from ordermill.session import run_concurrently, tuned
from ordermill.sources import catalog
from ordermill.sources.files import Input
from ordermill.sources.folders import temporary_scratch
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.quarantine import Quarantine

logger = logging.getLogger(__name__)

# A single customer's versions compress so well that a skewed partition can stay below Spark's default
# threshold and still be too large for one task.
_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}


@dataclass(frozen=True, kw_only=True)
class EntitySettings:
    customers: Input
    orders: Input
    customer_history_path: str
    order_history_path: str
    quarantine_path: str
    run_time: datetime


@dataclass(frozen=True, kw_only=True)
class HistorySettings:
    """Base settings for history jobs. If `database` is set, the catalog entry is refreshed after the write."""

    history_path: str
    database: str | None = None
    table: str = order_summary.TABLE

    def register(self, history: HistoryTable) -> None:
        catalog.publish(history.spark, self.database, self.table, history)


@dataclass(frozen=True, kw_only=True)
class AdoptSettings(HistorySettings):
    source_path: str


@dataclass(frozen=True, kw_only=True)
class BackfillSettings(HistorySettings):
    customers: Input
    orders: Input
    run_time: datetime


@dataclass(frozen=True, kw_only=True)
class RepairSettings(HistorySettings):
    run_time: datetime


@dataclass(frozen=True, kw_only=True)
class RollbackSettings(RepairSettings):
    """Rollback settings. A load exactly at `restore_point` is retained."""

    restore_point: datetime


@dataclass(frozen=True)
class CompactReport:
    """Directories that current readers no longer need. They are reported for a retention policy, never deleted."""

    unused_folders: Sequence[str]


def extend_entities(spark: SparkSession, settings: EntitySettings) -> None:
    """Update the separate history tables for customers (keyed by cust_id) and orders (keyed by order_id)."""
    for feed, source, path in (
        (CUSTOMER, settings.customers, settings.customer_history_path),
        (ORDER, settings.orders, settings.order_history_path),
    ):
        extend_history(
            HistoryTable(spark, path, [feed.key]),
            source.read_drops(spark, feed, settings.run_time),
            Quarantine(f"{settings.quarantine_path}/{feed.name}"),
            settings.run_time,
        )


def extend_history(
    history: HistoryTable,
    batches: DataFrame,
    quarantine: Quarantine,
    run_time: datetime,
) -> None:
    """Apply newer batches to a history table, creating it if needed.

    Each change takes effect at its batch's load time. If a key has several rows in one batch, the row
    that sorts first is kept and any that differ from it are quarantined.
    """
    base = history.latest()
    with temporary_scratch(history.spark) as scratch:
        deduplicated, timeline = run_concurrently(
            history.spark,
            lambda: deduplicate_latest(
                clean(batches), [*history.key, "loaded_at"], scratch
            ),
            lambda: Timeline.of(batches, history.key, "loaded_at"),
        )
        active = history.active(base) if base.version else None
        run_concurrently(
            history.spark,
            lambda: history.apply(
                base, build_versions_from_drops(deduplicated.winners, timeline, active)
            ),
            lambda: quarantine.store_run(deduplicated.tie_losers, run_time),
        )


def adopt(spark: SparkSession, settings: AdoptSettings) -> None:
    """Initialize the order summary from an external Parquet history without copying or modifying it."""
    history = HistoryTable(spark, settings.history_path, SUMMARY_KEY)
    settings.register(history.adopt(settings.source_path, ORDER_SUMMARY))


def backfill(spark: SparkSession, settings: BackfillSettings) -> None:
    """Rebuild the order summary as if each batch had been merged in turn, without replaying the merges.

    The result replaces the existing history only if it passes every audit rule.
    """

    def build_versions(batches: DataFrame, key: Sequence[str]) -> DataFrame:
        deduplicated = first_per_drop(clean(batches), key)
        return build_versions_from_drops(deduplicated, replace(timeline, key=key))

    history = HistoryTable.at(spark, settings.history_path, key_if_new=SUMMARY_KEY)
    base = history.latest()
    customers = settings.customers.read_drops(spark, CUSTOMER, settings.run_time)
    orders = settings.orders.read_drops(
        spark, order_summary.order_feed(history.key), settings.run_time
    )
    load_times = customers.select("loaded_at").union(orders.select("loaded_at"))
    timeline = Timeline.of(load_times, ["cust_id"], "loaded_at")
    with temporary_scratch(spark) as scratch, tuned(spark, _SKEW_JOIN_CONF):
        order_versions = build_versions(orders, history.key)
        customer_versions = build_versions(customers, ["cust_id"])
        joined = join_histories(order_versions, customer_versions, timeline, scratch)
        joined = with_partition_column(joined, history.log.partition_column)
        extra_columns = business_columns(joined, without=SUMMARY_COLUMNS)
        rebuilt = joined.select(*SUMMARY_COLUMNS, *extra_columns, *HISTORY_COLUMNS)
        staged = history.draft(rebuilt)

    staged_versions = history.log.scan_parts(staged.parts, rebuilt.schema)
    if violations := history_audit.breach_counts(staged_versions, history.key):
        raise HistoryError(
            f"The rebuilt history breaks rules and was not published: {violations}"
        )
    history.publish(base, rebuilt.schema, staged)
    settings.register(history)


def repair(spark: SparkSession, settings: RepairSettings) -> DataFrame:
    """Fix all gaps and overlaps between validity intervals and atomically replace the history.

    Returns the written versions with a `repaired` flag, which is hidden from regular readers.
    """
    history = HistoryTable.at(spark, settings.history_path)
    base = history.latest()
    observation = Observation()
    versions = history_audit.repair(history.read(base), history.key, settings.run_time)
    staged = history.draft(
        versions.observe(observation, F.count_if("repaired").alias("repaired"))
    )
    history.publish(base, base.schema, staged)
    settings.register(history)
    logger.info(
        "Repaired %s versions of %s",
        observation.get.get("repaired", 0),
        history.log.path,
    )
    return history.log.scan_parts(staged.parts, versions.schema)


def roll_back(spark: SparkSession, settings: RollbackSettings) -> DataFrame:
    """Roll back loads after a restore point, withdrawing the versions they added and reopening those they closed.

    A single commit restores the history and archives the withdrawn versions in the same table, so a retry
    cannot lose or duplicate them. Merges can then resume from the restore point. The customer snapshot
    is not restored, so run a full merge afterwards. Returns every version with its `outcome`.
    """
    history = HistoryTable.at(spark, settings.history_path)
    base = history.latest()
    observation = Observation()
    outcome = F.col("outcome")
    restore_point = in_utc(settings.restore_point)
    versions = history_audit.roll_back(
        history.read(base), restore_point, settings.run_time
    )
    count_exprs = [
        F.count_if(outcome == name).alias(name) for name in ("withdrawn", "reopened")
    ]
    staged = history.draft(
        versions.observe(observation, *count_exprs), withdrawn=outcome == "withdrawn"
    )
    if any(observation.get.values()):
        history.publish(
            base, base.schema, staged, {"merged_at": restore_point.isoformat()}
        )
    settings.register(history)
    logger.info(
        "Rolled %s back to %s: %s", history.log.path, restore_point, observation.get
    )
    return history.log.scan_parts(staged.parts, versions.schema)


def compact(spark: SparkSession, settings: HistorySettings) -> CompactReport:
    """Compact all pending updates into the active versions to avoid a join at read time."""
    history = HistoryTable.at(spark, settings.history_path)
    history.compact(history.latest())
    settings.register(history)
    return CompactReport(history.log.unused_folders())
