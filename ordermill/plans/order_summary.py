"""Maintain the order summary, an SCD Type 2 history of orders joined with their customers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import HistoryError, SettingsError, SinkError, SourceError
from ordermill.functions.dates import in_utc, instant
from ordermill.operators.cleaning import clean
from ordermill.operators.enrichment import build_order_summary, with_partition_column
from ordermill.operators.history_audit import build_audit_rules
from ordermill.operators.picking import DeduplicationResult, deduplicate_latest
from ordermill.operators.ranges import SaltedPartitioner, is_large_input
from ordermill.operators.versioning import (
    business_columns,
    compute_merge_outcomes,
    open_versions,
)
from ordermill.schemas import CUSTOMER, ORDER, ORDER_LINE, SUMMARY_KEY, Feed
from ordermill.session import run_concurrently
from ordermill.sources.catalog import Database
from ordermill.sources.commits import Commit
from ordermill.sources.files import Input, failing_as
from ordermill.sources.folders import scanned_bytes, temporary_scratch
from ordermill.sources.history_table import HistoryStats, HistoryTable
from ordermill.sources.quarantine import Quarantine

logger = logging.getLogger(__name__)

TABLE = "order_summary"

_OUTCOMES = ("new", "changed", "unchanged", "closed")


@dataclass(frozen=True, kw_only=True)
class MergeSettings:
    """Settings for merging into the order summary.

    If `key` includes line_no, orders have numbered lines and each line is versioned independently.
    Only a change in one of the `change_columns` (by default, any column) creates a new version.
    Set `partition_column` to order_day to partition the history by order date.
    """

    history_path: str
    quarantine_path: str
    database: str
    run_time: datetime
    table: str = TABLE
    key: Sequence[str] = tuple(SUMMARY_KEY)
    change_columns: Sequence[str] = ()
    partition_column: str | None = None
    quarantine_format: str = "csv"


@dataclass(frozen=True, kw_only=True)
class Settings(MergeSettings):
    customers: Input
    orders: Input


@dataclass(frozen=True)
class Report:
    """Counts of incoming keys by outcome, closed versions, quarantined rows, and violations by audit rule."""

    new: int = 0
    changed: int = 0
    unchanged: int = 0
    closed: int = 0
    quarantined: int = 0
    breaches: Mapping[str, int] = field(default_factory=dict)


def verify_history(history: HistoryTable, check_rules: bool = False) -> dict[str, int]:
    """Reconcile the stored keys and validity intervals with the commit statistics in a single scan.

    With `check_rules`, returns the number of violating versions for each audit rule that fails.
    """
    commit = history.latest()
    with failing_as(SourceError, f"Table {history.log.path} is unreadable"):
        versions, rules = history.read(commit), {}
        if check_rules:
            versions, rules = build_audit_rules(versions, history.timeline(commit))
        stats_exprs = HistoryStats.figures(history.key, F.lit(True))[:2]
        row_count, checksum, *violation_counts = versions.agg(
            *stats_exprs, *map(F.count_if, rules.values())
        ).first()
    expected = history.census(commit)
    if expected.versions is not None and expected != HistoryStats(row_count, checksum):
        raise HistoryError(
            f"Versions of {history.log.path} were lost or doubled: "
            f"expected {expected.versions}, found {row_count}"
        )
    return {rule: count for rule, count in zip(rules, violation_counts) if count}


def order_feed(key: Sequence[str]) -> Feed:
    return ORDER_LINE if "line_no" in key else ORDER


def run(spark: SparkSession, settings: Settings) -> Report:
    """Read customers and orders and merge them into the history."""
    customers = settings.customers.read_drops(spark, CUSTOMER, settings.run_time)
    orders = settings.orders.read_drops(
        spark, order_feed(settings.key), settings.run_time
    )
    return load(customers, orders, settings)


def load(
    customer_drops: DataFrame, order_drops: DataFrame, settings: MergeSettings
) -> Report:
    """Merge the latest clean row per key into the history table, creating it if needed.

    Rows that lose a deduplication tie-break are quarantined. The table is then read back, validated
    against the audit rules and registered in the catalog.
    """
    spark = order_drops.sparkSession
    database = Database(spark, settings.database).require()
    history = HistoryTable(
        spark, settings.history_path, settings.key, settings.partition_column
    )
    base = history.latest()

    def deduplicate(
        df: DataFrame, feed: Feed, key: Sequence[str]
    ) -> tuple[DeduplicationResult, SaltedPartitioner | None]:
        with failing_as(SourceError, f"Cannot read the {feed.name} drops"):
            cleaned = clean(df)
            partition_by_customer = feed is ORDER and key[0] == CUSTOMER.key
            partitioner = (
                SaltedPartitioner.of(cleaned, key, for_picking=True)
                if partition_by_customer
                else None
            )
            return deduplicate_latest(cleaned, key, scratch, partitioner), partitioner

    def quarantine_conflicts(deduplicated: DeduplicationResult, feed: Feed) -> int:
        quarantine = Quarantine(
            f"{settings.quarantine_path}/{feed.name}", settings.quarantine_format
        )
        return quarantine.store_run(deduplicated.tie_losers, settings.run_time)

    with temporary_scratch(spark) as scratch:
        (customers, _), (orders, dedup_partitioner) = run_concurrently(
            spark,
            lambda: deduplicate(customer_drops, CUSTOMER, [CUSTOMER.key]),
            lambda: deduplicate(order_drops, ORDER, settings.key),
        )
        merge_partitioner = _plan_merge_partitioning(orders.winners, history, base)
        join_partitioner = merge_partitioner or _plan_join_partitioning(
            orders.winners, settings.key, dedup_partitioner
        )
        latest_orders = (
            join_partitioner.dealt(orders.winners)
            if join_partitioner
            else orders.winners
        )
        incoming = build_order_summary(
            customers.winners,
            latest_orders,
            join_partitioner,
            keep_lane=bool(merge_partitioner),
        )
        report, *quarantined_counts = run_concurrently(
            spark,
            lambda: merge(
                history,
                base,
                incoming,
                settings.run_time,
                settings.change_columns,
                lanes=merge_partitioner,
            ),
            lambda: quarantine_conflicts(customers, CUSTOMER),
            lambda: quarantine_conflicts(orders, ORDER),
        )

    # An initial load has one open version per key, so it cannot violate an audit rule.
    violations = verify_history(history, check_rules=base.version > 0)
    database.register_view(settings.table, history)
    if violations:
        logger.warning("%s breaks history rules: %s", history.log.path, violations)
    report = replace(report, quarantined=sum(quarantined_counts), breaches=violations)
    logger.info("Merged into %s: %s", history.log.path, report)
    return report


def _plan_join_partitioning(
    orders: DataFrame, key: Sequence[str], dedup_partitioner: SaltedPartitioner | None
) -> SaltedPartitioner | None:
    """Plan salted partitioning for joining a large orders input with customers.

    `dedup_partitioner` can be reused because deduplication never increases a customer's row count.
    """
    if dedup_partitioner and is_large_input(orders):
        return dedup_partitioner.sized_for(orders)
    return SaltedPartitioner.of(orders, [CUSTOMER.key, *key])


def _plan_merge_partitioning(
    orders: DataFrame, history: HistoryTable, base: Commit
) -> SaltedPartitioner | None:
    """Plan a single shuffle that co-partitions a large orders input with customers and active versions.

    Both orders and active versions are profiled, since either may be skewed by customer. The history key
    must include the customer key, or an order and its versions could end up in different partitions.
    """
    if (
        not base.version
        or CUSTOMER.key not in history.key
        or not is_large_input(orders)
    ):
        return None
    key = list(dict.fromkeys([CUSTOMER.key, *history.key]))
    with failing_as(SourceError, f"Table {history.log.path} is unreadable"):
        incoming = orders.select(*key)
        existing = history.active(base).select(*key)
        return (
            SaltedPartitioner.of(incoming.union(existing), key)
            if incoming.dtypes == existing.dtypes
            else None
        )


def plan_reload_partitioning(
    history: HistoryTable,
    base: Commit,
    lanes: SaltedPartitioner | None,
    *delivered: DataFrame,
) -> SaltedPartitioner | None:
    """Plan partitioning for merging a full reload by resizing `lanes`, the partitioner built from that input.

    A full reload includes all earlier batches, so no customer has more rows in the history than in the
    input, and neither needs to be scanned for skew.
    """
    if not lanes or not base.version:
        return None
    # Leave headroom for uneven partitions and for each sort in a task: one to merge and one to write, plus
    # one to deduplicate and one to join if the partitioner was built from raw batches.
    num_sorts = 2 if lanes.key_sizes is None else 4
    return replace(
        lanes.sized_for(*delivered, history.active(base), headroom=1 + num_sorts),
        for_merging=True,
    )


def merge(
    history: HistoryTable,
    base: Commit,
    incoming: DataFrame,
    run_time: datetime,
    change_columns: Sequence[str] = (),
    active: DataFrame | None = None,
    lanes: SaltedPartitioner | None = None,
) -> Report:
    """Merge `incoming` (one row per key) into the history in one commit, skipped if nothing changed.

    `active` restricts the existing versions to compare against and must cover every incoming key. If
    `incoming` carries its partition assignment from `lanes`, those versions are co-partitioned with it.
    In that case, a batch that is large relative to the history also compacts the table by rewriting the
    versions that remain active, so readers don't have to filter out closed ones.
    """
    if invalid_columns := set(change_columns) - set(
        business_columns(incoming, without=history.key)
    ):
        raise SettingsError(
            f"These columns cannot count as a change: {', '.join(sorted(invalid_columns))}"
        )
    incoming = with_partition_column(incoming, history.log.partition_column)
    should_compact = False
    merged_at = base.marks.get("merged_at")
    # A replay is never committed, so rewriting the active versions would be wasted work.
    is_replay = merged_at and in_utc(run_time) <= datetime.fromisoformat(merged_at)
    if base.version:
        timeline = history.timeline(base)
        if lanes and active is None and not timeline.cuts and not is_replay:
            should_compact = history.is_worth_rewriting(base, scanned_bytes(incoming))
        active = history.active(base) if active is None else active
        outcomes = compute_merge_outcomes(
            active, incoming, timeline, run_time, change_columns, lanes, should_compact
        )
    else:
        outcomes = open_versions(incoming, run_time).withColumn("outcome", F.lit("new"))

    observation = Observation()
    outcome = F.col("outcome")
    is_collision = (outcome == "closed") & (F.col("start_date") == instant(run_time))
    is_insert = outcome.isin("new", "changed")
    stats_exprs = (
        HistoryStats.figures(
            history.key, is_insert, F.when(is_insert, F.col("start_date"))
        )
        if should_compact
        else []
    )
    outcomes = outcomes.observe(
        observation,
        *[F.count_if(outcome == name).alias(name) for name in _OUTCOMES],
        F.count_if(is_collision).alias("collisions"),
        *stats_exprs,
    )
    changes = outcomes.filter(outcome != "unchanged").drop("outcome")
    try:
        staged = history.draft_changes(changes, closes_only_stored=True)
    except SinkError:
        # The write also triggers the first read of the existing versions, so check whether the read failed.
        if base.version:
            verify_history(history)
        raise
    metrics = dict(observation.get)
    report = Report(**{name: metrics.pop(name, 0) for name in _OUTCOMES})
    collisions = metrics.pop("collisions", 0)

    if report.new or report.changed or report.closed or not base.version:
        if collisions or is_replay:
            raise HistoryError(
                f"{history.log.path} already has versions at or after {run_time}"
            )
        metadata = {"merged_at": in_utc(run_time).isoformat()}
        if should_compact:
            history.publish_compacted(
                base,
                changes.schema,
                replace(staged, census=HistoryStats(**metrics)),
                metadata,
            )
        else:
            history.publish_changes(base, changes.schema, staged, metadata)
    return report
