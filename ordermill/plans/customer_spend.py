"""Publish spend per customer name, using a full or incremental refresh."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import SettingsError, SourceError
from ordermill.functions.dates import in_utc, instant
from ordermill.functions.money import total
from ordermill.operators.spend import (
    LEVELS,
    SPEND_KEY,
    period,
    spend_findings,
    aggregate_spend,
    compute_spend_deltas,
)
from ordermill.plans import order_summary
from ordermill.schemas import TOTAL
from ordermill.session import run_concurrently
from ordermill.sources.catalog import Database
from ordermill.sources.commits import Commit
from ordermill.sources.files import read_rows, write_rows
from ordermill.sources.folders import require_disjoint_paths, temporary_scratch
from ordermill.sources.keyed_table import TotalsTable

logger = logging.getLogger(__name__)

TABLE = "customer_spend"


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Settings for a full refresh of the spend table.

    When `level` is monthly or total, order_date holds the period. If `by_customer_id` is set,
    customers with the same name are aggregated separately.
    """

    database: str
    target_path: str
    findings_path: str
    run_time: datetime
    source_table: str = order_summary.TABLE
    table: str = TABLE
    level: str = "daily"
    by_customer_id: bool = False


@dataclass(frozen=True, kw_only=True)
class RefreshSettings:
    database: str
    target_path: str
    run_time: datetime
    source_table: str = order_summary.TABLE
    table: str = "running_spend"


@dataclass(frozen=True)
class Report:
    spend_rows: int
    null_amounts: int
    findings: Mapping[str, int]


def _read_source(database: Database, table: str) -> DataFrame:
    if not database.require().has(table):
        raise SourceError(
            f"Source table {database.full_name(table)} for spend not found"
        )
    return database.table(table)


def spend_rows(aggregated_df: DataFrame, run_time: datetime) -> DataFrame:
    """Project the output of `aggregate_spend` to the published schema, dropping null totals."""
    return aggregated_df.filter("total_amount IS NOT NULL").select(
        *(["cust_id"] if "cust_id" in aggregated_df.columns else []),
        "cust_name",
        "total_amount",
        "order_date",
        instant(run_time).alias("process_date"),
    )


def run(spark: SparkSession, settings: Settings) -> Report:
    """Overwrite and register the spend table, and write its data quality findings separately."""
    if settings.level not in LEVELS:
        raise SettingsError(
            f"Unknown level {settings.level!r}; choose from {', '.join(LEVELS)}"
        )
    require_disjoint_paths(spark, settings.target_path, settings.findings_path)
    database = Database(spark, settings.database)
    history = _read_source(database, settings.source_table)
    if settings.level != "daily":
        history = history.withColumn("order_date", period(settings.level))
    group_keys = ["cust_id", *SPEND_KEY] if settings.by_customer_id else SPEND_KEY

    def publish_spend() -> int:
        written_count = write_rows(
            spend_rows(aggregated_df, settings.run_time), settings.target_path
        )
        database.register(settings.table, settings.target_path)
        return written_count

    def run_quality_checks() -> dict[str, int]:
        findings = spend_findings(aggregated_df)
        write_rows(findings, settings.findings_path)
        stored_findings = read_rows(
            spark, settings.findings_path, schema=findings.schema
        )
        return dict(stored_findings.groupBy("finding").count().collect())

    observation = Observation()
    with temporary_scratch(spark) as scratch:
        aggregated_df = aggregate_spend(history, group_keys).observe(
            observation, F.sum("null_amounts").alias("nulls")
        )
        aggregated_df = scratch.keep(aggregated_df)
        written_count, finding_counts = run_concurrently(
            spark, publish_spend, run_quality_checks
        )

    report = Report(written_count, observation.get.get("nulls") or 0, finding_counts)
    if report.null_amounts:
        logger.warning("Left out %s active rows without an amount", report.null_amounts)
    if finding_counts:
        logger.warning(
            "Spend findings %s are listed in %s", finding_counts, settings.findings_path
        )
    return report


def running_spend(spark: SparkSession, path: str) -> TotalsTable:
    """Return the incrementally updated spend table.

    Its version count distinguishes a total of 0 from a group with no contributing rows.
    """
    return TotalsTable(
        spark, path, SPEND_KEY, "version_count", {"total_amount": "sum"}, max_parts=8
    )


def run_refresh(spark: SparkSession, settings: RefreshSettings) -> None:
    """Refresh the running spend table as of the run time, and register it."""
    database = Database(spark, settings.database)
    spend_table = running_spend(spark, settings.target_path)
    refresh_spend(
        spend_table, _read_source(database, settings.source_table), settings.run_time
    )
    database.register_view(settings.table, spend_table)


def refresh_spend(
    spend_table: TotalsTable, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply the versions opened and closed since the last refresh; return the groups that changed.

    The table stores `as_of` as a watermark, which makes the refresh idempotent.
    """
    base_commit = spend_table.log.latest()
    as_of = in_utc(as_of)
    watermark = (
        datetime.fromisoformat(base_commit.marks["as_of"])
        if base_commit.version
        else None
    )
    if watermark and as_of < watermark:
        raise SettingsError(
            f"{spend_table.log.path} is at {watermark} and cannot go back to {as_of}"
        )
    deltas = compute_spend_deltas(history, watermark, as_of)
    if as_of != watermark:
        spend_table.update(deltas, {"as_of": as_of.isoformat()}, base_commit)
    return _find_changed_groups(spend_table, base_commit, deltas)


def _find_changed_groups(
    spend_table: TotalsTable, base_commit: Commit, deltas: DataFrame
) -> DataFrame:
    combined_df = deltas.withColumn("is_old", F.lit(False))
    if base_commit.version:
        combined_df = combined_df.unionByName(
            spend_table.read(base_commit, keys=deltas).withColumn("is_old", F.lit(True))
        )
    amounts = combined_df.groupBy(*SPEND_KEY).agg(
        total(F.when(F.col("is_old"), F.col("total_amount"))).alias("old_amount"),
        F.when(F.sum("version_count") != 0, F.sum("total_amount"))
        .cast(TOTAL)
        .alias("new_amount"),
    )
    change_type = (
        F.when(F.isnull("old_amount"), "insert")
        .when(F.isnull("new_amount"), "delete")
        .otherwise("update")
    )
    return amounts.filter("NOT old_amount <=> new_amount").select(
        *SPEND_KEY, change_type.alias("change_type"), "old_amount", "new_amount"
    )
