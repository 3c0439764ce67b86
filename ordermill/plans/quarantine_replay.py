"""Replay corrections for the daily job's quarantined rows, loading each corrected row only once."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType

from ordermill.errors import SettingsError
from ordermill.operators.corrections import LOADED, resolve_reject_statuses
from ordermill.plans import customer_orders
from ordermill.plans.customer_orders import LoadSettings
from ordermill.schemas import (
    CUSTOMER_MASTER,
    ID,
    ORDER_ENTRIES,
    TEXT,
    Feed,
    extend_schema,
)
from ordermill.session import run_concurrently
from ordermill.sources.files import Input, read_rows, write_day_partition
from ordermill.sources.folders import temporary_scratch
from ordermill.sources.keyed_table import UpsertTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Settings(LoadSettings):
    """The daily run's settings plus the correction inputs. That run must have had `replay_path` set."""

    customer_corrections: Input
    order_corrections: Input


@dataclass(frozen=True)
class Report:
    added_customers: int
    added_orders: int
    loaded_rows: int


def run(spark: SparkSession, settings: Settings) -> Report:
    """Replay corrections against a run date's quarantine, and reload that date with the corrected rows."""
    customers = settings.customer_corrections.read(spark, CUSTOMER_MASTER.corrections())
    return replay(
        customers,
        settings.order_corrections.read(spark, ORDER_ENTRIES.corrections()),
        settings,
    )


def replay(
    customer_corrections: DataFrame,
    order_corrections: DataFrame,
    settings: LoadSettings,
) -> Report:
    """Apply corrections and reload the run date without modifying the quarantine.

    Corrections are persisted, so they can be submitted incrementally or more than once.
    """
    if not settings.replay_path:
        raise SettingsError(
            "Set replay_path to the folder in which the daily job kept its accepted rows"
        )
    spark = order_corrections.sparkSession
    added_counts = run_concurrently(
        spark,
        lambda: _replay_entity(customer_corrections, CUSTOMER_MASTER, settings),
        lambda: _replay_entity(order_corrections, ORDER_ENTRIES, settings),
    )
    feeds = (CUSTOMER_MASTER, ORDER_ENTRIES)
    accepted = [
        _read_accepted(spark, settings, feed).select(*feed.columns) for feed in feeds
    ]
    report = Report(
        *added_counts, customer_orders.write_run(*accepted, settings, "overwrite")
    )
    logger.info("Replayed the quarantine of %s: %s", settings.run_date, report)
    return report


def read_statuses(spark: SparkSession, settings: LoadSettings, feed: Feed) -> DataFrame:
    """Return each distinct rejected row for the run date with its status as of the last replay."""
    return _read_run_partition(
        spark,
        settings,
        "statuses",
        feed,
        rejected_rows=ID,
        status=TEXT,
        correction_id=ID,
    )


def _read_accepted(
    spark: SparkSession, settings: LoadSettings, feed: Feed
) -> DataFrame:
    return _read_run_partition(spark, settings, "accepted", feed, correction_id=ID)


def _read_run_partition(
    spark: SparkSession,
    settings: LoadSettings,
    table: str,
    feed: Feed,
    **extra_fields: DataType,
) -> DataFrame:
    schema = extend_schema(feed.schema, **extra_fields, run_date=DateType())
    df = read_rows(spark, settings.replay_folder(table, feed), schema=schema)
    return df.filter(F.col("run_date") == settings.run_date).drop("run_date")


def _replay_entity(corrections: DataFrame, feed: Feed, settings: LoadSettings) -> int:
    spark = corrections.sparkSession
    run_date = settings.run_date
    corrections_table = UpsertTable(
        spark,
        settings.replay_folder("corrections", feed),
        ["correction_id"],
        "correction_id",
    )
    corrections_table.update(corrections)
    rejects = settings.quarantine(feed).read(
        spark, extend_schema(feed.schema, reason=TEXT)
    )
    accepted = _read_accepted(spark, settings, feed)
    with temporary_scratch(spark) as scratch:
        statuses = resolve_reject_statuses(
            rejects.filter(F.col("run_date") == run_date),
            corrections_table.read(),
            accepted,
            feed,
        )
        statuses = scratch.keep(statuses)
        corrected = statuses.filter(F.col("status") == LOADED).select(
            "new_row.*", "correction_id"
        )
        already_applied = accepted.filter("correction_id IS NOT NULL")
        new_rows = corrected.join(already_applied, "correction_id", "left_anti").select(
            *accepted.columns
        )
        added_count = write_day_partition(
            new_rows,
            settings.replay_folder("accepted", feed),
            "run_date",
            run_date,
            mode="append",
        )
        write_day_partition(
            statuses.drop("new_row"),
            settings.replay_folder("statuses", feed),
            "run_date",
            run_date,
        )
    return added_count
