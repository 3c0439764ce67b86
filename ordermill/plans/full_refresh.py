"""Resumable pipeline of five sequential jobs, from CSV ingestion to the spend table."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from ordermill.errors import SettingsError
from ordermill.functions.dates import in_utc
from ordermill.operators.enrichment import current_customers
from ordermill.plans import (
    customer_changes,
    customer_spend,
    ingest,
    order_summary,
    registration,
)
from ordermill.schemas import CUSTOMER, ORDER, Feed
from ordermill.sources import folders
from ordermill.sources.catalog import Database
from ordermill.sources.files import Input

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Settings:
    """All tables are stored under `warehouse_path`. `run_time` identifies the run when resuming."""

    customers: Input
    orders: Input
    customer_changes: Input
    warehouse_path: str
    database: str
    run_time: datetime
    stop_after: str | None = None

    def folder(self, name: str) -> str:
        return f"{self.warehouse_path}/{name}"

    def cleaned(self, feed: Feed, source: Input) -> Input:
        path = self.folder(f"cleaned_{feed.name}")
        return Input(path, "parquet", timestamped=source.timestamped)


@dataclass(frozen=True)
class Report:
    """Reports of the jobs executed by this invocation, keyed by job name."""

    jobs: Mapping[str, Any]


def run(spark: SparkSession, settings: Settings) -> Report:
    """Run the five jobs in order, skipping those already completed for this run.

    Jobs exchange data only through storage. A failure stops the downstream jobs; calling again
    resumes from the failed job, which is safe because each job is idempotent.
    """
    if settings.stop_after not in (None, *JOBS):
        raise SettingsError(
            f"Unknown job {settings.stop_after!r}; choose from {', '.join(JOBS)}"
        )
    progress_path = settings.folder(
        f"_progress/{in_utc(settings.run_time):%Y%m%dT%H%M%S.%f}"
    )
    database = Database(spark, settings.database).require()
    completed_jobs = folders.list_child_names(spark, progress_path)
    job_reports = {}
    for name, (job, table) in JOBS.items():
        if name in completed_jobs:
            logger.info("Skipping %s: already finished", name)
            # Without a metastore, the catalog entry is lost when the session that ran the job ends.
            if not database.has(table):
                registration.register(database, table, settings.folder(table))
        else:
            job_reports[name] = job(spark, settings)
            folders.create_file_atomically(
                spark, progress_path, name, json.dumps(asdict(job_reports[name]))
            )
        if name == settings.stop_after:
            break
    return Report(job_reports)


def _ingest(
    spark: SparkSession, settings: Settings, feed: Feed, source: Input
) -> ingest.Report:
    job_settings = ingest.DeliverySettings(
        feed=feed.name,
        source=source,
        target_path=settings.cleaned(feed, source).path,
        database=settings.database,
        run_time=settings.run_time,
    )
    return ingest.ingest_deliveries(spark, job_settings)


def _ingest_customers(spark: SparkSession, settings: Settings) -> ingest.Report:
    return _ingest(spark, settings, CUSTOMER, settings.customers)


def _ingest_orders(spark: SparkSession, settings: Settings) -> ingest.Report:
    return _ingest(spark, settings, ORDER, settings.orders)


def _load_history(spark: SparkSession, settings: Settings) -> order_summary.Report:
    job_settings = order_summary.Settings(
        customers=settings.cleaned(CUSTOMER, settings.customers),
        orders=settings.cleaned(ORDER, settings.orders),
        history_path=settings.folder(order_summary.TABLE),
        quarantine_path=settings.folder("quarantine"),
        database=settings.database,
        run_time=settings.run_time,
    )
    report = order_summary.run(spark, job_settings)
    customers = current_customers(
        job_settings.customers.read_drops(spark, CUSTOMER, settings.run_time)
    )
    snapshot = customer_changes.snapshot_table(
        spark, settings.folder("customer_snapshot")
    )
    customer_changes.refresh_snapshot(snapshot, customers, settings.run_time)
    return report


def _apply_customer_changes(
    spark: SparkSession, settings: Settings
) -> customer_changes.Report:
    job_settings = customer_changes.Settings(
        customers=settings.customer_changes,
        orders=settings.cleaned(ORDER, settings.orders),
        snapshot_path=settings.folder("customer_snapshot"),
        history_path=settings.folder(order_summary.TABLE),
        database=settings.database,
        # These versions supersede the ones just loaded, so they need a later start time.
        run_time=settings.run_time + timedelta(seconds=1),
    )
    return customer_changes.run(spark, job_settings)


def _publish_spend(spark: SparkSession, settings: Settings) -> customer_spend.Report:
    job_settings = customer_spend.Settings(
        database=settings.database,
        target_path=settings.folder(customer_spend.TABLE),
        findings_path=settings.folder("spend_findings"),
        run_time=settings.run_time,
    )
    return customer_spend.run(spark, job_settings)


# Job name -> (job function, output table), in execution order.
JOBS = {
    "customer_ingest": (_ingest_customers, "cleaned_customer"),
    "order_ingest": (_ingest_orders, "cleaned_order"),
    "history_load": (_load_history, order_summary.TABLE),
    "customer_changes": (_apply_customer_changes, order_summary.TABLE),
    "spend": (_publish_spend, customer_spend.TABLE),
}
