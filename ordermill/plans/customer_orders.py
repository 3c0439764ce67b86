"""The daily customer-order job: validate, quarantine, derive names, join, count and load."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ordermill.errors import ErrorRateExceeded, SourceError
from ordermill.functions.logic import exceeds_percentage
from ordermill.operators.enrichment import customer_orders
from ordermill.operators.validation import (
    ValidationResult,
    ValidationCounts,
    entry_rules,
    validate_and_deduplicate,
)
from ordermill.schemas import (
    CUSTOMER_MASTER,
    ID,
    ORDER_ENTRIES,
    TEXT,
    Feed,
    extend_schema,
)
from ordermill.session import run_concurrently
from ordermill.sources.files import (
    Input,
    Options,
    failing_as,
    read_rows,
    write_day_partition,
)
from ordermill.sources.folders import ScratchStorage, temporary_scratch
from ordermill.sources.quarantine import Quarantine

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class LoadSettings:
    """Output paths and load options for a single run.

    If the reject rate of either input exceeds `max_error_percentage`, its rejects are quarantined
    but nothing is loaded. `reject_paths` overrides the quarantine directory per feed. If
    `replay_path` is set, accepted rows are stored there for replaying corrections.
    """

    target_path: str
    quarantine_path: str
    run_date: date
    target_format: str = "parquet"
    quarantine_format: str = "csv"
    partition_column: str = "processed_date"
    write_mode: str = "overwrite"
    write_options: Options = field(default_factory=dict)
    validate: bool = True
    remove_duplicates: bool = True
    max_error_percentage: float | None = None
    reject_paths: Mapping[str, str] = field(default_factory=dict)
    replay_path: str | None = None

    def quarantine(self, feed: Feed) -> Quarantine:
        path = self.reject_paths.get(feed.name, f"{self.quarantine_path}/{feed.name}")
        return Quarantine(path, self.quarantine_format)

    def replay_folder(self, table: str, feed: Feed) -> str:
        return f"{self.replay_path}/{table}/{feed.name}"


@dataclass(frozen=True, kw_only=True)
class Settings(LoadSettings):
    customers: Input
    orders: Input


@dataclass(frozen=True)
class Report:
    customers: ValidationCounts
    orders: ValidationCounts
    joined_rows: int
    loaded_rows: int


def run(spark: SparkSession, settings: Settings) -> Report:
    """Read both inputs with their declared schemas and load one run date."""
    customers = settings.customers.read(spark, CUSTOMER_MASTER)
    return load(customers, settings.orders.read(spark, ORDER_ENTRIES), settings)


def load(customers: DataFrame, orders: DataFrame, settings: LoadSettings) -> Report:
    """Load one run date. A rerun overwrites that date in both the table and the quarantine."""
    spark = customers.sparkSession
    with temporary_scratch(spark) as scratch:
        customer_result, order_result = run_concurrently(
            spark,
            lambda: validate_input(customers, CUSTOMER_MASTER, settings, scratch),
            lambda: validate_input(orders, ORDER_ENTRIES, settings, scratch),
        )
        joined_count = write_run(
            customer_result.accepted,
            order_result.accepted,
            settings,
            settings.write_mode,
        )
    loaded_count = _read_run(spark, settings).count() if joined_count else 0
    report = Report(
        customer_result.counts, order_result.counts, joined_count, loaded_count
    )
    logger.info("Customer orders of %s: %s", settings.run_date, report)
    return report


def write_run(
    customers: DataFrame, orders: DataFrame, settings: LoadSettings, mode: str
) -> int:
    """Join and count accepted rows, and write them to the run date's partition."""
    return write_day_partition(
        customer_orders(customers, orders),
        settings.target_path,
        settings.partition_column,
        settings.run_date,
        settings.target_format,
        mode,
        settings.write_options,
    )


def validate_input(
    df: DataFrame, feed: Feed, settings: LoadSettings, scratch: ScratchStorage
) -> ValidationResult:
    """Validate one input, quarantine rejected rows and enforce the error threshold."""
    rules = entry_rules(feed) if settings.validate else {}
    unique_key = feed.key if settings.remove_duplicates else None
    with failing_as(SourceError, f"Cannot read {feed.name}"):
        result = validate_and_deduplicate(
            df.select(*feed.columns), rules, unique_key, scratch
        )
    rejected_count = settings.quarantine(feed).store(result.rejected, settings.run_date)

    read_count = result.counts.read_rows
    threshold = settings.max_error_percentage
    if threshold is not None and exceeds_percentage(
        rejected_count, read_count, threshold
    ):
        raise ErrorRateExceeded(
            f"{rejected_count} of {read_count} {feed.name} were rejected, over {threshold}%"
        )
    if settings.replay_path:
        original_df = result.accepted.withColumn("correction_id", F.lit(None).cast(ID))
        write_day_partition(
            original_df,
            settings.replay_folder("accepted", feed),
            "run_date",
            settings.run_date,
        )
    return result


def backfill_runs(
    customers: DataFrame,
    orders: DataFrame,
    run_dates: Sequence[date],
    settings: LoadSettings,
) -> list[Report]:
    """Backfill several run dates, each from the rows with received_on on or before that date.

    The runs write to separate partitions, so they execute concurrently.
    """

    def load_as_of(run_date: date) -> Report:
        is_received = F.col("received_on") <= run_date
        return load(
            customers.filter(is_received),
            orders.filter(is_received),
            replace(settings, run_date=run_date),
        )

    tasks = [partial(load_as_of, run_date) for run_date in dict.fromkeys(run_dates)]
    return run_concurrently(customers.sparkSession, *tasks)


_RUN_SCHEMA = extend_schema(
    CUSTOMER_MASTER.schema, full_name=TEXT, oid=ID, oname=TEXT, order_count=ID
)


def read_table(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    """Read all run date partitions of the target table."""
    schema = extend_schema(_RUN_SCHEMA, **{settings.partition_column: DateType()})
    return _read(spark, settings.target_path, schema, settings)


def _read_run(spark: SparkSession, settings: LoadSettings) -> DataFrame:
    partition_path = (
        f"{settings.target_path}/{settings.partition_column}={settings.run_date}"
    )
    return _read(spark, partition_path, _RUN_SCHEMA, settings)


def _read(
    spark: SparkSession, path: str, schema: StructType, settings: LoadSettings
) -> DataFrame:
    return read_rows(
        spark, path, settings.target_format, schema, settings.write_options
    )
