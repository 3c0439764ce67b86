"""The cleaning job: clean customers and orders, upsert both, and publish spend per order."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from ordermill.errors import SourceError
from ordermill.functions.text import NULL_MARKERS
from ordermill.operators.cleaning import (
    CleaningCounts,
    select_clean_rows,
    count_and_classify_rows,
)
from ordermill.operators.spend import compute_order_totals
from ordermill.operators.versioning import open_versions
from ordermill.schemas import CUSTOMER, ORDER, Feed
from ordermill.session import run_concurrently
from ordermill.sources.catalog import publish
from ordermill.sources.files import Input, failing_as, write_rows
from ordermill.sources.folders import require_disjoint_paths, temporary_scratch
from ordermill.sources.keyed_table import UpsertTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Settings for the cleaning job.

    The job performs no joins, so it also accepts order files without a CustId column.
    If `database` is set, the upsert tables are registered as current_customer and current_order.
    """

    job_name: str
    customers: Input
    orders: Input
    customer_table_path: str
    order_table_path: str
    order_totals_path: str
    run_time: datetime
    markers: Sequence[str] = NULL_MARKERS
    orders_have_cust_id: bool = True
    database: str | None = None


@dataclass(frozen=True)
class Report:
    customers: CleaningCounts
    orders: CleaningCounts
    aggregate_rows: int


def keyed_table(spark: SparkSession, path: str, feed: Feed) -> UpsertTable:
    """Return the feed's upsert table, which keeps the row with the latest op_ts for each key."""
    return UpsertTable(spark, path, [feed.key], ordering="op_ts")


def run(spark: SparkSession, settings: Settings) -> Report:
    """Clean customers and orders, upsert both tables, and overwrite the spend per order.

    Each input is parsed once. After a rerun, every output still has one row per key.
    """
    output_paths = [
        settings.customer_table_path,
        settings.order_table_path,
        settings.order_totals_path,
    ]
    require_disjoint_paths(
        spark, settings.customers.path, settings.orders.path, *output_paths
    )
    order_feed = ORDER if settings.orders_have_cust_id else ORDER.without("cust_id")

    def read_and_clean(source: Input, feed: Feed) -> tuple[DataFrame, CleaningCounts]:
        observation = Observation()
        classified_df = count_and_classify_rows(
            source.read(spark, feed).select(*feed.columns), settings.markers
        )
        with failing_as(SourceError, f"Cannot read {source.path}"):
            clean_df = scratch.keep(select_clean_rows(classified_df, observation))
        return clean_df, CleaningCounts(**observation.get)

    def upsert(df: DataFrame, path: str, feed: Feed) -> None:
        table = keyed_table(spark, path, feed)
        table.update(open_versions(df, settings.run_time))
        publish(spark, settings.database, f"current_{feed.name}", table)

    with temporary_scratch(spark) as scratch:
        (customers, customer_counts), (orders, order_counts) = run_concurrently(
            spark,
            lambda: read_and_clean(settings.customers, CUSTOMER),
            lambda: read_and_clean(settings.orders, order_feed),
        )
        aggregate_count, *_ = run_concurrently(
            spark,
            lambda: write_rows(
                compute_order_totals(orders), settings.order_totals_path
            ),
            lambda: upsert(customers, settings.customer_table_path, CUSTOMER),
            lambda: upsert(orders, settings.order_table_path, ORDER),
        )
    report = Report(customer_counts, order_counts, aggregate_count)
    logger.info("%s: %s", settings.job_name, report)
    return report
