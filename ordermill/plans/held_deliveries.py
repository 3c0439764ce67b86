"""Load daily deliveries that pass the data quality gate, and release held ones once corrected.

Every output is partitioned by delivery, writes overwrite those partitions, and delivery statuses are
committed last. A failed or repeated run therefore never loads the same data twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import SourceError
from ordermill.operators.corrections import corrected
from ordermill.operators.joins import splittable_join
from ordermill.operators.validation import entry_rules, validate_and_deduplicate
from ordermill.plans.delivery_gate import evaluate_deliveries
from ordermill.schemas import CUSTOMER_MASTER, ORDER_ENTRIES, Feed
from ordermill.session import run_concurrently
from ordermill.sources.files import (
    MULTILINE_CSV,
    Input,
    failing_as,
    read_rows,
    write_partitioned,
)
from ordermill.sources.folders import (
    ScratchStorage,
    require_disjoint_paths,
    temporary_scratch,
)
from ordermill.sources.keyed_table import UpsertTable

logger = logging.getLogger(__name__)

_DAY = ["received_on"]


@dataclass(frozen=True, kw_only=True)
class GateSettings:
    """Output paths and error threshold for the data quality gate.

    A delivery is the set of rows from one input with the same received_on date. `target_path`
    contains the loaded, held and verdicts subdirectories.
    """

    target_path: str
    customer_reject_path: str
    order_reject_path: str
    max_error_percentage: float = 10

    def folder(self, output: str, feed: Feed) -> str:
        return f"{self.target_path}/{output}/{feed.name}"

    def reject_path(self, feed: Feed) -> str:
        return (
            self.customer_reject_path
            if feed == CUSTOMER_MASTER
            else self.order_reject_path
        )

    def verdicts(self, spark: SparkSession) -> UpsertTable:
        """Return the status table, with one row per delivery.

        Each row has total_rows, errors_before, errors_after and a status of passed, released or held.
        """
        return UpsertTable(
            spark,
            f"{self.target_path}/verdicts",
            ["entity", *_DAY],
            "received_on",
            max_parts=1,
        )


@dataclass(frozen=True, kw_only=True)
class ReceiveSettings(GateSettings):
    customers: Input
    orders: Input


@dataclass(frozen=True, kw_only=True)
class ReleaseSettings(GateSettings):
    customer_corrections: Input
    order_corrections: Input


@dataclass(frozen=True)
class Report:
    """All held deliveries, as (entity, received_on, error percentage) tuples."""

    held: Sequence[tuple]


def receive(spark: SparkSession, settings: ReceiveSettings) -> Report:
    """Load valid, deduplicated rows from deliveries within the error threshold; hold the rest in full."""
    output_paths = (
        settings.target_path,
        settings.customer_reject_path,
        settings.order_reject_path,
    )
    require_disjoint_paths(
        spark, settings.customers.path, settings.orders.path, *output_paths
    )

    def process_feed(source: Input, feed: Feed) -> DataFrame:
        with failing_as(SourceError, f"Cannot read {feed.name}"):
            rows, null_date_count = scratch.keep_and_count(
                source.read(spark, feed.dated()), F.isnull("received_on")
            )
        if null_date_count:
            raise SourceError(
                f"{null_date_count} {feed.name} in {source.path} have no readable received_on"
            )
        gate_results = _load_passing_deliveries(rows, feed, settings, scratch)
        write_partitioned(
            _filter_by_days(rows, gate_results.filter("NOT passed")),
            settings.folder("held", feed),
            _DAY,
        )
        return _build_verdicts(gate_results, F.col("errors"), F.lit(None), "passed")

    with temporary_scratch(spark) as scratch:
        status_dfs = run_concurrently(
            spark,
            lambda: process_feed(settings.customers, CUSTOMER_MASTER),
            lambda: process_feed(settings.orders, ORDER_ENTRIES),
        )
        return _conclude(status_dfs, settings)


def release(spark: SparkSession, settings: ReleaseSettings) -> Report:
    """Correct the invalid rows of held deliveries, revalidate, and load the deliveries that now pass."""
    held_df = settings.verdicts(spark).read().filter("status = 'held'")

    def reprocess_feed(corrections: Input, feed: Feed) -> DataFrame:
        held_days = scratch.keep(
            held_df.filter(F.col("entity") == feed.name).select(*_DAY, "errors_before")
        )
        rows = _filter_by_days(
            read_rows(spark, settings.folder("held", feed), schema=feed.dated().schema),
            held_days,
        )
        with failing_as(SourceError, f"Cannot correct the held {feed.name}"):
            rows = scratch.keep(
                corrected(rows, corrections.read(spark, feed.corrections()), feed)
            )
        gate_results = _load_passing_deliveries(rows, feed, settings, scratch).join(
            held_days, _DAY
        )
        return _build_verdicts(
            gate_results, F.col("errors_before"), F.col("errors"), "released"
        )

    with temporary_scratch(spark) as scratch:
        status_dfs = run_concurrently(
            spark,
            lambda: reprocess_feed(settings.customer_corrections, CUSTOMER_MASTER),
            lambda: reprocess_feed(settings.order_corrections, ORDER_ENTRIES),
        )
        return _conclude(status_dfs, settings)


def _filter_by_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    return splittable_join(rows, days.select(*_DAY), _DAY, "left_semi").select(
        *rows.columns
    )


def _load_passing_deliveries(
    rows: DataFrame, feed: Feed, settings: GateSettings, scratch: ScratchStorage
) -> DataFrame:
    """Evaluate the deliveries, and write the accepted and rejected rows of those that pass."""
    gate_results = scratch.keep(
        evaluate_deliveries(rows, feed, settings.max_error_percentage)
    )
    validation_result = validate_and_deduplicate(
        _filter_by_days(rows, gate_results.filter("passed")),
        entry_rules(feed),
        feed.key,
        scratch,
        within=_DAY,
    )
    run_concurrently(
        scratch.spark,
        lambda: write_partitioned(
            validation_result.accepted, settings.folder("loaded", feed), _DAY
        ),
        lambda: write_partitioned(
            validation_result.rejected,
            settings.reject_path(feed),
            _DAY,
            "csv",
            options=MULTILINE_CSV,
        ),
    )
    return gate_results.withColumn(
        "errors", F.col("invalid_rows") + F.col("duplicate_rows")
    )


def _build_verdicts(
    gate_results: DataFrame, before: Column, after: Column, success_status: str
) -> DataFrame:
    status = F.when(F.col("passed"), success_status).otherwise("held").alias("status")
    error_columns = before.alias("errors_before"), after.cast("long").alias(
        "errors_after"
    )
    return gate_results.select("entity", *_DAY, "total_rows", *error_columns, status)


def _conclude(status_dfs: Sequence[DataFrame], settings: GateSettings) -> Report:
    table = settings.verdicts(status_dfs[0].sparkSession)
    held_df = table.read(table.update(status_dfs[0].union(status_dfs[1]))).filter(
        "status = 'held'"
    )
    error_percentage = (
        F.coalesce("errors_after", "errors_before") * 100 / F.col("total_rows")
    )
    deliveries = sorted(
        map(tuple, held_df.select("entity", *_DAY, error_percentage).collect())
    )
    for delivery in deliveries:
        logger.warning("Holding the %s of %s: %.2f%% errors", *delivery)
    return Report(deliveries)
