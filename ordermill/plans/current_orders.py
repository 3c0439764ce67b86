"""Maintain the current orders table and its history, optionally partitioned by order date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.cleaning import clean
from ordermill.operators.enrichment import with_partition_column
from ordermill.operators.picking import latest_per_key
from ordermill.plans import order_summary
from ordermill.schemas import ORDER
from ordermill.session import run_concurrently
from ordermill.sources.files import Input
from ordermill.sources.folders import require_disjoint_paths, temporary_scratch
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.keyed_table import UpsertTable


@dataclass(frozen=True, kw_only=True)
class TableSettings:
    """Set `partition_column` to order_day to partition both tables by the actual order date."""

    table_path: str
    history_path: str
    run_time: datetime
    partition_column: str | None = None

    def table(self, spark: SparkSession) -> UpsertTable:
        return UpsertTable(
            spark,
            self.table_path,
            [ORDER.key],
            "op_ts",
            partition_column=self.partition_column,
        )

    def history(self, spark: SparkSession) -> HistoryTable:
        return HistoryTable(
            spark, self.history_path, [ORDER.key], self.partition_column
        )


@dataclass(frozen=True, kw_only=True)
class Settings(TableSettings):
    orders: Input


def run(spark: SparkSession, settings: Settings) -> order_summary.Report:
    """Upsert each order's latest clean row, and add a history version if it is new or changed."""
    return load(settings.orders.read_drops(spark, ORDER, settings.run_time), settings)


def load(raw_orders: DataFrame, settings: TableSettings) -> order_summary.Report:
    """Load orders into both tables with one commit per table. The load is idempotent."""
    spark = raw_orders.sparkSession
    require_disjoint_paths(spark, settings.table_path, settings.history_path)
    table = settings.table(spark)
    history = settings.history(spark)
    with temporary_scratch(spark) as scratch:
        latest_df = scratch.keep(latest_per_key(clean(raw_orders), [ORDER.key]))
        updates = with_partition_column(
            latest_df.withColumnRenamed("loaded_at", "op_ts"), settings.partition_column
        )
        report, _ = run_concurrently(
            spark,
            lambda: order_summary.merge(
                history,
                history.latest(),
                latest_df.drop("loaded_at"),
                settings.run_time,
            ),
            lambda: table.update(updates, one_per_key=True),
        )
    return report
