"""Maintain the cleaned orders table, partitioned by order date, handling late-arriving and duplicate rows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ordermill.functions.dates import parse_iso_date
from ordermill.operators.cleaning import clean
from ordermill.schemas import TIMESTAMP, ORDER, extend_schema
from ordermill.session import limit_listing_parallelism
from ordermill.sources import folders
from ordermill.sources.files import Input, read_rows, write_partitioned

_SCHEMA = extend_schema(ORDER.schema, first_loaded_at=TIMESTAMP, order_day=DateType())


@dataclass(frozen=True, kw_only=True)
class Settings:
    orders: Input
    target_path: str
    run_time: datetime


@dataclass(frozen=True)
class Report:
    added_rows: int


def run(spark: SparkSession, settings: Settings) -> Report:
    """Append a batch of orders to the table partitioned by order date."""
    orders = settings.orders.read_drops(spark, ORDER, settings.run_time)
    return Report(add(orders, settings.target_path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    with limit_listing_parallelism(spark):
        return read_rows(spark, path, schema=_SCHEMA)


def add(orders: DataFrame, path: str) -> int:
    """Idempotently append the cleaned, deduplicated rows that are not already in the table.

    Only the partitions for the incoming dates are read, and existing files are never rewritten. Rows
    without a valid date go to the null partition.
    """
    spark = orders.sparkSession
    order_day = parse_iso_date(F.col("order_date")).alias("order_day")
    incoming = (
        clean(orders)
        .groupBy(*ORDER.columns)
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    if folders.exists(spark, path):
        # There is at most one value per calendar day, so broadcast them for dynamic partition pruning.
        incoming_days = (
            orders.select("order_date")
            .distinct()
            .select(order_day)
            .filter("year(order_day) > 0")
        )
        target_df = read_table(spark, path)
        existing = target_df.join(F.broadcast(incoming_days), "order_day", "left_semi")
        existing = existing.unionByName(target_df.filter("order_day IS NULL"))
        incoming = incoming.join(existing, ORDER.columns, "left_anti")
    return write_partitioned(
        incoming.select("*", order_day), path, ["order_day"], mode="append"
    )
