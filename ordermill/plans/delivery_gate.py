"""Data quality gate that blocks daily deliveries over the error threshold before they are loaded."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.logic import exceeds_percentage
from ordermill.operators.validation import is_valid
from ordermill.schemas import CUSTOMER_MASTER, ORDER_ENTRIES, Feed
from ordermill.session import run_concurrently
from ordermill.sources.files import Input, read_rows, write_rows
from ordermill.sources.folders import require_disjoint_paths

logger = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Settings for the data quality gate.

    Both inputs have a received_on date as their last column. A delivery is the set of rows from
    one input with the same received_on date.
    """

    customers_path: str
    orders_path: str
    target_path: str
    verdicts_path: str
    max_error_percentage: float = 10
    source_format: str = "parquet"


@dataclass(frozen=True)
class Report:
    held_deliveries: int
    released_customers: int
    released_orders: int


def evaluate_deliveries(
    df: DataFrame, feed: Feed, max_error_percentage: float
) -> DataFrame:
    """Return a pass/fail result per delivery, counting invalid rows and duplicate keys as errors."""
    valid_key = F.when(is_valid(feed), F.col(feed.key)).alias("valid_key")
    key_counts = df.groupBy("received_on", valid_key).agg(F.count("*").alias("copies"))
    is_invalid = F.isnull("valid_key")
    row_count = F.col("copies")
    delivery_counts = key_counts.groupBy("received_on").agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(F.when(is_invalid, row_count).otherwise(0)).alias("invalid_rows"),
        F.sum(F.when(is_invalid, 0).otherwise(row_count - 1)).alias("duplicate_rows"),
    )
    error_count = F.col("invalid_rows") + F.col("duplicate_rows")
    total_count = F.col("total_rows")
    return delivery_counts.select(
        F.lit(feed.name).alias("entity"),
        "*",
        (error_count * 100 / total_count).alias("error_percentage"),
        (~exceeds_percentage(error_count, total_count, max_error_percentage)).alias(
            "passed"
        ),
    )


def run(spark: SparkSession, settings: Settings) -> Report:
    """Store each delivery's pass/fail result, and write the valid rows of those that passed."""
    source_paths = (settings.customers_path, settings.orders_path)
    threshold = settings.max_error_percentage
    require_disjoint_paths(
        spark, *source_paths, settings.target_path, settings.verdicts_path
    )
    customers, orders = (
        Input(path, settings.source_format).read(spark, feed.dated())
        for path, feed in zip(source_paths, (CUSTOMER_MASTER, ORDER_ENTRIES))
    )
    gate_results = evaluate_deliveries(customers, CUSTOMER_MASTER, threshold).union(
        evaluate_deliveries(orders, ORDER_ENTRIES, threshold)
    )
    write_rows(gate_results, settings.verdicts_path)
    gate_results = read_rows(spark, settings.verdicts_path, schema=gate_results.schema)

    def write_passing_deliveries(df: DataFrame, feed: Feed) -> int:
        passed_df = gate_results.filter(
            F.col("passed") & (F.col("entity") == feed.name)
        )
        released_df = df.filter(is_valid(feed)).join(
            passed_df, "received_on", "left_semi"
        )
        return write_rows(
            released_df.select(*df.columns), f"{settings.target_path}/{feed.name}"
        )

    def log_held_deliveries() -> int:
        held_df = gate_results.filter("NOT passed").select(
            "entity", "received_on", "error_percentage"
        )
        deliveries = held_df.collect()
        for delivery in deliveries:
            logger.warning("Held back the %s of %s: %.2f%% errors", *delivery)
        return len(deliveries)

    return Report(
        *run_concurrently(
            spark,
            log_held_deliveries,
            lambda: write_passing_deliveries(customers, CUSTOMER_MASTER),
            lambda: write_passing_deliveries(orders, ORDER_ENTRIES),
        )
    )
