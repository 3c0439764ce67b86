"""Clean and deduplicate the order stream, regardless of how late duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.cleaning import clean
from ordermill.schemas import TIMESTAMP, ORDER, ORDER_DROP, extend_schema
from ordermill.streaming import runtime
from ordermill.streaming.runtime import MicroBatch, StreamSettings

_TABLE = "cleaned_order"


def run(spark: SparkSession, settings: StreamSettings) -> None:
    """Append cleaned, deduplicated rows to the cleaned order table."""
    orders = clean(
        runtime.read_feed_stream(spark, settings.inbox, ORDER_DROP, settings)
    )
    deduplicated = runtime.deduplicate_stream(
        orders, ORDER.columns, F.min("loaded_at").alias("first_loaded_at")
    )

    def on_batch(batch: MicroBatch) -> None:
        batch.append(batch.rows, settings.folder(_TABLE))
        runtime.register_append_table(
            spark, settings, "distinct_orders", settings.folder(_TABLE)
        )

    runtime.await_queries(
        runtime.start(deduplicated, settings, "distinct_orders", on_batch)
    )


def read_cleaned_orders(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    schema = extend_schema(ORDER.schema, first_loaded_at=TIMESTAMP)
    return runtime.read_append_table(spark, settings.folder(_TABLE), schema)
