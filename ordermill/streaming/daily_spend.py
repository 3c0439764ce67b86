"""Incrementally update daily spend per customer as orders, resends and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import newest_first_sort_key
from ordermill.functions.money import line_amount
from ordermill.operators.cleaning import clean
from ordermill.operators.enrichment import current_orders
from ordermill.schemas import ORDER_DETAILS, ORDER_DROP, SUMMARY_KEY, TOTAL
from ordermill.sources.catalog import publish
from ordermill.sources.folders import temporary_scratch
from ordermill.sources.keyed_table import TotalsTable, UpsertTable
from ordermill.streaming import runtime
from ordermill.streaming.runtime import MicroBatch, StreamSettings


def find_replacements(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert, with the previous version (if any) in `replaced`."""
    sort_key = F.struct(newest_first_sort_key("loaded_at").alias("age"), *ORDER_DETAILS)
    existing = current.select(*SUMMARY_KEY, sort_key.alias("replaced"))
    joined = incoming.join(existing, SUMMARY_KEY, "left").select(
        *incoming.columns, "replaced"
    )
    return joined.filter(F.isnull("replaced") | (sort_key < F.col("replaced")))


def compute_daily_deltas(upserts: DataFrame) -> DataFrame:
    """Return signed deltas that add the upserted rows to daily totals and retract the replaced rows."""
    retractions = upserts.filter("replaced IS NOT NULL").select("cust_id", "replaced.*")

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        amount = (line_amount() * sign).cast(TOTAL).alias("total_amount")
        return df.select(
            "cust_id", "order_date", F.lit(sign).alias("order_count"), amount
        )

    return to_deltas(upserts, 1).union(to_deltas(retractions, -1))


def run(spark: SparkSession, settings: StreamSettings) -> None:
    """Apply each batch's net change to the spend table. Late data is always accepted."""
    # A batch spans all customers but mostly recent orders, so only order_id can prune the scan.
    orders_table = UpsertTable(
        spark, settings.folder("current_order"), ["order_id", "cust_id"], "loaded_at"
    )
    spend = spend_table(spark, settings)

    def on_batch(batch: MicroBatch) -> None:
        base = orders_table.log.latest()
        if batch.is_in(base):
            return
        incoming = current_orders(batch.rows)
        existing = (
            orders_table.read(base, keys=clean(batch.rows))
            if base.version
            else incoming.limit(0)
        )
        with temporary_scratch(spark) as scratch:
            upserts = scratch.keep(find_replacements(incoming, existing))
            # Commit spend first: a retry can only recompute the deltas while the old rows are still current.
            batch.update(compute_daily_deltas(upserts), spend)
            publish(spark, settings.database, "daily_spend", spend)
            batch.update(upserts.drop("replaced"), orders_table, one_per_key=True)

    stream = runtime.read_feed_stream(spark, settings.inbox, ORDER_DROP, settings)
    runtime.await_queries(runtime.start(stream, settings, "daily_spend", on_batch))


def spend_table(spark: SparkSession, settings: StreamSettings) -> TotalsTable:
    key = ["cust_id", "order_date"]
    totals = {"total_amount": "sum"}
    return TotalsTable(
        spark, settings.folder("daily_spend"), key, "order_count", totals
    )
