"""Queries that write, upsert and register tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics.reconciliation import compute_upsert_outcomes
from ordermill.analytics.revenue import CURRENT_ORDERS_QUERY, REGION_REVENUE_QUERY
from ordermill.functions.dates import instant
from ordermill.functions.money import line_amount, total
from ordermill.operators import enrichment
from ordermill.operators.cleaning import clean
from ordermill.operators.spend import aggregate_spend
from ordermill.plans import (
    current_orders,
    export,
    order_summary,
    orders_by_day,
    registration,
)
from ordermill.plans.customer_spend import spend_rows
from ordermill.queries.common import (
    RUN_TIME,
    SECOND_QUARTER,
    create_temp_database,
    split_at,
)
from ordermill.schemas import ORDER, SUMMARY_KEY
from ordermill.session import run_concurrently
from ordermill.sources.files import write_rows
from ordermill.sources.folders import ScratchStorage, new_temp_path, temporary_scratch
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.keyed_table import UpsertTable
from ordermill.sources.tables import read_table, table_path

_JUNE = datetime(2024, 6, 1, tzinfo=UTC)


def orders_partitioned_by_date(
    spark: SparkSession, data_dir: str, second_load_from: datetime = _JUNE
) -> DataFrame:
    """Populate the date-partitioned order table in two loads and return totals per partition."""
    path = new_temp_path(spark, "orders-by-day")
    for batch in split_at(read_table(spark, data_dir, "order_drops"), second_load_from):
        orders_by_day.add(batch, path)
    return (
        orders_by_day.read_table(spark, path)
        .groupBy("order_day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("first_loaded_at") >= second_load_from).alias(
                "added_rows"
            ),
            total(line_amount()).alias("total_amount"),
        )
    )


def catalog_registration(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write and register the four published tables, and return their catalog metadata."""
    temp_dir = new_temp_path(spark, "published")
    database = create_temp_database(spark, temp_dir)
    history = read_table(spark, data_dir, "order_summary")
    orders = clean(
        read_table(spark, data_dir, "order_drops").select(*ORDER.columns)
    ).distinct()
    tables = {
        "cleaned_customer": read_table(spark, data_dir, "customer_snapshot"),
        "cleaned_order": orders.withColumn("process_date", instant(run_time)),
        "order_summary": history,
        "customer_spend": spend_rows(aggregate_spend(history), run_time),
    }

    def publish_table(name: str) -> DataFrame:
        write_rows(tables[name], f"{temp_dir}/{name}")
        database.register(name, f"{temp_dir}/{name}")
        return database.describe(name)

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(publish_table, name) for name in tables]),
    )


def catalog_sql_region_revenue(
    spark: SparkSession, data_dir: str, question: str = REGION_REVENUE_QUERY
) -> DataFrame:
    """Register customer_snapshot and order_summary, and run a SQL query against them."""
    database = create_temp_database(spark, new_temp_path(spark, "analyst"))
    for name in ("customer_snapshot", "order_summary"):
        database.register(name, table_path(data_dir, name))
    return database.ask(question)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer batches into the snapshot out of order; the latest record per key is still kept."""
    table = UpsertTable(
        spark, new_temp_path(spark, "customers"), key=["cust_id"], ordering="op_ts"
    )
    snapshot = read_table(spark, data_dir, "customer_snapshot")
    table.update(snapshot.withColumnRenamed("process_date", "op_ts"))
    for batch in reversed(
        split_at(read_table(spark, data_dir, "customer_drops"), SECOND_QUARTER)
    ):
        table.update(clean(batch).withColumnRenamed("loaded_at", "op_ts"))
    return table.read()


def order_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders by order_id and count the inserted, updated, unchanged and discarded rows per batch."""
    raw_orders = read_table(spark, data_dir, "order_drops")
    table = UpsertTable(
        spark, new_temp_path(spark, "orders"), key=["order_id"], ordering="loaded_at"
    )
    table.update(clean(raw_orders))
    return compute_upsert_outcomes(raw_orders, table.key)


def partitioned_order_upsert(
    spark: SparkSession, data_dir: str, second_load_from: datetime = _JUNE
) -> DataFrame:
    """Upsert date-partitioned orders and their history in two loads, and count versions per order."""
    temp_dir = new_temp_path(spark, "current-orders")
    settings = current_orders.TableSettings(
        table_path=f"{temp_dir}/orders",
        history_path=f"{temp_dir}/history",
        run_time=RUN_TIME,
        partition_column="order_day",
    )
    first_batch, second_batch = split_at(
        read_table(spark, data_dir, "order_drops"), second_load_from
    )
    current_orders.load(first_batch, replace(settings, run_time=second_load_from))
    current_orders.load(second_batch, settings)
    versions = settings.history(spark).read().groupBy("order_id")
    versions = versions.agg(
        F.count("*").alias("version_count"),
        F.min_by("order_day", "start_date").alias("first_order_day"),
    )
    return settings.table(spark).read().join(versions, "order_id")


def upserted_tables_sql(
    spark: SparkSession, data_dir: str, question: str = CURRENT_ORDERS_QUERY
) -> DataFrame:
    """Upsert customers and orders in two stages; after each, register and query them in a new session."""
    temp_dir = new_temp_path(spark, "upserted")
    database = create_temp_database(spark, temp_dir)
    scratch = ScratchStorage(spark, "answers")
    results = []
    sources = {
        "customers": ("customer_drops", "cust_id"),
        "orders": ("order_drops", "order_id"),
    }

    def upsert_batch(name: str, batch_index: int) -> None:
        source, key = sources[name]
        batch = split_at(read_table(spark, data_dir, source), SECOND_QUARTER)[
            batch_index
        ]
        UpsertTable(spark, f"{temp_dir}/{name}", [key], "loaded_at").update(
            clean(batch)
        )

    for batch_index, stage in enumerate(("first", "second")):
        run_concurrently(
            spark, *(partial(upsert_batch, name, batch_index) for name in sources)
        )
        session_db = replace(database, spark=spark.newSession())
        for name in sources:
            registration.register(session_db, name, f"{temp_dir}/{name}")
        results.append(
            scratch.keep(
                session_db.ask(question).select(F.lit(stage).alias("stage"), "*")
            )
        )
    return reduce(DataFrame.union, results)


def stored_table_export(
    spark: SparkSession,
    data_dir: str,
    history_format: str = "csv",
    customers_format: str = "json",
) -> DataFrame:
    """Load the history and customer upsert tables twice, export both, and return the exported rows."""
    temp_dir = new_temp_path(spark, "stored-export")
    history = HistoryTable(spark, f"{temp_dir}/history", SUMMARY_KEY)
    customer_table = UpsertTable(spark, f"{temp_dir}/customers", ["cust_id"], "op_ts")
    full_load = [
        read_table(spark, data_dir, name) for name in ("customer_drops", "order_drops")
    ]
    first_load = [split_at(df, SECOND_QUARTER)[0] for df in full_load]
    for run_time, (raw_customers, raw_orders) in (
        (SECOND_QUARTER, first_load),
        (RUN_TIME, full_load),
    ):
        with temporary_scratch(spark) as scratch:
            customers = scratch.keep(enrichment.current_customers(raw_customers))
            base, order_plan = history.latest(), enrichment.plan_order_lanes(raw_orders)
            reload_plan = order_summary.plan_reload_partitioning(
                history, base, order_plan, raw_orders, customers
            )
            partition_plan = reload_plan or order_plan
            orders = enrichment.current_orders(raw_orders, partition_plan)
            incoming = enrichment.build_order_summary(
                customers, orders, partition_plan, keep_lane=bool(reload_plan)
            )
            run_concurrently(
                spark,
                partial(
                    order_summary.merge,
                    history,
                    base,
                    incoming,
                    run_time,
                    lanes=reload_plan,
                ),
                partial(
                    customer_table.update,
                    customers.withColumnRenamed("loaded_at", "op_ts"),
                    one_per_key=True,
                ),
            )

    def export_table(name: str, file_format: str) -> DataFrame:
        settings = export.Settings(
            source_path=f"{temp_dir}/{name}",
            target_path=f"{temp_dir}/exports/{name}",
            target_format=file_format,
        )
        return export.run(spark, settings).select(F.lit(name).alias("table_name"), "*")

    exported_history, exported_customers = run_concurrently(
        spark,
        partial(export_table, "history", history_format),
        partial(export_table, "customers", customers_format),
    )
    return exported_history.unionByName(exported_customers, allowMissingColumns=True)
