"""Spend and revenue queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import revenue
from ordermill.operators.spend import rollup_spend, spend_findings, aggregate_spend
from ordermill.plans import customer_spend
from ordermill.queries.common import RUN_TIME, create_temp_database
from ordermill.sources.folders import new_temp_path
from ordermill.sources.tables import read_table, table_path

_DECEMBER = datetime(2023, 12, 1, tzinfo=UTC)
_NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def customer_spend_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish spend per customer name and day, and return the registered table."""
    temp_dir = new_temp_path(spark, "spend")
    database = create_temp_database(spark, temp_dir)
    settings = customer_spend.Settings(
        database=database.name,
        target_path=f"{temp_dir}/spend",
        findings_path=f"{temp_dir}/findings",
        run_time=run_time,
    )
    database.register(settings.source_table, table_path(data_dir, "order_summary"))
    customer_spend.run(spark, settings)
    return database.table(settings.table)


def spend_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend per customer name into daily, monthly and overall totals."""
    return rollup_spend(read_table(spark, data_dir, "order_summary"))


def spend_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the spend table for negative totals, missing groups and missing customers."""
    return spend_findings(aggregate_spend(read_table(spark, data_dir, "order_summary")))


def spend_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple customers, with each customer's share of the combined spend."""
    return revenue.find_name_collisions(read_table(spark, data_dir, "order_summary"))


def spend_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = _DECEMBER,
    until: datetime = _NEW_YEAR,
) -> DataFrame:
    """Store spend as of `since`, incrementally refresh it to `until`, and return the changed groups."""
    history = read_table(spark, data_dir, "order_summary")
    spend_table = customer_spend.running_spend(
        spark, new_temp_path(spark, "running-spend")
    )
    customer_spend.refresh_spend(spend_table, history, since)
    return customer_spend.refresh_spend(spend_table, history, until)


def spend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving orders and corrections changed each month's revenue after its close."""
    return revenue.compute_revenue_restatement(
        read_table(spark, data_dir, "order_summary")
    )


def month_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time order totals per region at each month end."""
    return revenue.compute_month_end_positions(
        read_table(spark, data_dir, "order_summary")
    )


def orders_with_customer_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's name and region as of the order date."""
    customers = read_table(spark, data_dir, "customer_drops")
    return revenue.attribute_orders(
        read_table(spark, data_dir, "order_drops"), customers
    )


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend for each region and month."""
    return revenue.get_top_customers(read_table(spark, data_dir, "order_summary"))
