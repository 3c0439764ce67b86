"""Default dates and setup helpers shared by the queries."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import ORDER_SUMMARY, SUMMARY_KEY
from ordermill.sources.catalog import Database
from ordermill.sources.files import Input
from ordermill.sources.folders import unique_name
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.tables import table_path

RUN_DATE = date(2024, 6, 30)
RUN_TIME = datetime(2024, 7, 1, tzinfo=UTC)
SECOND_QUARTER = datetime(2024, 4, 1, tzinfo=UTC)


def create_temp_database(spark: SparkSession, work_dir: str) -> Database:
    return Database(spark, f"ordermill_{unique_name()}").create(f"{work_dir}/database")


def drops_input(data_dir: str, table: str) -> Input:
    return Input(table_path(data_dir, table), "parquet", timestamped=True)


def correction_inputs(data_dir: str) -> dict[str, Input]:
    tables = ("customer_corrections", "order_corrections")
    return {table: Input(table_path(data_dir, table), "parquet") for table in tables}


def clone_order_summary(spark: SparkSession, data_dir: str, path: str) -> HistoryTable:
    """Shallow-clone order_summary from `data_dir` into a history table at `path`, leaving the source unchanged."""
    history = HistoryTable(spark, path, SUMMARY_KEY)
    return history.adopt(table_path(data_dir, "order_summary"), ORDER_SUMMARY)


def split_at(df: DataFrame, cutoff: date, column: str = "loaded_at") -> list[DataFrame]:
    """Split `df` into rows before `cutoff` and rows at or after it."""
    return [df.filter(F.col(column) < cutoff), df.filter(F.col(column) >= cutoff)]
