"""Queries for uploaded CSV files and file exchange with other systems."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics.deliveries import find_duplicate_files
from ordermill.analytics.reconciliation import compute_control_totals
from ordermill.operators import uploads
from ordermill.plans.export import FORMATS, export
from ordermill.plans.ingest import UploadSettings, ingest_landing, write_file_report
from ordermill.queries.common import RUN_TIME, create_temp_database
from ordermill.schemas import CUSTOMER, ORDER, Feed
from ordermill.session import run_concurrently
from ordermill.sources.folders import ScratchStorage, new_temp_path
from ordermill.sources.tables import read_landing, read_table, table_path


def landing_file_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each uploaded file's name, header and records. If `strict`, fail on an invalid CSV file."""
    report, _ = write_file_report(
        read_landing(spark, data_dir), new_temp_path(spark, "file-report"), strict
    )
    return report.select(
        "file_id", "feed", "status", "record_count", "wrong_width_records"
    )


def _ingest(
    spark: SparkSession, data_dir: str, feed: Feed, run_time: datetime
) -> DataFrame:
    base_dir = new_temp_path(spark, "ingest")
    database = create_temp_database(spark, base_dir)
    settings = UploadSettings(
        feed=feed.name,
        source_path=table_path(data_dir, "landing_files"),
        target_path=f"{base_dir}/cleaned",
        file_report_path=f"{base_dir}/file_report",
        database=database.name,
        run_time=run_time,
    )
    ingest_landing(read_landing(spark, data_dir), settings)
    return database.table(settings.table)


def customer_ingest_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate and clean the customer uploads and return the registered table."""
    return _ingest(spark, data_dir, CUSTOMER, run_time)


def order_ingest_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Validate, cast and clean the order uploads and return the registered table."""
    return _ingest(spark, data_dir, ORDER, run_time)


def order_csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order files by column position, setting invalid values to null and keeping malformed lines."""
    landing = read_landing(spark, data_dir)
    return uploads.parse_by_position(
        landing.records(landing.csv_files(ORDER)), ORDER.schema
    )


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order files by header name to handle reordered, added or missing columns."""
    records = uploads.parse_by_header(
        read_landing(spark, data_dir), ORDER, ScratchStorage(spark, "layouts")
    )
    return records.withColumnsRenamed(
        {"price_per_unit": "price_text", "qty": "qty_text"}
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from its content to detect schema drift."""
    return uploads.infer_column_types(read_landing(spark, data_dir))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates of earlier uploads, whose records would be ingested twice."""
    return find_duplicate_files(read_landing(spark, data_dir))


def order_format_exchange(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = FORMATS,
    mode: str = "overwrite",
) -> DataFrame:
    """Export `order_drops` in each format, read it back and compute control totals."""
    orders = read_table(spark, data_dir, "order_drops")
    base_dir = new_temp_path(spark, "export")

    def round_trip(file_format: str) -> DataFrame:
        exported_df = export(orders, f"{base_dir}/{file_format}", file_format, mode)
        return exported_df.withColumn("file_format", F.lit(file_format))

    exported_dfs = run_concurrently(
        spark, *[partial(round_trip, file_format) for file_format in formats]
    )
    return compute_control_totals(
        reduce(DataFrame.union, exported_dfs), ["file_format", "loaded_at"]
    )
