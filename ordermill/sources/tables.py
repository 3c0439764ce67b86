"""Read the Parquet tables in a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.schemas import ID, TIMESTAMP, TEXT, extend_schema, build_schema
from ordermill.sources.files import read_rows
from ordermill.sources.landing import Landing

TABLE_SCHEMAS = {
    "customer_master": schemas.CUSTOMER_MASTER.dated().schema,
    "order_entries": schemas.ORDER_ENTRIES.dated().schema,
    "customer_drops": schemas.CUSTOMER_DROP.schema,
    "order_drops": schemas.ORDER_DROP.schema,
    "customer_snapshot": extend_schema(schemas.CUSTOMER.schema, process_date=TIMESTAMP),
    "order_summary": schemas.ORDER_SUMMARY,
    "landing_files": build_schema(
        file_id=ID, feed=TEXT, file_name=TEXT, arrived_at=TIMESTAMP
    ),
    "landing_lines": build_schema(file_id=ID, line_no=ID, line_text=TEXT),
    "customer_corrections": schemas.CUSTOMER_MASTER.corrections().schema,
    "order_corrections": schemas.ORDER_ENTRIES.corrections().schema,
    "order_line_drops": schemas.ORDER_LINE.timestamped().schema,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_rows(spark, table_path(data_dir, name), schema=TABLE_SCHEMAS[name])


def read_landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing(
        *(
            read_table(spark, data_dir, name)
            for name in ("landing_files", "landing_lines")
        )
    )
