"""Upsert an arbitrary batch into a table using a record key and an ordering column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ordermill.errors import SchemaMismatch, SettingsError
from ordermill.operators.cleaning import clean
from ordermill.operators.enrichment import with_partition_column
from ordermill.sources.catalog import publish
from ordermill.sources.files import read_rows
from ordermill.sources.keyed_table import UpsertTable


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Upsert settings. With `only_clean`, a row with a missing value never overwrites an existing record.

    `partition_column` must be a date or integer column, or order_day to use the date parsed from order_date.
    """

    source_path: str
    table_path: str
    key: Sequence[str]
    ordering: str
    source_format: str = "parquet"
    only_clean: bool = True
    partition_column: str | None = None
    database: str | None = None
    table: str | None = None


@dataclass(frozen=True)
class Report:
    table_rows: int


def run(spark: SparkSession, settings: Settings) -> Report:
    """Upsert the source rows, keeping the latest record per key even if batches arrive out of order."""
    if bool(settings.database) != bool(settings.table):
        raise SettingsError("To register the table, set both database and table")
    df = read_rows(spark, settings.source_path, settings.source_format)
    if missing_columns := [
        name for name in (*settings.key, settings.ordering) if name not in df.columns
    ]:
        raise SchemaMismatch(
            f"{settings.source_path} lacks the columns {', '.join(missing_columns)}"
        )

    partition_column = settings.partition_column
    table = UpsertTable(
        spark,
        settings.table_path,
        settings.key,
        settings.ordering,
        partition_column=partition_column,
    )
    commit = table.update(
        with_partition_column(
            clean(df) if settings.only_clean else df, partition_column
        )
    )
    publish(spark, settings.database, settings.table, table)
    return Report(table.read(commit).count())
