"""Register existing tables without rewriting their data, for example after a catalog migration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ordermill.sources.catalog import Database
from ordermill.sources.commits import CommitLog
from ordermill.sources.stored import open_table


@dataclass(frozen=True, kw_only=True)
class Settings:
    """`tables` maps each table name to the path of a Parquet directory, history table or upsert table."""

    database: str
    tables: Mapping[str, str]


@dataclass(frozen=True)
class Report:
    """Row counts by registered table name."""

    rows: Mapping[str, int]


def run(spark: SparkSession, settings: Settings) -> Report:
    """Create or refresh catalog entries, verify their schemas and count each table's rows via the catalog."""
    database = Database(spark, settings.database).require()
    for table, path in settings.tables.items():
        register(database, table, path)
    return Report({table: database.table(table).count() for table in settings.tables})


def register(database: Database, table: str, path: str) -> None:
    if CommitLog(database.spark, path).exists():
        database.register_view(table, open_table(database.spark, path))
    else:
        database.register(table, path)
