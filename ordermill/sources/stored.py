"""Open any stored table given only its path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import SourceError
from ordermill.sources.commits import CommitLog, RoleFilteredTable, StoredTable
from ordermill.sources.files import read_rows
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.keyed_table import TotalsTable, UpsertTable

_TABLE_CLASSES_BY_KIND = {
    table.kind: table for table in (HistoryTable, UpsertTable, TotalsTable)
}


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a table using the table type and settings recorded in its commit log."""
    log = CommitLog(spark, path)
    commit = log.latest()
    if not commit.version:
        raise SourceError(f"Table {path} not found")
    settings = dict(commit.layout)
    if kind := settings.pop("kind", None):
        return _TABLE_CLASSES_BY_KIND[kind](spark, path, **settings)
    if "rows" in commit.parts:
        raise SourceError(
            f"Table {path} does not record its key yet; its next update will"
        )
    return RoleFilteredTable(log, settings.get("roles", list(commit.parts)))


def read_stored_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the table's latest snapshot, or plain `file_format` files if it has no commit log."""
    if CommitLog(spark, path).exists():
        return open_table(spark, path).read()
    return read_rows(spark, path, file_format)
