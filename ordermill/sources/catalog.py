"""Register stored data as catalog tables and views so that analysts can query it with SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.errors import CatalogError
from ordermill.session import limit_listing_parallelism
from ordermill.sources import folders
from ordermill.sources.commits import StoredTable, quote_literal
from ordermill.sources.files import failing_as

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise CatalogError(f"{name!r} is not a valid database or table name")
    return name


@dataclass(frozen=True)
class Database:
    """A database in the session catalog. Its external tables and views never own their data."""

    spark: SparkSession
    name: str

    def create(self, location: str) -> Database:
        """Create the database if it does not exist.

        Jobs never call this, because a missing database usually indicates a configuration typo.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_validate_identifier(self.name)} LOCATION {quote_literal(location)}"
        )
        return self

    def require(self) -> Database:
        if not self.spark.catalog.databaseExists(_validate_identifier(self.name)):
            raise CatalogError(f"Database {self.name} not found")
        return self

    def full_name(self, table: str) -> str:
        return f"{_validate_identifier(self.name)}.{_validate_identifier(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.full_name(table))

    def register(self, table: str, path: str) -> None:
        """Create or refresh the external table over a Parquet folder, and verify its schema."""
        self.require()
        name = self.full_name(table)
        if not folders.exists(self.spark, path):
            raise CatalogError(f"Data of table {name} not found at {path}")
        location = folders.qualify_path(self.spark, path)
        with failing_as(CatalogError, f"Cannot register table {name}"):
            data_schema = self.spark.read.parquet(location).schema
            table_exists = self.has(table)
            if (
                table_exists
                and self.spark.catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise CatalogError(
                    f"The name {name} is taken by a view or a managed table"
                )
            is_partitioned = (
                folders.glob_last_name(self.spark, f"{location}/*=*") is not None
            )
            # Registered partitions keep their own locations, so SET LOCATION cannot move a partitioned table.
            partitions_moved = (
                table_exists
                and is_partitioned
                and self._listed_location(name) != location
            )
            if (
                table_exists
                and not partitions_moved
                and self._listed_schema(name) == data_schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {quote_literal(location)}"
                )
            else:
                if table_exists:
                    self.spark.sql(f"DROP TABLE {name}")
                self.spark.catalog.createTable(name, path=location, source="parquet")
            if is_partitioned:
                self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(name)
            self._verify(name, data_schema)

    def register_view(self, table: str, stored_table: StoredTable) -> None:
        """Create or replace a view over a table's latest commit, switching all its paths atomically.

        The view's properties record the table's kind, key, ordering and partition column.
        """
        self.require()
        name = self.full_name(table)
        commit = stored_table.log.latest()
        if not commit.version:
            raise CatalogError(
                f"Data of table {name} not found at {stored_table.log.path}"
            )
        metadata = {"path": stored_table.log.path, **commit.layout}
        properties = ", ".join(
            f"'ordermill.{setting}' = {quote_literal(value if isinstance(value, str) else ','.join(value))}"
            for setting, value in metadata.items()
            if value
        )
        with failing_as(
            CatalogError, f"Cannot register table {name}"
        ), limit_listing_parallelism(self.spark):
            view_clause = f"{name} TBLPROPERTIES ({properties})"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view_clause} AS {stored_table.as_sql(commit)}"
            )
            self._verify(name, stored_table.read(commit).schema)

    def ask(self, query: str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this database."""
        self.require()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.name)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def describe(self, table: str) -> DataFrame:
        """Return one row per column with its name, position and type, plus the table's row count."""
        df = self.table(table)
        columns = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(data_type).alias("data_type"),
            )
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.count("*").alias("row_count")).select(
            F.lit(table).alias("table_name"), F.inline(F.array(*columns)), "row_count"
        )

    def _listed_schema(self, name: str) -> str:
        return self.spark.table(name).schema.simpleString()

    def _listed_location(self, name: str) -> str:
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        return folders.qualify_path(self.spark, details["Location"])

    def _verify(self, name: str, data_schema: StructType) -> None:
        catalog_schema = self._listed_schema(name)
        if catalog_schema != data_schema.simpleString():
            raise CatalogError(
                f"Catalog schema of {name} is {catalog_schema}, but its data has {data_schema.simpleString()}"
            )


def publish(
    spark: SparkSession, database: str | None, table: str, stored_table: StoredTable
) -> None:
    """Create or refresh a table's catalog view if the job has a `database` configured."""
    if database:
        Database(spark, database).register_view(table, stored_table)
