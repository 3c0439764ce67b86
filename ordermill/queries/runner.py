"""CLI commands that run a built-in query by name or ad hoc SQL against the registered tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import CatalogError, SettingsError
from ordermill.queries import (
    behaviour,
    daily_load,
    estimates,
    files,
    history,
    quality,
    spend,
    tables,
)
from ordermill.sources.catalog import Database
from ordermill.sources.files import failing_as, write_rows


@dataclass(frozen=True, kw_only=True)
class OutputSettings:
    """Where to write the result. `target_path` must not exist; if unset, the first rows are printed."""

    target_path: str | None = None
    target_format: str = "parquet"


@dataclass(frozen=True, kw_only=True)
class QuerySettings(OutputSettings):
    name: str
    data_dir: str


@dataclass(frozen=True, kw_only=True)
class SqlSettings(OutputSettings):
    database: str
    text: str


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (
            daily_load,
            files,
            tables,
            quality,
            history,
            spend,
            behaviour,
            estimates,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, settings: QuerySettings) -> None:
    """Run a built-in query against a data directory."""
    queries = discover_queries()
    if settings.name not in queries:
        raise SettingsError(
            f"Unknown query {settings.name!r}; choose from {', '.join(queries)}"
        )
    _write_or_show(queries[settings.name](spark, settings.data_dir), settings)


def run_sql(spark: SparkSession, settings: SqlSettings) -> None:
    """Run a SQL query against the registered tables of a database."""
    with failing_as(CatalogError, "Cannot answer the SQL"):
        result = Database(spark, settings.database).ask(settings.text)
    _write_or_show(result, settings)


def _write_or_show(result: DataFrame, settings: OutputSettings) -> None:
    if settings.target_path:
        write_rows(
            result, settings.target_path, settings.target_format, mode="errorifexists"
        )
    else:
        result.show(truncate=False)
