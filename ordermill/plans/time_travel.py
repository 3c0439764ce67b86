"""Point-in-time queries over a live history table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import SettingsError
from ordermill.functions.dates import in_utc, instant
from ordermill.functions.logic import any_of
from ordermill.operators.versioning import business_columns, in_force
from ordermill.sources.files import write_rows
from ordermill.sources.folders import require_disjoint_paths
from ordermill.sources.history_table import HistoryTable


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Point-in-time export settings. `target_path` must not already exist."""

    history_path: str
    instants: Sequence[datetime]
    target_path: str
    target_format: str = "parquet"


@dataclass(frozen=True)
class Report:
    rows: int


def as_of(
    spark: SparkSession, history_path: str, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return one row per `as_of` timestamp and version effective at that time, scanning the latest commit once."""
    timestamp_literals = [instant(ts) for ts in sorted(set(map(in_utc, timestamps)))]
    if not timestamp_literals:
        raise SettingsError("Name at least one instant")
    # Filter before the explode so that the predicate is pushed down to the scan.
    versions = (
        HistoryTable.at(spark, history_path)
        .read()
        .filter(any_of(map(in_force, timestamp_literals)))
    )
    columns = [*business_columns(versions), "start_date", "end_date"]
    exploded = versions.select(
        F.explode(F.array(*timestamp_literals)).alias("as_of"), *columns
    )
    return exploded.filter(in_force(F.col("as_of")))


def run(spark: SparkSession, settings: Settings) -> Report:
    """Export the versions that were effective at each requested timestamp."""
    require_disjoint_paths(spark, settings.history_path, settings.target_path)
    snapshots = as_of(spark, settings.history_path, settings.instants)
    return Report(
        write_rows(
            snapshots,
            settings.target_path,
            settings.target_format,
            mode="errorifexists",
        )
    )
