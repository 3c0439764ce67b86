"""Export data in the file format a downstream system requires, preserving text exactly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.files import MULTILINE_CSV, read_rows, write_rows
from ordermill.sources.folders import require_disjoint_paths
from ordermill.sources.stored import read_stored_table

FORMATS = ("csv", "json", "orc", "parquet")


@dataclass(frozen=True, kw_only=True)
class Settings:
    source_path: str
    target_path: str
    target_format: str
    source_format: str = "parquet"
    write_mode: str = "overwrite"


def run(spark: SparkSession, settings: Settings) -> DataFrame:
    """Export a history table, upsert table or directory of files as plain files in the target format."""
    require_disjoint_paths(spark, settings.source_path, settings.target_path)
    df = read_stored_table(spark, settings.source_path, settings.source_format)
    return export(df, settings.target_path, settings.target_format, settings.write_mode)


def export(
    df: DataFrame, path: str, file_format: str, mode: str = "overwrite"
) -> DataFrame:
    """Write `df` to `path` and return the output read back with the same schema.

    The round trip is lossless, except that CSV cannot distinguish empty strings from nulls.
    """
    options = MULTILINE_CSV if file_format == "csv" else {}
    write_rows(df, path, file_format, mode, options=options)
    return read_rows(df.sparkSession, path, file_format, df.schema, options)
