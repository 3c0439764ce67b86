"""Feed ingestion: validate CSV files, clean the records and register the result in the catalog."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.errors import SchemaMismatch, SettingsError, SourceError
from ordermill.functions.dates import instant
from ordermill.functions.text import NULL_MARKERS
from ordermill.operators.cleaning import (
    CleaningCounts,
    select_clean_rows,
    count_and_classify_rows,
)
from ordermill.operators.uploads import (
    check_files,
    split_by_position,
    with_declared_types,
)
from ordermill.schemas import CUSTOMER, ORDER, Feed
from ordermill.sources.catalog import Database
from ordermill.sources.files import Input, failing_as, read_rows, write_rows
from ordermill.sources.folders import require_disjoint_paths, temporary_scratch
from ordermill.sources.landing import Landing, read_uploads

logger = logging.getLogger(__name__)

_FEEDS = {feed.name: feed for feed in (CUSTOMER, ORDER)}
_MAX_LOGGED_ERRORS = 10


@dataclass(frozen=True, kw_only=True)
class FeedSettings:
    """Base settings for feed jobs. `feed` must be "customer" or "order"."""

    feed: str

    @property
    def declared(self) -> Feed:
        if self.feed not in _FEEDS:
            raise SettingsError(
                f"Unknown feed {self.feed!r}; choose from {', '.join(_FEEDS)}"
            )
        return _FEEDS[self.feed]


@dataclass(frozen=True, kw_only=True)
class CheckSettings(FeedSettings):
    """In `strict` mode, an invalid CSV file fails the run; otherwise it is rejected and reported."""

    source_path: str
    file_report_path: str
    strict: bool = False


@dataclass(frozen=True, kw_only=True)
class TableSettings(FeedSettings):
    """Settings for the target table, which is registered as cleaned_customer or cleaned_order."""

    target_path: str
    database: str
    run_time: datetime
    markers: Sequence[str] = NULL_MARKERS

    @property
    def table(self) -> str:
        return f"cleaned_{self.feed}"


@dataclass(frozen=True, kw_only=True)
class UploadSettings(CheckSettings, TableSettings):
    """File validation and target table settings for an upload directory."""


@dataclass(frozen=True, kw_only=True)
class DeliverySettings(TableSettings):
    source: Input


@dataclass(frozen=True)
class FileCounts:
    """Counts of accepted and rejected CSV files. Non-CSV files are not counted."""

    accepted_files: int = 0
    refused_files: int = 0


@dataclass(frozen=True)
class Report:
    rows: CleaningCounts
    files: FileCounts | None = None


def check_uploads(spark: SparkSession, settings: CheckSettings) -> FileCounts:
    """Validate the CSV files in the source directory and write the report without loading any records."""
    require_disjoint_paths(spark, settings.source_path, settings.file_report_path)
    with temporary_scratch(spark) as scratch:
        uploads = read_uploads(spark, settings.source_path, settings.declared, scratch)
        return write_file_report(uploads, settings.file_report_path, settings.strict)[1]


def ingest_uploads(spark: SparkSession, settings: UploadSettings) -> Report:
    """Ingest a directory of manual uploads, accepting or rejecting each file based on its header."""
    Database(spark, settings.database).require()
    require_disjoint_paths(
        spark, settings.source_path, settings.target_path, settings.file_report_path
    )
    with temporary_scratch(spark) as scratch:
        return ingest_landing(
            read_uploads(spark, settings.source_path, settings.declared, scratch),
            settings,
        )


def ingest_landing(landing: Landing, settings: UploadSettings) -> Report:
    """Ingest the feed's uploads. Validation and loading use the same lines and parse them the same way."""
    feed = settings.declared
    database = Database(landing.files.sparkSession, settings.database).require()
    uploads = Landing(landing.files.filter(F.col("feed") == feed.name), landing.lines)
    file_report, counts = write_file_report(
        uploads, settings.file_report_path, settings.strict
    )
    if counts == FileCounts():
        raise SourceError(f"No CSV files found in {settings.source_path}")
    if not counts.accepted_files:
        raise SourceError(
            f"No records found in {settings.source_path} under the header {feed.header_line}"
        )

    lines = uploads.records(file_report.filter("status = 'ok'")).select("line_text")
    records = with_declared_types(
        split_by_position(lines, feed.columns).drop("line_text"), feed.schema
    )
    return Report(
        _publish(
            count_and_classify_rows(records, settings.markers, "is_malformed"),
            database,
            settings,
        ),
        counts,
    )


def ingest_deliveries(spark: SparkSession, settings: DeliverySettings) -> Report:
    """Ingest a source system's export in a single pass. A header mismatch fails the run."""
    database = Database(spark, settings.database).require()
    require_disjoint_paths(spark, settings.source.path, settings.target_path)
    source_df = settings.source.read(spark, settings.declared)
    with failing_as(SourceError, f"Cannot read {settings.source.path}"):
        if not source_df.take(1):
            raise SourceError(f"No records found in {settings.source.path}")
    return Report(
        _publish(
            count_and_classify_rows(source_df, settings.markers), database, settings
        )
    )


def write_file_report(
    uploads: Landing, report_path: str, strict: bool = False
) -> tuple[DataFrame, FileCounts]:
    """Validate every file and write a report listing each rule violation and the expected columns.

    The first few rejected files are also logged.
    """
    observation = Observation()
    is_rejected = ~F.col("status").isin("ok", "not_csv")
    validated = check_files(uploads).observe(
        observation,
        F.count_if(F.col("status") == "ok").alias("accepted_files"),
        F.count_if(is_rejected).alias("refused_files"),
    )
    write_rows(validated, report_path)
    report = read_rows(validated.sparkSession, report_path, schema=validated.schema)

    counts = FileCounts(**observation.get)
    if counts.refused_files:
        rejected_files = (
            report.filter(is_rejected).orderBy("file_id").select("file_name", "problem")
        )
        for file_name, problem in rejected_files.take(_MAX_LOGGED_ERRORS):
            if strict:
                raise SchemaMismatch(f"{file_name}: {problem}")
            logger.warning("Refused %s: %s", file_name, problem)
        logger.warning(
            "All %s refused files are listed in %s", counts.refused_files, report_path
        )
    return report, counts


def _publish(
    classified: DataFrame, database: Database, settings: TableSettings
) -> CleaningCounts:
    observation = Observation()
    cleaned = select_clean_rows(classified, observation)
    write_rows(
        cleaned.withColumn("process_date", instant(settings.run_time)),
        settings.target_path,
    )
    database.register(settings.table, settings.target_path)

    counts = CleaningCounts(**observation.get)
    logger.info("Ingested %s: %s", settings.table, counts)
    if not counts.kept_rows:
        logger.warning("No rows of %s remain after cleaning", settings.table)
    return counts
