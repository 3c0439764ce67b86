"""Quarantine storage for rejected rows: one directory per entity, partitioned by run date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from ordermill.functions.dates import in_utc
from ordermill.schemas import extend_schema
from ordermill.sources.files import (
    MULTILINE_CSV,
    Options,
    read_rows,
    write_day_partition,
)


@dataclass(frozen=True)
class Quarantine:
    """Rejected rows for one entity. Writes are idempotent: a retry overwrites its run's partition."""

    path: str
    file_format: str = "csv"

    def store(self, rejects: DataFrame, run_date: date) -> int:
        return write_day_partition(
            rejects,
            self.path,
            "run_date",
            run_date,
            self.file_format,
            options=self._options,
        )

    def store_run(self, rejects: DataFrame, run_time: datetime) -> int:
        """Write rejects to a run_time subpartition, for jobs that may run several times a day."""
        run_time_utc = in_utc(run_time)
        date_path = f"{self.path}/run_date={run_time_utc.date()}"
        time_value = f"{run_time_utc:T%H%M%S.%fZ}"
        return write_day_partition(
            rejects,
            date_path,
            "run_time",
            time_value,
            self.file_format,
            options=self._options,
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read rejects from all runs, with the stored columns followed by run_date and any run_time."""
        read_schema = extend_schema(schema, run_date=DateType())
        return read_rows(spark, self.path, self.file_format, read_schema, self._options)

    @property
    def _options(self) -> Options:
        return MULTILINE_CSV if self.file_format == "csv" else {}
