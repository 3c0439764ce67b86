"""Read and write folders of CSV, JSON, ORC or Parquet files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.errors import JobError, SchemaMismatch, SinkError, SourceError
from ordermill.functions.dates import instant
from ordermill.schemas import Feed
from ordermill.session import tuned
from ordermill.sources import folders

Options = Mapping[str, str | bool | int]

# Spark's default timestamp format only has millisecond precision.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# The CSV dialect shared by all inputs and outputs.
CSV_DIALECT = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "encoding": "UTF-8",
}
READ_DEFAULTS: Mapping[str, Options] = {"csv": {**CSV_DIALECT, "enforceSchema": False}}
WRITE_DEFAULTS: Mapping[str, Options] = {
    "csv": {
        **CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {"compression": "snappy"},
}

# For CSV values that may contain line breaks; pass to both the writer and the reader. Not the default,
# because multiline files cannot be split across tasks.
MULTILINE_CSV: Options = {"multiLine": True, "lineSep": "\n", "quoteAll": True}


@contextmanager
def failing_as(kind: type[JobError], message: str) -> Iterator[None]:
    """Re-raise Spark errors as `kind`, chaining the cause and including it in the message."""
    try:
        yield
    except Py4JJavaError as cause:
        raise kind(f"{message}: {_root_cause(cause.java_exception)}") from cause
    except PySparkException as cause:
        raise kind(f"{message}: {str(cause).partition(chr(10))[0]}") from cause


def _root_cause(error) -> str:
    while error.getCause() is not None:
        error = error.getCause()
    return error.toString()


def read_rows(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read a file or folder and lowercase its column names. Infer the schema if none is given."""
    reader = spark.read.format(file_format).options(
        **READ_DEFAULTS.get(file_format, {})
    )
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    with failing_as(SourceError, f"Cannot read {file_format} source {path}"):
        df = reader.options(**(options or {})).load(path)
    return df.toDF(*[name.lower() for name in df.columns])


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from any plan."""
    nulls = [F.lit(None).cast(column.dataType).alias(column.name) for column in schema]
    return spark.range(1).select(*nulls).limit(0)


@dataclass(frozen=True)
class Input:
    """A feed's source location and format. If `timestamped`, the last column is the load timestamp."""

    path: str
    file_format: str = "csv"
    options: Options = field(default_factory=dict)
    timestamped: bool = False

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read the feed with its declared schema. Values that cannot be cast become null.

        A CSV header must match the feed's, ignoring case; a mismatch fails the job at scan time
        instead of populating the wrong columns. Other formats are matched by header name or column
        name. Their cust_id keeps its stored type, because a cast would hide incompatible ID formats
        between sources whose join keys will never match.
        """
        feed = feed.timestamped() if self.timestamped else feed
        if self.file_format == "csv":
            df = read_rows(spark, self.path, "csv", feed.headed_schema, self.options)
            return df.toDF(*feed.columns)

        df = read_rows(spark, self.path, self.file_format, options=self.options)
        df = df.withColumnsRenamed(dict(zip(map(str.lower, feed.header), feed.columns)))
        if missing := [name for name in feed.columns if name not in df.columns]:
            raise SchemaMismatch(
                f"{self.path} lacks the {feed.name} columns {', '.join(missing)}"
            )
        casts = {
            c.name: F.col(c.name).try_cast(c.dataType)
            for c in feed.schema
            if c.name != "cust_id"
        }
        return df.withColumns(casts).select(*feed.columns)

    def read_drops(
        self, spark: SparkSession, feed: Feed, run_time: datetime
    ) -> DataFrame:
        """Read the feed with loaded_at. Input without timestamps is one batch loaded at `run_time`."""
        df = self.read(spark, feed)
        return df if self.timestamped else df.withColumn("loaded_at", instant(run_time))


def write_rows(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    options: Options | None = None,
) -> int:
    """Write the DataFrame and return its row count, computed in the same pass."""
    # An unpartitioned table has no subfolders, so finding any indicates a mistyped path, not earlier output.
    is_full_overwrite = mode == "overwrite" and not partition_by
    if is_full_overwrite and folders.glob_last_name(
        df.sparkSession, f"{path}/[^_.]*/*"
    ):
        raise SinkError(f"Cannot overwrite {path}: it holds other folders")
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.format(
        file_format
    )
    writer = writer.options(
        **{**WRITE_DEFAULTS.get(file_format, {}), **(options or {})}
    )
    with failing_as(SinkError, f"Cannot write {file_format} output {path}"):
        writer.save(path, mode=mode, partitionBy=list(partition_by) or None)
    return observation.get.get("rows", 0)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    mode: str = "overwrite",
    options: Options | None = None,
) -> int:
    """Write partitioned output. Overwrite mode replaces only the partitions present in `df`.

    Rebalancing writes one file for a small partition and splits a skewed one across many tasks.
    """
    write_options = {**(options or {}), "partitionOverwriteMode": "dynamic"}
    # With rows spread over many partitions, cost depends on file count rather than bytes,
    # so keep AQE from coalescing them into one task.
    with tuned(
        df.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        rebalanced_df = df.hint("rebalance", *partition_by)
        return write_rows(
            rebalanced_df, path, file_format, mode, partition_by, write_options
        )


def write_day_partition(
    df: DataFrame,
    path: str,
    day_column: str,
    day: date | str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    options: Options | None = None,
) -> int:
    """Write the DataFrame as one daily partition, leaving other partitions untouched.

    Overwrite mode replaces the partition only once the new files are complete. Empty input writes no files.
    """
    dated_df = df.withColumn(day_column, F.lit(day))
    write_options = {**(options or {}), "partitionOverwriteMode": "dynamic"}
    row_count = write_rows(
        dated_df, path, file_format, mode, [day_column], write_options
    )

    # Dynamic overwrite skips partitions with no new rows, so clear an earlier run's rows explicitly.
    partition_path = f"{path.rstrip('/')}/{day_column}={day}"
    if (
        row_count == 0
        and mode == "overwrite"
        and folders.exists(df.sparkSession, partition_path)
    ):
        truncate_options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        write_rows(
            dated_df.limit(0),
            partition_path,
            file_format,
            mode,
            [day_column],
            truncate_options,
        )
    return row_count
