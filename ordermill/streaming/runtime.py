"""Shared streaming utilities: file sources, checkpointing and idempotent micro-batch writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ordermill.errors import SettingsError, SourceError, StreamError
from ordermill.operators import ranges
from ordermill.schemas import Feed
from ordermill.session import overridden, tuned
from ordermill.sources import folders
from ordermill.sources.catalog import Database
from ordermill.sources.commits import Commit, ProgressMarkers
from ordermill.sources.files import (
    READ_DEFAULTS,
    failing_as,
    empty_dataframe,
    read_rows,
    write_rows,
)
from ordermill.sources.keyed_table import KeyedTable

_PROGRESS = "_progress"
# State grows with every distinct key, so store it in RocksDB rather than on the heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True, kw_only=True)
class StreamSettings:
    """Settings for a stream that reads `inbox` and writes outputs and checkpoints under `target_path`.

    By default the stream processes available files and stops until a scheduler restarts it. With
    `poll_seconds`, it keeps running. File drops must arrive in order and appear atomically.
    `state_partitions` is fixed on the first run and defaults to the session's shuffle partitions.
    Use `estimate_state_partitions` to size it for the expected input.
    If `database` is set, outputs are registered there after every batch.
    """

    inbox: str
    target_path: str
    inbox_format: str = "parquet"
    max_files_per_batch: int | None = None
    poll_seconds: int | None = None
    state_partitions: int | None = None
    database: str | None = None

    def folder(self, name: str) -> str:
        return f"{self.target_path}/{name}"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a crash, Spark replays the last batch with the same batch ID (`number`)."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> ProgressMarkers:
        """Progress markers to commit together with this batch's changes to a table."""
        return {"stream_id": self.stream_id, "batch": self.number}

    def is_in(self, commit: Commit) -> bool:
        if commit.marks.get("stream_id", self.stream_id) != self.stream_id:
            raise SettingsError(
                "This table was fed by another stream, or the saved progress is lost"
            )
        return commit.marks.get("batch", -1) >= self.number

    def skip(self) -> None:
        """Write the batch to a no-op sink, since Spark only commits state when the rows are consumed."""
        self.rows.write.format("noop").mode("append").save()

    def append(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a plain Parquet table. A replayed batch overwrites its own partitions."""
        write_rows(
            rows.withColumn("batch", F.lit(self.number)),
            path,
            partition_by=[*partition_by, "batch"],
            options={"partitionOverwriteMode": "dynamic"},
        )

    def update(
        self, rows: DataFrame, table: KeyedTable, one_per_key: bool = False
    ) -> None:
        """Update a keyed table, unless this batch has already been committed to it."""
        if self.is_in(base := table.log.latest()):
            self.skip()
        else:
            table.update(rows, self.marks, base, one_per_key)


def read_append_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an append-only table, or return an empty DataFrame if it does not exist yet."""
    if not folders.exists(spark, path):
        return empty_dataframe(spark, schema)
    return read_rows(spark, path, schema=schema).select(*schema.names)


def register_append_table(
    spark: SparkSession, settings: StreamSettings, table: str, path: str
) -> None:
    """Register an append-only table in the catalog if it has data and a database is configured."""
    if settings.database and folders.glob_last_name(spark, f"{path}/*=*"):
        Database(spark, settings.database).register(table, path)


def build_stream_reader(
    spark: SparkSession, settings: StreamSettings
) -> DataStreamReader:
    # By default, Spark silently ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if settings.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_batch)
    return reader


def read_feed_stream(
    spark: SparkSession, inbox: str, feed: Feed, settings: StreamSettings
) -> DataFrame:
    """Read a feed's files from `inbox` and its subdirectories as a streaming DataFrame."""
    reader = build_stream_reader(spark, settings).format(settings.inbox_format)
    reader = reader.options(
        recursiveFileLookup=True, **READ_DEFAULTS.get(settings.inbox_format, {})
    )
    schema = feed.headed_schema if settings.inbox_format == "csv" else feed.schema
    with failing_as(SourceError, f"Cannot follow {inbox}"):
        return reader.schema(schema).load(inbox).toDF(*feed.columns)


def estimate_state_partitions(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate the state partition count so each partition of a `stored_bytes` batch fits in memory."""
    return max(
        ranges.estimate_task_count(stored_bytes), spark.sparkContext.defaultParallelism
    )


def deduplicate_stream(
    stream: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, with `aggregates` computed over the batch in which it first appears.

    `dropDuplicates` would keep an arbitrary row from that batch. Keys never expire from the state
    store, since duplicates may arrive months later. Each batch only accesses state for its own keys.
    """
    # The subquery generates one random tag per batch, typed as a timestamp for compatibility with older state.
    batch_tag = F.timestamp_micros(
        F.xxhash64(F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")))
    )
    grouped = stream.withColumn(
        "_batch", stream.sparkSession.range(1).select(batch_tag).scalar()
    ).groupBy(*key)
    grouped = grouped.agg(
        *aggregates, (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return grouped.filter("_is_new").drop("_is_new")


def checkpoint_path(settings: StreamSettings, name: str) -> str:
    return settings.folder(f"{_PROGRESS}/{name}")


def validate_target_path(spark: SparkSession, settings: StreamSettings) -> None:
    if settings.database:
        Database(spark, settings.database).require()
    child_names = folders.list_child_names(spark, settings.target_path)
    if child_names and _PROGRESS not in child_names:
        raise SettingsError(
            f"{settings.target_path} is not empty, but holds no saved progress"
        )


def start(
    stream: DataFrame,
    settings: StreamSettings,
    name: str,
    on_batch: Callable[[MicroBatch], None],
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    spark = stream.sparkSession
    checkpoint_dir = checkpoint_path(settings, name)
    validate_target_path(spark, settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            folders.read_text_file(spark, f"{checkpoint_dir}/metadata")
        )["id"]
        on_batch(MicroBatch(batch_df, stream_id, batch_id))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    if settings.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.poll_seconds} seconds")
    partitions = settings.state_partitions
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    )
    # Limit the split size: each task aggregates its whole input split in memory before the state update.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(2 * ranges.STORED_BYTES_PER_TASK)
    }
    # A streaming query copies the session config when it starts.
    with tuned(spark, _STATE_ON_DISK | (split_conf if partitions else {})), overridden(
        spark, shuffle_conf
    ):
        return writer.foreachBatch(process_batch).start()


def await_queries(
    *queries: StreamingQuery,
    meanwhile: Callable[[], None] | None = None,
    seconds: int = 1,
) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise `StreamError`.

    Each query is polled with a timeout of `seconds`, and the `meanwhile` callback runs between rounds.
    """
    try:
        while not all([query.awaitTermination(seconds) for query in queries]):
            if meanwhile:
                meanwhile()
    except StreamingQueryException as exc:
        raise StreamError(str(exc)) from exc
    finally:
        for query in queries:
            query.stop()
