"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermill.session import tuned
from ordermill.sources.folders import ScratchStorage

# Rows can be several megabytes, so check page sizes from the first row and keep row groups small.
_WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
_MAX_TASKS = 100_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Workspace(ScratchStorage):
    """Scratch storage in the shared directory, tuned for wide rows.

    Shuffle files are cleaned up as soon as a table is materialized, so an operator's peak disk
    usage is that of its largest step rather than the sum of all steps.
    """

    def _write(self, df: DataFrame, path: str) -> None:
        with tuned(self.spark, _SHUFFLE_CLEANUP_CONF):
            df.write.options(**_WIDE_ROW_OPTIONS).parquet(path)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def compute_shard_count(documents: DataFrame, text_bytes_per_shard: int) -> int:
    """Return a shard count that bounds the text per shard and provides at least one shard per core."""
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, total_bytes // text_bytes_per_shard + 1)


def group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group by `shard` with one partition per shard. Hash partitioning so few keys would cause skew.

    The partition count is capped at `_MAX_TASKS` to keep the shuffle efficient. Above that, each
    task processes several shards sequentially.
    """
    sharded_df = df.withColumn("shard", F.col("shard").cast("int"))
    return sharded_df.repartitionById(
        min(num_shards, _MAX_TASKS), F.col("shard")
    ).groupBy("shard")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast.

    Duplicate data compresses so well on disk that Spark underestimates its size.
    """
    return df.hint("merge")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, so lambdas don't recompute it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows for model fitting, by hash so partitioning has no effect."""
    row_hash = uniform_hash(*df.columns)
    candidates = df.filter(row_hash < 2 * max_rows / max(df.count(), 1)).distinct()
    return candidates.orderBy(row_hash).limit(max_rows)


def nest_metadata(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `text` and nest all other columns in a `rest` struct to avoid name collisions with new columns."""
    metadata = F.struct("*").withField("text", F.lit(0)).alias("rest")
    return documents.select(metadata, F.col("text").cast("string"), *extra_columns)


def unnest_metadata(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the top-level columns nested by `nest_metadata`."""
    return df.select(
        *(
            name if name == "text" else F.col("rest")[name].alias(name)
            for name in columns
        )
    )
