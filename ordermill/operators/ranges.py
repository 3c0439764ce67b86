"""Range and salted partitioning by key, to keep task size bounded as tables grow."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import require_same_types
from ordermill.sources.folders import scanned_bytes

# Rows take 10 to 20 times their on-disk size in a sort or a hash table.
STORED_BYTES_PER_TASK = 8 << 20
LANE = "_lane"
KEY_BUCKETS = 4_096

_LANES_PER_TASK, _BUCKETS_PER_TASK = 4, 32


def estimate_task_count(stored_bytes: int) -> int:
    return math.ceil(stored_bytes / STORED_BYTES_PER_TASK)


def is_large_input(rows: DataFrame) -> bool:
    """Return whether the input files are too large for a single task."""
    return estimate_task_count(scanned_bytes(rows)) > 1


def hash_bucket(columns: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def repartition_by_key_range(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition by key for an aggregation or window. Small tables are returned unchanged.

    Unlike hash partitioning, this keeps a customer's orders adjacent, so repeated attributes compress
    in shuffles and files, while still spreading a large customer over many tasks. Spark rescans the
    input to compute range boundaries, so it must not have an `Observation` attached.
    """
    return (
        rows.repartitionByRange(_task_count(rows), *key)
        if is_large_input(rows)
        else rows
    )


@dataclass(frozen=True)
class SaltedPartitioner:
    """Salted partitioning shared by a window over the key and a join on the key's first column.

    The rows of a parent, such as a customer's orders, share one salt value (`LANE`). Parents are counted
    in hash `buckets`; those in a skewed bucket get several salts, in proportion to its share of `sizes`.
    `for_merging` also supports a merge, which requires every row to be in the partition for its salt.
    """

    key: Sequence[str]
    tasks: int
    buckets: int
    sizes: Mapping[int, int]
    key_sizes: Mapping[int, int] | None = None
    for_merging: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], for_picking: bool = False
    ) -> SaltedPartitioner | None:
        """Build a partitioner from the parent key distribution, or return None for a small table.

        With `for_picking`, the same scan also counts full keys in `KEY_BUCKETS` buckets to detect hot keys.
        """
        if not is_large_input(rows):
            return None
        # A join would reshuffle the rows if the session had more shuffle partitions than this.
        num_tasks = max(
            _task_count(rows),
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        num_buckets = num_tasks * _BUCKETS_PER_TASK
        parent_bucket = hash_bucket(key[:1], num_buckets)
        if not for_picking:
            return cls(
                key,
                num_tasks,
                num_buckets,
                dict(rows.groupBy(parent_bucket).count().collect()),
            )
        hashed_df = rows.select(
            parent_bucket.alias("parent"), hash_bucket(key, KEY_BUCKETS).alias("key")
        )
        counts = (
            hashed_df.groupingSets([["parent"], ["key"]], "parent", "key")
            .count()
            .collect()
        )
        parent_sizes = {
            bucket_id: size for bucket_id, _, size in counts if bucket_id is not None
        }
        key_sizes = {
            bucket_id: size for _, bucket_id, size in counts if bucket_id is not None
        }
        return cls(key, num_tasks, num_buckets, parent_sizes, key_sizes)

    def sized_for(self, *tables: DataFrame, headroom: int = 1) -> SaltedPartitioner:
        """Return a copy with enough tasks for tables derived from the profiled rows, without rescanning.

        Salted partitions are less balanced than range partitions; a `headroom` of 2 compensates for that.
        """
        return replace(self, tasks=max(self.tasks, headroom * _task_count(*tables)))

    def assigned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            LANE, F.pmod(F.xxhash64(*self.key), self._width).cast("int")
        )

    def dealt(self, rows: DataFrame) -> DataFrame:
        return self.assigned(rows).repartition(self.tasks, self.key[0], LANE)

    def join(self, rows: DataFrame, parents: DataFrame) -> DataFrame:
        """Join with each parent replicated across its salts, so partitioned rows are not reshuffled."""
        require_same_types(rows, parents, self.key[:1])
        replicated_df = parents.withColumn(
            LANE, F.explode(F.sequence(F.lit(0), self._width - 1))
        )
        return rows.join(replicated_df, [self.key[0], LANE])

    @property
    def widths(self) -> Mapping[int, int]:
        """The number of salts per skewed bucket. Buckets of roughly average size never count as skewed."""
        total_rows = sum(self.sizes.values())
        rows_per_salt = total_rows / (self.tasks * _LANES_PER_TASK)
        skew_threshold = max(rows_per_salt, 2 * total_rows / self.buckets)
        return {
            bucket_id: math.ceil(size / rows_per_salt)
            for bucket_id, size in self.sizes.items()
            if size > skew_threshold
        }

    @property
    def _width(self) -> Column:
        if not self.widths:
            return F.lit(1)
        salt_counts = F.create_map(
            *[F.lit(value) for pair in self.widths.items() for value in pair]
        )
        bucket = hash_bucket(self.key[:1], self.buckets).cast("int")
        return F.coalesce(F.try_element_at(salt_counts, bucket), F.lit(1))


def _task_count(*tables: DataFrame) -> int:
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(estimate_task_count(sum(map(scanned_bytes, tables))), cores)
