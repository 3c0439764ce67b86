"""An SCD Type 2 history table, updated atomically without rewriting its closed versions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.errors import HistoryError, SchemaMismatch, SettingsError, SourceError
from ordermill.operators.joins import bloom_split, bloom_split_sql
from ordermill.operators.timeline import Timeline, roughly_distinct
from ordermill.sources import folders
from ordermill.sources.commits import (
    Commit,
    CommitLog,
    ProgressMarkers,
    Parts,
    merge_parts,
)
from ordermill.sources.files import failing_as, read_rows

# Part roles, in order: versions as originally opened; closed versions; closed versions whose opened
# copy is still stored and must be filtered out on read; and versions removed by a rollback.
_OPENED = "opened"
_CLOSED = "closed"
_JUST_CLOSED = "just_closed"
_WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class HistoryStats:
    """Version statistics stored with each commit, so that the next writer can avoid a table scan.

    The `versions` count and the `checksum` of keys and start dates are exact. The count is None if a
    write cannot distinguish new versions from those it closes. The other two fields are planning hints.
    """

    versions: int | None = 0
    checksum: int = 0
    instants: int = field(default=0, compare=False)
    latest_start_micros: int | None = field(default=None, compare=False)

    @staticmethod
    def figures(
        key: Sequence[str],
        condition: Column,
        timestamp_column: Column | str = "start_date",
    ) -> list[Column]:
        checksum = F.bit_xor(F.when(condition, F.xxhash64(*key, "start_date")))
        return [
            F.count_if(condition).alias("versions"),
            F.coalesce(checksum, F.lit(0)).alias("checksum"),
            roughly_distinct(timestamp_column).alias("instants"),
            F.unix_micros(F.max("start_date")).alias("latest_start_micros"),
        ]

    def __add__(self, other: HistoryStats) -> HistoryStats:
        counts = {self.versions, other.versions}
        return HistoryStats(
            None if None in counts else self.versions + other.versions,
            self.checksum ^ other.checksum,
            self.instants + other.instants,
            max(
                {self.latest_start_micros, other.latest_start_micros} - {None},
                default=None,
            ),
        )

    @property
    def latest_start(self) -> Column:
        return F.timestamp_micros(F.lit(self.latest_start_micros).cast("long"))


@dataclass(frozen=True)
class StagedVersions:
    """Versions that have been written but not yet committed."""

    parts: Parts
    census: HistoryStats


class HistoryTable:
    """An SCD Type 2 table with one row per key and start_date, optionally partitioned by `partition_column`.

    Updates are merge-on-read: each appends only the versions it opens and closes, in one commit, and
    readers filter out superseded copies with an anti-join. Compaction rewrites the active versions once
    those copies exceed both `max_just_closed_bytes` (a size at which Spark still broadcasts their key
    columns) and `max_superseded_share` of the bytes to rewrite. Closed versions are never rewritten.
    An update that could approach that share may compact in the same write, so readers skip the join.
    """

    kind = "history"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition_column: str | None = None,
        max_just_closed_bytes: int = 24 << 20,
        max_superseded_share: float = 0.2,
        max_appends: int = 24,
    ):
        self.spark = spark
        self.key = list(key)
        layout = {
            "kind": self.kind,
            "key": self.key,
            "partition_column": partition_column,
        }
        self.log = CommitLog(spark, path, layout)
        self.max_just_closed_bytes = max_just_closed_bytes
        self.max_superseded_share = max_superseded_share
        self.max_appends = max_appends

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, key_if_new: Sequence[str] = ()
    ) -> HistoryTable:
        """Open the table with its stored settings. It must already exist unless `key_if_new` is given."""
        layout = CommitLog(spark, path).latest().layout
        if layout.get("kind") == cls.kind:
            return cls(spark, path, layout["key"], layout["partition_column"])
        if layout or not key_if_new:
            raise SourceError(f"History {path} not found")
        return cls(spark, path, key_if_new)

    def latest(self) -> Commit:
        """Return the latest commit. Reject a key mismatch, which would close the wrong versions on update."""
        commit = self.log.latest()
        key = ",".join(self.key)
        if (stored_key := ",".join(commit.layout.get("key", self.key))) != key:
            raise HistoryError(
                f"History {self.log.path} has the key {stored_key}, not {key}"
            )
        return commit

    def census(self, commit: Commit, exact: bool = False) -> HistoryStats:
        """Return the commit's statistics.

        The table is scanned only if they are missing, or if `exact` is set and the count is unknown.
        """
        stored_stats = HistoryStats(**commit.marks.get("census", {}))
        if commit.version and (
            "census" not in commit.marks or exact and stored_stats.versions is None
        ):
            return self._counted(self.read(commit))
        return stored_stats

    def timeline(self, commit: Commit) -> Timeline:
        """Build a `Timeline`, which only affects how work is partitioned.

        The stored start dates are scanned only if their cardinality is very high.
        """
        versions_df = self.log.scan(commit, _OPENED, _CLOSED, _JUST_CLOSED)
        return Timeline.of(
            versions_df, self.key, "start_date", self.census(commit).instants
        )

    def adopt(self, parquet_path: str, schema: StructType) -> HistoryTable:
        """Initialize the table from an existing Parquet history, whose files are never copied or modified."""
        base = self.latest()
        if base.version:
            raise HistoryError(f"History {self.log.path} already exists")
        if self.log.partition_column:
            raise SettingsError(
                "An adopted history keeps its own folders and cannot be partitioned"
            )
        versions_df = read_rows(self.spark, parquet_path)
        stored_fields = {column.simpleString() for column in versions_df.schema}
        if missing := [
            c.simpleString() for c in schema if c.simpleString() not in stored_fields
        ]:
            raise SchemaMismatch(
                f"{parquet_path} lacks the history columns {', '.join(missing)}"
            )
        parts = {_OPENED: [folders.qualify_path(self.spark, parquet_path)]}
        self.publish(base, schema, StagedVersions(parts, self._counted(versions_df)))
        return self

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Return all versions as of the given commit, or the latest commit by default."""
        commit = commit or self.latest()
        return self._not_superseded(commit).union(
            self.log.scan(commit, _CLOSED, _JUST_CLOSED)
        )

    def active(self, commit: Commit | None = None) -> DataFrame:
        """Return the active versions without scanning the closed history."""
        return self._not_superseded(commit or self.latest()).filter("is_active")

    def withdrawn(self) -> DataFrame:
        """Return the versions removed by rollbacks, with their original values."""
        return self.log.scan(self.latest(), _WITHDRAWN)

    def draft(
        self, versions_df: DataFrame, withdrawn: Column | None = None
    ) -> StagedVersions:
        """Stage a full history so that it can be validated before it is committed."""
        withdrawn = F.lit(False) if withdrawn is None else withdrawn
        role = (
            F.when(withdrawn, _WITHDRAWN)
            .when(F.col("is_active"), _OPENED)
            .otherwise(_CLOSED)
        )
        return self._written(
            versions_df, role, HistoryStats.figures(self.key, ~withdrawn)
        )

    def publish(
        self,
        base: Commit,
        schema: StructType,
        staged: StagedVersions,
        markers: ProgressMarkers | None = None,
    ) -> Commit:
        """Replace the history with the staged versions, retaining previously withdrawn parts."""
        parts = merge_parts({_WITHDRAWN: base.parts_of(_WITHDRAWN)}, staged.parts)
        markers = {"appends": 0, **(markers or {}), "census": asdict(staged.census)}
        return self.log.publish(base, schema, parts, markers)

    def apply(
        self,
        base: Commit,
        changes_df: DataFrame,
        markers: ProgressMarkers | None = None,
    ) -> Commit:
        """Commit new and newly closed versions atomically."""
        return self.publish_changes(
            base, changes_df.schema, self.draft_changes(changes_df), markers
        )

    def draft_changes(
        self, changes_df: DataFrame, closes_only_stored: bool = False
    ) -> StagedVersions:
        """Run only the staging step of `apply`, so that callers can inspect the result before committing."""
        role = F.when(F.col("is_active"), _OPENED).otherwise(_JUST_CLOSED)
        staged = self._written(
            changes_df,
            role,
            HistoryStats.figures(self.key, F.col("is_active"), "op_ts"),
        )
        return (
            staged
            if closes_only_stored
            else StagedVersions(staged.parts, replace(staged.census, versions=None))
        )

    def publish_changes(
        self,
        base: Commit,
        schema: StructType,
        staged: StagedVersions,
        markers: ProgressMarkers | None = None,
    ) -> Commit:
        stats = (
            self.census(base, exact=staged.census.versions is not None) + staged.census
        )
        base_parts = {
            role: base.parts_of(role) for role in (_OPENED, _CLOSED, _JUST_CLOSED)
        }
        markers = {
            **(markers or {}),
            "appends": base.marks.get("appends", 0) + bool(staged.parts),
        }
        commit = self.publish(
            base,
            schema,
            StagedVersions(merge_parts(base_parts, staged.parts), stats),
            markers,
        )
        return self.compact(commit) if self._needs_compaction(commit) else commit

    def compact(self, base: Commit) -> Commit:
        """Rewrite the opened versions without their superseded copies. Query results are unchanged."""
        closed_parts = {_CLOSED: base.parts_of(_CLOSED, _JUST_CLOSED)}
        compacted_parts = self.draft(self._not_superseded(base)).parts
        return self.publish(
            base,
            base.schema,
            StagedVersions(
                merge_parts(closed_parts, compacted_parts), self.census(base)
            ),
        )

    def is_worth_rewriting(self, base: Commit, batch_bytes: int) -> bool:
        """Return whether a batch is large enough to justify rewriting active versions with its changes."""
        # A partitioned write would shuffle all active versions again.
        if self.log.partition_column:
            return False
        return batch_bytes > self.max_superseded_share * self.log.size_of(
            base.parts_of(_OPENED)
        )

    def publish_compacted(
        self,
        base: Commit,
        schema: StructType,
        staged: StagedVersions,
        markers: ProgressMarkers | None = None,
    ) -> Commit:
        """Combine `publish_changes` and `compact` in a single commit.

        `staged` must also contain every version that stays active, but its statistics count only new ones.
        """
        inactive_parts = self.log.write(
            self.log.scan(base, _OPENED).filter("is_active IS NOT TRUE"), _CLOSED
        )
        closed_parts = [
            *base.parts_of(_CLOSED, _JUST_CLOSED),
            *staged.parts.get(_JUST_CLOSED, []),
        ]
        parts = merge_parts(
            {_OPENED: staged.parts.get(_OPENED, []), _CLOSED: closed_parts},
            inactive_parts,
        )
        return self.publish(
            base,
            schema,
            StagedVersions(parts, self.census(base, exact=True) + staged.census),
            markers,
        )

    def as_sql(self, commit: Commit) -> str:
        """Return the SQL equivalent of `read`, for use in a catalog view."""
        opened_sql, superseded_sql = (
            self.log.scan_sql(commit, role) for role in (_OPENED, _JUST_CLOSED)
        )
        closed_sql = self.log.scan_sql(commit, _CLOSED, _JUST_CLOSED)
        branches = []
        if self._needs_sieve(commit):
            opened_sql, unmatched_sql = bloom_split_sql(
                opened_sql, superseded_sql, [*self.key, "start_date"]
            )
            branches.append(unmatched_sql)
        branches += [
            f"SELECT v.* FROM ({opened_sql}) v LEFT ANTI JOIN ({superseded_sql}) c ON {join_condition} WHERE {row_filter}"
            for row_filter, join_condition in self._supersession_rules()
        ]
        return " UNION ALL ".join([*branches, f"({closed_sql})"])

    def _supersession_rules(self) -> list[tuple[str, str]]:
        """Return (filter, join condition) pairs to anti-join opened versions `v` with just-closed ones `c`.

        Spark propagates a partition filter to `c` only through plain equality, so the null partition
        needs a separate rule.
        """
        join_condition = " AND ".join(
            ["v.is_active", *(f"v.`{n}` = c.`{n}`" for n in [*self.key, "start_date"])]
        )
        if not (column := self.log.partition_column):
            return [("true", join_condition)]
        return [
            (
                f"v.`{column}` IS NOT NULL",
                f"{join_condition} AND v.`{column}` = c.`{column}`",
            ),
            (f"v.`{column}` IS NULL", f"{join_condition} AND c.`{column}` IS NULL"),
        ]

    def _not_superseded(self, commit: Commit) -> DataFrame:
        opened_df = self.log.scan(commit, _OPENED)
        if not commit.parts_of(_JUST_CLOSED):
            return opened_df
        superseded_df = self.log.scan(commit, _JUST_CLOSED).alias("c")
        branches = []
        if self._needs_sieve(commit):
            opened_df, unmatched_df = bloom_split(
                opened_df, superseded_df, [*self.key, "start_date"]
            )
            branches.append(unmatched_df)
        branches += [
            opened_df.alias("v")
            .filter(row_filter)
            .join(superseded_df, F.expr(join_condition), "left_anti")
            for row_filter, join_condition in self._supersession_rules()
        ]
        return reduce(DataFrame.union, branches)

    def _written(
        self, versions_df: DataFrame, role: Column, metrics: Sequence[Column]
    ) -> StagedVersions:
        observation = Observation()
        parts = self.log.write(versions_df.observe(observation, *metrics), role)
        return StagedVersions(
            parts, HistoryStats(**observation.get) if parts else HistoryStats()
        )

    def _counted(self, versions_df: DataFrame) -> HistoryStats:
        with failing_as(SourceError, f"Table {self.log.path} is unreadable"):
            return HistoryStats(
                *versions_df.agg(*HistoryStats.figures(self.key, F.lit(True))).first()
            )

    def _superseded_bytes(self, commit: Commit) -> int:
        return self.log.size_of(commit.parts_of(_JUST_CLOSED))

    def _needs_sieve(self, commit: Commit) -> bool:
        # A Bloom filter would scan superseded versions in every partition, even for a single-partition query.
        return (
            not self.log.partition_column
            and self._superseded_bytes(commit) > self.max_just_closed_bytes
        )

    def _needs_compaction(self, commit: Commit) -> bool:
        if commit.marks["appends"] >= self.max_appends:
            return True
        superseded_bytes = self._superseded_bytes(commit)
        if superseded_bytes <= self.max_just_closed_bytes:
            return False
        return superseded_bytes > self.max_superseded_share * self.log.size_of(
            commit.parts_of(_OPENED)
        )
