"""Keyed tables with one row per key, updated atomically by upsert or incremental aggregation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from ordermill.functions.logic import all_of
from ordermill.operators.picking import latest_per_key
from ordermill.sources.commits import (
    Commit,
    CommitLog,
    ProgressMarkers,
    Parts,
    merge_parts,
    quote_identifiers,
)
from ordermill.sources.folders import temporary_scratch

_ROWS_ROLE = "rows"
_WRITE_NUMBER_COLUMN = "_write_number"

# Maximum number of appended parts before a table is compacted.
MAX_PARTS = 16


class KeyedTable(ABC):
    """A merge-on-read table that applies updates using an associative per-key aggregate.

    An update appends a new part without reading existing rows, and readers merge the parts.
    The table is compacted once it exceeds `max_parts`. When updates are small, both reads and
    compaction skip the aggregation for unaffected rows to avoid shuffling them.
    """

    kind: str

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_parts: int,
        **layout,
    ):
        self.log = CommitLog(
            spark, path, {"kind": self.kind, "key": list(key), **layout}
        )
        self.key = list(key)
        self.max_parts = max_parts

    def read(
        self, commit: Commit | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtering to `keys` before merging parts.

        If the first key column is a string or integer, a range filter on it is pushed down to the scan.
        """
        commit = commit or self.log.latest()
        df = self.log.scan(commit, _ROWS_ROLE)
        needs_merge = self._is_split(commit)
        if keys is None:
            return self._finish(self._folded(commit) if needs_merge else df)
        leading_key = F.col(self.key[0])
        if isinstance(df.schema[self.key[0]].dataType, StringType | IntegralType):
            min_key, max_key = keys.agg(F.min(leading_key), F.max(leading_key)).first()
            df = df.filter(leading_key.between(min_key, max_key) | leading_key.isNull())
        df = self._matching(df, keys.select(*self.key).distinct())
        return self._finish(self._combine(df) if needs_merge else df)

    def update(
        self,
        df: DataFrame,
        marks: ProgressMarkers | None = None,
        base: Commit | None = None,
        one_per_key: bool = False,
    ) -> Commit:
        """Apply `df` in a single commit. Set `one_per_key` to skip the shuffle if its keys are unique."""
        base = base or self.log.latest()
        df = self._stamp(df, base)
        df = df if one_per_key else self._combine(df)
        self.log.require_fit(base, df.schema)
        return self.log.publish(base, df.schema, self._stored_with(base, df), marks)

    def _stored_with(self, base: Commit, updates: DataFrame) -> Parts:
        """Write `updates` (one row per key) and return all parts of the resulting table.

        Files are sorted by key so that a filter on the first key column can skip most pages.
        """
        parts = merge_parts(
            base.parts,
            self.log.write(updates.sortWithinPartitions(*self.key), _ROWS_ROLE),
        )
        if len(parts.get(_ROWS_ROLE, [])) <= self.max_parts:
            return parts
        compacted = self._finish(self._folded(replace(base, parts=parts)))
        return self.log.write(compacted.sortWithinPartitions(*self.key), _ROWS_ROLE)

    def _is_split(self, commit: Commit) -> bool:
        return len(commit.parts_of(_ROWS_ROLE)) > 1 and not self.log.partition_column

    def _folded(self, commit: Commit) -> DataFrame:
        base_part, *delta_parts = commit.parts_of(_ROWS_ROLE)
        if 10 * self.log.size_of(delta_parts) > self.log.size_of([base_part]):
            return self._combine(self.log.scan(commit, _ROWS_ROLE))
        existing, updates = (
            self.log.scan_parts({_ROWS_ROLE: parts}, commit.schema)
            for parts in ([base_part], delta_parts)
        )
        merged = self._combine(self._matching(existing, updates).union(updates))
        return self._matching(existing, updates, "left_anti").unionByName(merged)

    def _matching(
        self, df: DataFrame, keys: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        join_keys = keys.select(
            *(F.col(name).alias(f"_wanted_{name}") for name in self.key)
        )
        return df.join(
            join_keys,
            all_of(F.col(n).eqNullSafe(F.col(f"_wanted_{n}")) for n in self.key),
            how,
        )

    @abstractmethod
    def as_sql(self, commit: Commit) -> str:
        """Return the SQL equivalent of `read`, for use in a catalog view."""

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Reduce any mix of existing rows and updates to one row per key."""

    def _stamp(self, df: DataFrame, base: Commit) -> DataFrame:
        """Add the write metadata columns required by `_combine`."""
        return df

    def _finish(self, df: DataFrame) -> DataFrame:
        """Drop rows that can only be identified as deleted after all parts are merged."""
        return df


class UpsertTable(KeyedTable):
    """A table that keeps the record with the highest `ordering` per key, regardless of arrival order.

    Ties are resolved by the latest write, then by the smallest record in column order.

    Setting `partition_column` enables partition pruning. Because a record may move between
    partitions, each update then looks up its keys and rewrites the affected partitions.
    """

    kind = "upsert"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        ordering: str,
        max_parts: int = MAX_PARTS,
        partition_column: str | None = None,
    ):
        super().__init__(
            spark,
            path,
            key,
            max_parts,
            ordering=ordering,
            partition_column=partition_column,
        )
        self.ordering = ordering

    def read(
        self, commit: Commit | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        return super().read(commit, keys).drop(_WRITE_NUMBER_COLUMN)

    def as_sql(self, commit: Commit) -> str:
        columns = quote_identifiers(
            name for name in commit.schema.names if name != _WRITE_NUMBER_COLUMN
        )
        source_sql = self.log.scan_sql(commit, _ROWS_ROLE)
        if not self._is_split(commit):
            return f"SELECT {columns} FROM ({source_sql})"
        latest_expr = f"max_by(struct({columns}), struct({quote_identifiers([self.ordering, _WRITE_NUMBER_COLUMN])}))"
        return f"SELECT r.* FROM (SELECT {latest_expr} AS r FROM ({source_sql}) GROUP BY {quote_identifiers(self.key)})"

    def _stored_with(self, base: Commit, updates: DataFrame) -> Parts:
        partition_column = self.log.partition_column
        if not partition_column:
            return super()._stored_with(base, updates)
        if not base.parts_of(_ROWS_ROLE):
            return self.log.write(updates, _ROWS_ROLE)
        with temporary_scratch(updates.sparkSession) as scratch:
            changes = scratch.keep(
                self._replacements(
                    self.log.scan(base, _ROWS_ROLE), scratch.keep(updates)
                )
            )
            old_and_new = F.explode(F.array_compact(F.array("old", "new"))).alias("row")
            partition_values = (
                changes.select(old_and_new)
                .select(F.col("row")[partition_column].cast("string"))
                .distinct()
            )
            affected = base.in_partitions(
                value for (value,) in partition_values.collect()
            )
            upserts = changes.select("new.*")
            unchanged = self._matching(
                self.log.scan(affected, _ROWS_ROLE), upserts, "left_anti"
            )
            rewritten_parts = self.log.write(unchanged.union(upserts), _ROWS_ROLE)
        replaced_parts = set(affected.parts_of(_ROWS_ROLE))
        unaffected_parts = [
            part for part in base.parts_of(_ROWS_ROLE) if part not in replaced_parts
        ]
        return merge_parts({_ROWS_ROLE: unaffected_parts}, rewritten_parts)

    def _replacements(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Pair each inserted or changed record (`new`) with the record it replaces (`old`), if any."""
        old, new = F.col("old"), F.col("new")
        key = F.struct(*self.key).alias("key")
        record = F.struct(*updates.columns)
        matched = self._matching(existing, updates).select(key, record.alias("old"))
        pairs = (
            updates.select(key, record.alias("new"))
            .join(matched, "key", "left")
            .drop("key")
        )
        is_not_older = old[self.ordering].isNull() | (
            new[self.ordering] >= old[self.ordering]
        )
        has_changed = ~new.dropFields(_WRITE_NUMBER_COLUMN).eqNullSafe(
            old.dropFields(_WRITE_NUMBER_COLUMN)
        )
        return pairs.filter(is_not_older & has_changed)

    def _stamp(self, df: DataFrame, base: Commit) -> DataFrame:
        return df.withColumn(_WRITE_NUMBER_COLUMN, F.lit(base.version))

    def _combine(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, self.key, self.ordering, [-F.col(_WRITE_NUMBER_COLUMN)]
        )


class TotalsTable(KeyedTable):
    """Running totals per key, updated by signed deltas. Keys whose `counter` reaches zero are dropped.

    `totals` maps each remaining column to its aggregate: sum, min or max. Column types are preserved.
    """

    kind = "totals"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        counter: str,
        totals: Mapping[str, str],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(
            spark, path, key, max_parts, counter=counter, totals=dict(totals)
        )
        self.counter = counter
        self.totals = totals

    def as_sql(self, commit: Commit) -> str:
        key_sql = quote_identifiers(self.key)
        source_sql = self.log.scan_sql(commit, _ROWS_ROLE)
        if self._is_split(commit):
            aggregates_sql = ", ".join(self._figures(commit.schema))
            source_sql = f"SELECT {key_sql}, {aggregates_sql} FROM ({source_sql}) GROUP BY {key_sql}"
        return f"SELECT {quote_identifiers(commit.schema.names)} FROM ({source_sql}) WHERE `{self.counter}` != 0"

    def _figures(self, schema: StructType) -> list[str]:
        return [f"sum(`{self.counter}`) AS `{self.counter}`"] + [
            f"CAST({aggregate}(`{name}`) AS {schema[name].dataType.simpleString()}) AS `{name}`"
            for name, aggregate in self.totals.items()
        ]

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*map(F.expr, self._figures(df.schema)))

    def _finish(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(self.counter) != 0)
