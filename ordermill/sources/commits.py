"""Atomic writes on plain Parquet, backed by a commit log.

Every write goes to a new folder under `data/`. A numbered commit file under `_commits/` then lists the
folders (parts) that make up the table, grouped by role. Readers use the latest commit, so a failed
write is never visible and can be retried without cleanup. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.errors import CommitConflict, SchemaMismatch, SourceError
from ordermill.session import limit_listing_parallelism
from ordermill.sources import folders
from ordermill.sources.files import (
    failing_as,
    empty_dataframe,
    write_partitioned,
    write_rows,
)

Parts = Mapping[str, Sequence[str]]
ProgressMarkers = Mapping[str, Any]

_ROLE_COLUMN = "part_role"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Values of these types round-trip through partition folder names without loss.
_PARTITION_TYPES = ("date", "int", "bigint")


@dataclass(frozen=True)
class Commit:
    """A snapshot of a table. Version 0 is the table before its first write.

    `marks` holds the writer's progress markers, committed atomically with the data. `layout` holds the
    table's kind and settings, so that it can be opened from its path alone.
    """

    version: int = 0
    schema_json: dict | None = None
    parts: Parts = field(default_factory=dict)
    marks: ProgressMarkers = field(default_factory=dict)
    layout: ProgressMarkers = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.schema_json)

    def parts_of(self, *roles: str) -> list[str]:
        return [part for role in roles for part in self.parts.get(role, [])]

    def in_partitions(self, values: Iterable) -> Commit:
        """Return a copy pruned to the given partition values. None selects the null partition."""
        partition_names = {
            _NULL_PARTITION if value is None else str(value) for value in values
        }
        parts = {
            role: [
                part
                for part in role_parts
                if part.rpartition("=")[2] in partition_names
            ]
            for role, role_parts in self.parts.items()
        }
        return replace(self, parts=parts)


def merge_parts(*groups: Parts) -> Parts:
    roles = dict.fromkeys(role for group in groups for role in group)
    return {
        role: [part for group in groups for part in group.get(role, [])]
        for role in roles
    }


def quote_identifiers(columns: Iterable[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)


def quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _upgrade_legacy_commit(commit: Commit) -> Commit:
    """Populate `layout` for legacy history commits, which stored their key in `marks`."""
    if commit.layout or "history_key" not in commit.marks:
        return commit
    key = commit.marks["history_key"].split(",")
    return replace(
        commit, layout={"kind": "history", "key": key, "partition_column": None}
    )


class CommitLog:
    """The commit log of the table at `path`. If `layout` is given, the table must match it on commit."""

    def __init__(
        self, spark: SparkSession, path: str, layout: ProgressMarkers | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = dict(layout or {})
        self.partition_column = self.layout.get("partition_column")
        self._notes = f"{self.path}/_commits"

    def exists(self) -> bool:
        """Return whether the path has a commit log, as opposed to only plain files."""
        return folders.exists(self.spark, self._notes)

    def latest(self) -> Commit:
        """Return the latest commit, or version 0 for a missing table. Raise if the table is corrupt."""
        version = self._newest_version()
        if not version:
            last_commit_file = folders.glob_last_name(
                self.spark, f"{self._notes}/[0-9]*.json"
            )
            if last_commit_file or set(
                folders.list_child_names(self.spark, self.path)
            ) - {"data", "_commits"}:
                raise SourceError(
                    f"Table {self.path} is unreadable: it has files but no first commit"
                )
            return Commit()
        with failing_as(SourceError, f"Table {self.path} is unreadable"):
            commit_json = folders.read_text_file(
                self.spark, f"{self._notes}/{_commit_file_name(version)}"
            )
        try:
            return _upgrade_legacy_commit(Commit(**json.loads(commit_json)))
        except (ValueError, TypeError) as cause:
            raise SourceError(
                f"Table {self.path} is unreadable: commit {version} is damaged"
            ) from cause

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def version_exists(version: int) -> bool:
            return folders.exists(
                self.spark, f"{self._notes}/{_commit_file_name(version)}"
            )

        latest, step = 0, 1
        while version_exists(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step if version_exists(latest + step) else 0
        return latest

    def scan(self, commit: Commit, *roles: str) -> DataFrame:
        """Read the rows of a commit that belong to any of the given roles."""
        if not commit.version:
            raise SourceError(f"Table {self.path} not found")
        return self.scan_parts(
            {role: commit.parts_of(role) for role in roles}, commit.schema
        )

    def scan_parts(self, parts: Parts, schema: StructType) -> DataFrame:
        """Read the given parts, whether staged or committed."""
        locations = [
            self.location(part) for role_parts in parts.values() for part in role_parts
        ]
        if not locations:
            return empty_dataframe(self.spark, schema)
        options = {"basePath": f"{self.path}/data"} if self.partition_column else {}
        with failing_as(
            SourceError, f"Table {self.path} is unreadable"
        ), limit_listing_parallelism(self.spark):
            df = self.spark.read.schema(schema).options(**options).parquet(*locations)
        return df.select(*schema.names) if self.partition_column else df

    def scan_sql(self, commit: Commit, *roles: str) -> str:
        """Return the SQL equivalent of `scan`."""
        paths = [part for part in commit.parts_of(*roles) if not self.owns(part)]
        if owned_parts := [part for part in commit.parts_of(*roles) if self.owns(part)]:
            paths.append(
                f"{folders.qualify_path(self.spark, self.path)}/{{{','.join(owned_parts)}}}"
            )
        if not paths:
            nulls = (
                f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in commit.schema
            )
            return f"SELECT {', '.join(nulls)} LIMIT 0"
        if self.partition_column:
            casts = (
                f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in commit.schema
            )
            root = f"{folders.qualify_path(self.spark, self.path)}/data"
            return f"SELECT {', '.join(casts)} FROM parquet.`{paths[0]}` WITH (basePath = {quote_literal(root)})"
        columns = quote_identifiers(commit.schema.names)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{path}`" for path in paths
        )

    def location(self, part: str) -> str:
        """Resolve a part's path. Owned parts use relative paths so that the table can be moved."""
        return f"{self.path}/{part}" if self.owns(part) else part

    @staticmethod
    def owns(part: str) -> bool:
        return part.startswith("data/")

    def write(self, df: DataFrame, role: Column | str) -> Parts:
        """Stage rows without committing them. Pass a Column as `role` to write several roles in one pass."""
        if self.partition_column:
            return self._write_partitioned(df, F.lit(role))
        part = f"data/{folders.unique_name()}"
        if isinstance(role, str):
            return {role: [part]} if write_rows(df, self.location(part)) else {}
        write_rows(
            df.withColumn(_ROLE_COLUMN, role),
            self.location(part),
            partition_by=[_ROLE_COLUMN],
        )
        return self._parts_in(part)

    def _write_partitioned(self, df: DataFrame, role: Column) -> Parts:
        """Stage rows with Hive-style folder names at every level, so partition pruning spans all writes."""
        column = self.partition_column
        write_dir = f"data/part_write=w{folders.unique_name()}"
        if dict(df.dtypes).get(column) not in _PARTITION_TYPES:
            raise SchemaMismatch(
                f"The partition column {column} must be a date or a whole number"
            )
        write_partitioned(
            df.withColumn(_ROLE_COLUMN, role),
            self.location(write_dir),
            [_ROLE_COLUMN, column],
            mode="append",
        )
        return self._parts_in(write_dir)

    def with_small_parts_merged(
        self, commit: Commit, role: str, max_parts: int
    ) -> Parts:
        """Return a role's parts, compacting the smaller half if there are more than `max_parts`."""
        parts = commit.parts_of(role)
        if len(parts) <= max_parts:
            return {role: parts}
        parts.sort(key=lambda part: self.size_of([part]))
        split_index = len(parts) // 2 + 1
        compacted_parts = self.write(
            self.scan_parts({role: parts[:split_index]}, commit.schema), role
        )
        return merge_parts({role: parts[split_index:]}, compacted_parts)

    def size_of(self, parts: Iterable[str]) -> int:
        return sum(
            folders.size_in_bytes(self.spark, self.location(part)) for part in parts
        )

    def require_fit(self, base: Commit, schema: StructType) -> None:
        """Raise `SchemaMismatch` if the schema or layout differs from the existing table's."""
        if base.version and base.schema.simpleString() != schema.simpleString():
            raise SchemaMismatch(
                f"Table {self.path} holds {base.schema.simpleString()}, not {schema.simpleString()}"
            )
        if base.layout and self.layout and base.layout != self.layout:
            raise SchemaMismatch(
                f"Table {self.path} was created as {base.layout}, not {self.layout}"
            )

    def publish(
        self,
        base: Commit,
        schema: StructType,
        parts: Parts,
        markers: ProgressMarkers | None = None,
    ) -> Commit:
        """Commit `parts` as the table's contents. Raise `CommitConflict` if `base` is stale."""
        self.require_fit(base, schema)
        markers = {**base.marks, **(markers or {})}
        layout = base.layout or self.layout
        commit = Commit(
            base.version + 1, schema.jsonValue(), dict(parts), markers, layout
        )
        file_name = _commit_file_name(commit.version)
        if not folders.create_file_atomically(
            self.spark, self._notes, file_name, json.dumps(asdict(commit))
        ):
            raise CommitConflict(
                f"Another writer committed version {commit.version} of {self.path}"
            )
        return commit

    def unused_folders(self) -> list[str]:
        """List folders from superseded and failed writes, for a retention policy to remove between runs."""
        commit = self.latest()
        used = set(commit.parts_of(*commit.parts))
        unused = []
        for name in folders.list_child_names(self.spark, f"{self.path}/data"):
            parts = set().union(
                *self._parts_in(write_dir := f"data/{name}").values()
            ) or {write_dir}
            unused += parts - used if parts & used else [write_dir]
        return sorted(map(self.location, unused))

    def _parts_in(self, write_dir: str) -> Parts:
        """List a write's parts by role: one folder per role, or one per role and partition."""

        def list_partitions(folder: str) -> list[str]:
            names = folders.glob_names(self.spark, f"{self.location(folder)}/*=*")
            return [f"{folder}/{name}" for name in names]

        return {
            role_dir.rpartition("=")[2]: list_partitions(role_dir) or [role_dir]
            for role_dir in list_partitions(write_dir)
        }


class StoredTable(Protocol):
    """A table backed by a commit log, readable as a DataFrame or through a catalog view."""

    log: CommitLog

    def read(self, commit: Commit | None = None) -> DataFrame: ...

    def as_sql(self, commit: Commit) -> str: ...


@dataclass(frozen=True)
class RoleFilteredTable:
    """A `StoredTable` that exposes the rows belonging to any of the given roles."""

    log: CommitLog
    roles: Sequence[str]

    def read(self, commit: Commit | None = None) -> DataFrame:
        return self.log.scan(commit or self.log.latest(), *self.roles)

    def as_sql(self, commit: Commit) -> str:
        return self.log.scan_sql(commit, *self.roles)
