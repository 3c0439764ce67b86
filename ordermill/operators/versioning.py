"""SCD Type 2 versioning. A version is valid from start_date (inclusive) to end_date (exclusive).

The functions that update a history return only the versions they open or close, ready for
`HistoryTable.apply`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.errors import SettingsError
from ordermill.functions.dates import instant, add_microseconds
from ordermill.functions.logic import all_of, any_of, any_column_differs
from ordermill.operators.joins import (
    bloom_split,
    bloom_split_duplicates,
    splittable_join,
)
from ordermill.operators.picking import first_per_key, first_row, latest_per_key
from ordermill.operators.ranges import (
    LANE,
    SaltedPartitioner,
    repartition_by_key_range,
    is_large_input,
)
from ordermill.operators.timeline import Timeline
from ordermill.schemas import HISTORY_COLUMNS
from ordermill.session import run_concurrently
from ordermill.sources.folders import ScratchStorage


def business_columns(rows: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return [
        name
        for name in rows.columns
        if name not in {*HISTORY_COLUMNS, "loaded_at", LANE, *without}
    ]


def validity_columns(start: Column, end: Column) -> list[Column]:
    """Build the four history columns for a version, which is active if `end` is null."""
    values = [end.isNull(), start, end, F.coalesce(end, start)]
    return [value.alias(name) for value, name in zip(values, HISTORY_COLUMNS)]


def in_force(at: Column) -> Column:
    """Check whether a version's validity period contains `at`, regardless of is_active."""
    return (F.col("start_date") <= at) & (
        F.isnull("end_date") | (F.col("end_date") > at)
    )


def open_versions(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Add history columns that mark rows as active versions starting at `as_of`."""
    return rows.select(
        "*", *validity_columns(instant(as_of), F.lit(None).cast("timestamp"))
    )


def compute_merge_outcomes(
    active: DataFrame,
    incoming: DataFrame,
    timeline: Timeline,
    as_of: datetime,
    change_columns: Sequence[str] = (),
    lanes: SaltedPartitioner | None = None,
    include_kept: bool = False,
) -> DataFrame:
    """Compare one incoming row per key with the active versions of the history described by `timeline`.

    Returns versions with an `outcome`. Every incoming row starts at `as_of` and is labeled new, changed
    or unchanged. Unchanged rows match an active version and must not be stored. Active versions that
    differ from their incoming row are labeled closed. A corrupt key may have several active versions;
    each is compared separately. Keys missing from `incoming` are omitted. If `change_columns` is given,
    only those columns are used for change detection.

    Incoming rows already partitioned by `lanes` on the key are not reshuffled if they retain their salt.
    `include_kept` adds all other active versions unmodified, labeled kept; it requires an unsliced timeline.
    """
    tracked_cols = business_columns(incoming, without=timeline.key)
    start = F.col("stored.start_date")
    if not timeline.cuts:
        compare_cols = change_columns or tracked_cols
        return _compute_outcomes_by_key(
            active, incoming, timeline.key, as_of, compare_cols, lanes, include_kept
        )
    if include_kept:
        raise SettingsError("Kept versions cannot be listed for a timeline with cuts")

    incoming = incoming.drop(LANE)
    matched_outcome = F.when(F.col("all_superseded"), "changed").otherwise("unchanged")
    incoming_outcome = F.when(F.isnull("stored"), "new").when(
        start == F.col("latest_start"), matched_outcome
    )
    pair_outcomes = F.array(incoming_outcome, F.when(F.col("superseded"), "closed"))
    joined_df = _join_active_versions(
        incoming, active, timeline, change_columns or tracked_cols
    )
    outcomes_df = joined_df.withColumn("outcome", F.explode(pair_outcomes))

    is_closed = F.col("outcome") == "closed"
    as_of_ts = instant(as_of)
    values = {
        name: F.when(is_closed, F.col("stored")[name]).otherwise(F.col(name))
        for name in tracked_cols
    }
    validity_cols = validity_columns(
        F.when(is_closed, start).otherwise(as_of_ts), F.when(is_closed, as_of_ts)
    )
    versions_df = outcomes_df.filter("outcome IS NOT NULL").withColumns(values)
    return versions_df.select(*incoming.columns, *validity_cols, "outcome")


def _compute_outcomes_by_key(
    active: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    as_of: datetime,
    change_columns: Sequence[str],
    lanes: SaltedPartitioner | None,
    include_kept: bool,
) -> DataFrame:
    """Compute merge outcomes with one sort for both sides. All versions of a key must fit in one task."""
    is_stored = F.col("is_stored")
    compare_values = F.struct(*change_columns)
    as_of_ts = instant(as_of)
    # As in a join, a null in the key matches nothing.
    has_key = all_of(map(F.isnotnull, key))
    passthrough_cols = ["end_date", "op_ts"] if include_kept else []
    stored_df = lanes.dealt(active.filter(has_key)) if lanes else active.filter(has_key)
    stored_df = stored_df.select(
        *incoming.columns,
        "start_date",
        F.lit(True).alias("is_stored"),
        *passthrough_cols,
    )
    combined_df = incoming.select(
        "*", as_of_ts.alias("start_date"), F.lit(False).alias("is_stored")
    )
    combined_df = combined_df.unionByName(stored_df, allowMissingColumns=True)
    # Co-partitioned inputs are unioned partition by partition.
    combined_df, partition_cols = (
        (combined_df, [*key, LANE])
        if lanes
        else (repartition_by_key_range(combined_df, key), key)
    )
    # A leading hash makes the sort much faster; hashing the first column keeps a customer's rows together.
    combined_df = combined_df.withColumn("key_hash", F.xxhash64(key[0]))
    key_window = Window.partitionBy("key_hash", *partition_cols).orderBy(is_stored)
    key_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    incoming_values = F.when(
        ~F.first(is_stored).over(key_window), first_row(change_columns, key_window)
    )
    compared_df = combined_df.withColumn(
        "superseded", F.when(is_stored, compare_values != incoming_values)
    )
    compared_df = compared_df.withColumn(
        "all_superseded", F.every("superseded").over(key_window)
    )
    outcome = (
        F.when(is_stored, F.when(F.col("superseded"), "closed").otherwise("kept"))
        .when(F.isnull("all_superseded"), "new")
        .when(F.col("all_superseded"), "changed")
        .otherwise("unchanged")
    )
    computed_validity = validity_columns(
        F.col("start_date"), F.when(F.col("superseded"), as_of_ts)
    )
    validity_cols = [
        (
            F.when(outcome == "kept", F.col(name)).otherwise(expr).alias(name)
            if name in passthrough_cols
            else expr
        )
        for expr, name in zip(computed_validity, HISTORY_COLUMNS)
    ]
    versions_df = compared_df.select(
        *incoming.columns, *validity_cols, outcome.alias("outcome")
    ).drop(LANE)
    if not include_kept:
        return versions_df.filter("outcome != 'kept'")
    null_key_df = active.filter(~has_key).withColumn("outcome", F.lit("kept"))
    return versions_df.union(null_key_df.select(*versions_df.columns))


def _join_active_versions(
    incoming: DataFrame,
    active: DataFrame,
    timeline: Timeline,
    change_columns: Sequence[str],
) -> DataFrame:
    """Left-join incoming rows to their key's active versions, as a `stored` struct (null if unmatched)."""
    key = list(timeline.key)
    tracked_cols = business_columns(incoming, without=timeline.key)
    stored_df = active.select(
        *key, F.struct(*tracked_cols, "start_date").alias("stored")
    )
    is_superseded = F.isnotnull("stored") & any_column_differs(
        "incoming", "stored", change_columns
    )
    aggregations = {
        "all_superseded": F.every("superseded"),
        "latest_start": F.max("stored.start_date"),
    }

    # A key may have too many versions for one task, and Spark can only split them in an inner join.
    unmatched_df = incoming.join(stored_df.select(*key).distinct(), key, "left_anti")
    matched_df = splittable_join(incoming, stored_df, key)
    joined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    joined_df = joined_df.alias("incoming").withColumn("superseded", is_superseded)
    key_summary_df = joined_df.groupBy(*key).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return splittable_join(joined_df, key_summary_df, key)


def preview_merge(
    active: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    flags: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Classify each key as new, changed, unchanged or absent, relative to its latest active version.

    `flags` maps each output flag to a group of columns; the flag is true if any of them changed.
    """
    tracked_cols = business_columns(incoming, without=key)
    combined_df = active.select(
        *key, F.struct("start_date", *tracked_cols).alias("stored")
    ).unionByName(
        incoming.select(*key, F.struct(*tracked_cols).alias("incoming")),
        allowMissingColumns=True,
    )
    paired_df = (
        repartition_by_key_range(combined_df, key)
        .groupBy(F.xxhash64(*key), *key)
        .agg(F.max("stored").alias("stored"), F.max("incoming").alias("incoming"))
    )
    is_matched = F.isnotnull("stored") & F.isnotnull("incoming")
    changes = {
        flag: any_column_differs("stored", "incoming", columns)
        for flag, columns in flags.items()
    }
    change_type = (
        F.when(F.isnull("stored"), "new")
        .when(F.isnull("incoming"), "absent")
        .when(any_of(changes.values()), "changed")
        .otherwise("unchanged")
    )
    return paired_df.select(
        *key,
        change_type.alias("change_type"),
        *[
            F.when(is_matched, has_changed).alias(flag)
            for flag, has_changed in changes.items()
        ],
    )


def build_versions_from_drops(
    batches: DataFrame, timeline: Timeline, active: DataFrame | None = None
) -> DataFrame:
    """Build versions from any number of batches in a single pass. Expects one row per key and batch.

    A row starts a version if it differs from the previous row for its key. If the `active` versions
    of a stored history are given, the batches extend it: rows at or before the start of their key's
    active version are already loaded and are skipped, which makes the load idempotent.
    """
    key = list(timeline.key)
    columns = business_columns(batches)
    loaded_at = F.col(timeline.instant)
    attributes = F.struct(*business_columns(batches, without=key))
    if active is None:
        events_df = timeline.look(batches, back={"previous": attributes})
        changes_df = events_df.filter(~attributes.eqNullSafe(F.col("previous")))
        versions_df = timeline.look(changes_df, ahead={"next_start": loaded_at})
        return versions_df.select(
            *columns, *validity_columns(loaded_at, F.col("next_start"))
        )

    incoming_keys_df = batches.select(*key).distinct()
    latest_df = latest_per_key(
        active.join(incoming_keys_df, key, "left_semi"), key, "start_date"
    )
    latest_df = latest_df.select(*key, "start_date", attributes.alias("stored"))
    # A regular join shares its shuffle with the windows, which is safe while timelines are short.
    join = partial(splittable_join, batches) if timeline.cuts else batches.join
    unprocessed_df = join(latest_df, key, "left").filter(
        F.isnull("stored") | (loaded_at > F.col("start_date"))
    )
    events_df = timeline.look(unprocessed_df, back={"previous": attributes})
    changes_df = events_df.filter(
        ~attributes.eqNullSafe(F.coalesce("previous", "stored"))
    )
    versions_df = timeline.look(
        changes_df, back={"previous_start": loaded_at}, ahead={"next_start": loaded_at}
    )
    closes_stored = F.isnotnull("stored") & F.isnull("previous_start")
    return _explode_versions(
        versions_df,
        key,
        _version_struct(attributes, loaded_at, F.col("next_start")),
        F.when(
            closes_stored,
            _version_struct(F.col("stored"), F.col("start_date"), loaded_at),
        ),
    ).select(*columns, *HISTORY_COLUMNS)


def propagate_parent_changes(
    active: DataFrame,
    parent_batches: DataFrame,
    key: Sequence[str],
    parent_key: Sequence[str],
    latest_start: Column,
) -> DataFrame:
    """Version child rows, such as a customer's orders, when their denormalized parent attributes change.

    Each key's latest active version is updated from the batches loaded after its start. Change
    intervals are computed once per parent, so the far more numerous child rows only need a join.
    No active version may start after `latest_start`.
    """
    tracked_cols = business_columns(parent_batches, without=parent_key)
    attributes = F.struct(*tracked_cols)
    loaded_at = F.col("loaded_at")
    next_change = F.col("next_change")
    timeline = Timeline.of(parent_batches, parent_key, "loaded_at")
    events_df = first_per_key(parent_batches, [*parent_key, "loaded_at"])
    events_df = timeline.look(
        events_df, back={"previous": attributes, "previous_at": loaded_at}
    )
    events_df = events_df.withColumn(
        "is_change", ~attributes.eqNullSafe(F.col("previous"))
    )
    events_df = timeline.look(
        events_df, ahead={"next_change": F.when(F.col("is_change"), loaded_at)}
    )
    events_df = events_df.withColumn("delivered", attributes).drop(
        "previous", *tracked_cols
    )
    # An unchanged record only affects versions started since the previous batch; usually there are none.
    events_df = events_df.filter(
        F.col("is_change") | (F.col("previous_at") <= latest_start)
    )

    candidates_df = _get_candidate_versions(active, parent_batches, key, parent_key)
    if len(parent_key) == 1 and (
        partitioner := SaltedPartitioner.of(active, [*parent_key, *key])
    ):
        joined_df = partitioner.join(partitioner.dealt(candidates_df), events_df)
    else:
        joined_df = splittable_join(candidates_df, events_df, parent_key)

    # The first batch after a version's start is compared with that version even if the parent is unchanged.
    is_first = F.isnull("previous_at") | (F.col("previous_at") <= F.col("start_date"))
    opens_version = F.when(is_first, attributes != F.col("delivered")).otherwise(
        F.col("is_change")
    )
    stored_end = F.when(
        is_first, F.when(opens_version, loaded_at).otherwise(next_change)
    )
    return _explode_versions(
        joined_df.filter(
            (loaded_at > F.col("start_date")) & (is_first | F.col("is_change"))
        ),
        business_columns(active, without=tracked_cols),
        F.when(
            opens_version, _version_struct(F.col("delivered"), loaded_at, next_change)
        ),
        F.when(
            stored_end.isNotNull(),
            _version_struct(attributes, F.col("start_date"), stored_end),
        ),
    ).select(*active.columns)


def _get_candidate_versions(
    active: DataFrame,
    parent_batches: DataFrame,
    key: Sequence[str],
    parent_key: Sequence[str],
) -> DataFrame:
    """Return the latest active version per key for incoming parents, plus a few Bloom filter false positives."""

    def get_latest_affected(versions: DataFrame) -> DataFrame:
        parent_keys_df = parent_batches.select(*parent_key).distinct()
        affected_df = splittable_join(versions, parent_keys_df, parent_key, "left_semi")
        return latest_per_key(affected_df, key, "start_date")

    if not is_large_input(active):
        return get_latest_affected(active)
    # Only corrupt keys have several active versions, so nearly all rows skip the join and deduplication shuffles.
    possible_duplicates_df, unique_df = bloom_split_duplicates(
        bloom_split(active, parent_batches, parent_key)[0], key
    )
    return unique_df.unionByName(get_latest_affected(possible_duplicates_df))


def join_histories(
    children: DataFrame, parents: DataFrame, timeline: Timeline, scratch: ScratchStorage
) -> DataFrame:
    """Temporally join two histories, returning one version per overlap of a child and a parent version.

    `timeline` must use the parent key, and parent versions must be contiguous. They are numbered, each
    child looks up the version numbers effective at its first and last timestamp, and an equi-join
    fetches that range. Cost therefore scales with the output, however many versions each side has.
    """
    join_key = list(timeline.key)
    timestamp_col = timeline.instant
    children, parents = run_concurrently(
        scratch.spark, *(partial(scratch.keep, df) for df in (children, parents))
    )
    bounds = {
        "first": F.col("start_date"),
        "last": F.coalesce(add_microseconds("end_date", -1), instant(datetime.max)),
    }
    child_times_df = children.select(
        *join_key,
        F.explode(F.array(*bounds.values())).alias(timestamp_col),
        F.lit(0).alias("opens"),
    )
    events_df = child_times_df.union(parents.select(*join_key, "start_date", F.lit(1)))
    events_df = events_df.groupBy(*join_key, timestamp_col).agg(
        F.max("opens").alias("opens")
    )
    version_numbers_df = scratch.keep(
        timeline.running_total(events_df, "opens", "number", join_key).drop("opens")
    )

    def add_version_number(
        versions: DataFrame, name: str, timestamp: Column
    ) -> DataFrame:
        lookup_df = version_numbers_df.withColumnRenamed("number", name)
        return splittable_join(
            versions.withColumn(timestamp_col, timestamp),
            lookup_df,
            [*join_key, timestamp_col],
        ).drop(timestamp_col)

    columns = business_columns(children) + business_columns(parents, without=join_key)
    for name, timestamp in bounds.items():
        children = add_version_number(children, name, timestamp)
    overlapping_version = F.explode(F.sequence(F.greatest("first", F.lit(1)), "last"))
    parents = add_version_number(parents, "number", F.col("start_date")).drop(
        "is_active", "op_ts"
    )
    parents = parents.withColumnsRenamed(
        {"start_date": "parent_start", "end_date": "parent_end"}
    )
    children = children.filter("last > 0").withColumn("number", overlapping_version)
    joined_df = splittable_join(children, parents, [*join_key, "number"])
    start = F.greatest("start_date", "parent_start")
    end = F.least("end_date", "parent_end")
    return joined_df.select(*columns, *validity_columns(start, end))


def _version_struct(attributes: Column, start: Column, end: Column) -> Column:
    return F.struct(attributes.alias("details"), start.alias("start"), end.alias("end"))


def _explode_versions(
    rows: DataFrame, passthrough_cols: Sequence[str], *versions: Column
) -> DataFrame:
    """Return one row for each non-null struct in `versions`."""
    exploded_df = rows.select(*passthrough_cols, F.inline(F.array(*versions))).filter(
        "start IS NOT NULL"
    )
    return exploded_df.select(
        *passthrough_cols, "details.*", *validity_columns(F.col("start"), F.col("end"))
    )
