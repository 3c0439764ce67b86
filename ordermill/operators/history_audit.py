"""Validate, repair and inspect SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import instant
from ordermill.functions.logic import any_of, first_matching_label
from ordermill.operators.timeline import Timeline
from ordermill.operators.versioning import business_columns


def build_audit_rules(
    history: DataFrame, timeline: Timeline
) -> tuple[DataFrame, Mapping[str, Column]]:
    """Return the versions with lag and lead columns added, and the violation condition for each rule."""
    is_active = F.col("is_active")
    end = F.col("end_date")
    next_start = F.col("next_start")
    versions = timeline.look(
        history,
        back={"active_before": F.when(is_active, True)},
        ahead={
            "active_after": F.when(is_active, True),
            "next_start": F.col("start_date"),
        },
    )
    has_other_active = F.coalesce("active_before", "active_after", F.lit(False))
    return versions, {
        "active_with_end": is_active & end.isNotNull(),
        "closed_without_end": ~is_active & end.isNull(),
        "end_before_start": end < F.col("start_date"),
        "op_ts_missing": F.isnull("op_ts"),
        "several_active": is_active & has_other_active,
        "none_active": ~is_active & ~has_other_active & next_start.isNull(),
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "gap": end < next_start,
    }


def breaches(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per version and violated rule. The result is empty for a valid history."""
    versions, rules = build_audit_rules(
        history, Timeline.of(history, key, "start_date")
    )
    violated_rules = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    )
    return (
        versions.filter(any_of(rules.values()))
        .select(*key, "start_date", F.explode(violated_rules).alias("rule_name"))
        .filter("rule_name IS NOT NULL")
    )


def breach_counts(history: DataFrame, key: Sequence[str]) -> dict[str, int]:
    """Count the versions that violate each rule, omitting rules with no violations."""
    counts = breaches(history, key).groupBy("rule_name").count()
    return {rule_name: count for rule_name, count in counts.collect()}


def repair(history: DataFrame, key: Sequence[str], as_of: datetime) -> DataFrame:
    """Close each version at the next one's start, leave the latest open, and flag changed rows as `repaired`."""
    versions = Timeline.of(history, key, "start_date").look(
        history, ahead={"next_start": F.col("start_date")}
    )
    expected_end = F.col("next_start")
    needs_repair = (
        (F.col("is_active") != expected_end.isNull())
        | ~expected_end.eqNullSafe(F.col("end_date"))
        | F.isnull("op_ts")
    )
    return versions.withColumns(
        {
            "is_active": expected_end.isNull(),
            "end_date": expected_end,
            "op_ts": F.when(needs_repair, instant(as_of)).otherwise(F.col("op_ts")),
            "repaired": needs_repair,
        }
    ).drop("next_start")


def roll_back(
    history: DataFrame, restore_point: datetime, as_of: datetime
) -> DataFrame:
    """Roll each version back to `restore_point`, with an `outcome` of withdrawn, reopened or kept."""
    cutoff = instant(restore_point)
    outcome = first_matching_label(
        {
            "withdrawn": F.col("start_date") > cutoff,
            "reopened": F.col("end_date") > cutoff,
            "kept": F.lit(True),
        }
    )
    is_reopened = F.col("outcome") == "reopened"
    return history.withColumn("outcome", outcome).withColumns(
        {
            "is_active": F.col("is_active") | is_reopened,
            "end_date": F.when(~is_reopened, F.col("end_date")),
            "op_ts": F.when(is_reopened, instant(as_of)).otherwise(F.col("op_ts")),
        }
    )


def find_field_changes(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per field changed between consecutive versions, with old and new values as strings."""
    tracked_columns = business_columns(history, without=key)
    versions = Timeline.of(history, key, "start_date").look(
        history, back={"previous": F.struct(*tracked_columns)}
    )
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in tracked_columns
    ]
    return (
        versions.filter("previous IS NOT NULL")
        .select(
            *key, F.col("start_date").alias("changed_at"), F.inline(F.array(*fields))
        )
        .filter("NOT old_value <=> new_value")
    )


def find_redundant_versions(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return versions with the same values as the previous version, and when those values last changed."""
    attributes = F.struct(*business_columns(history, without=key))
    start = F.col("start_date")
    timeline = Timeline.of(history, key, "start_date")
    versions = timeline.look(history, back={"previous": attributes}).select(
        *key, start, attributes.eqNullSafe(F.col("previous")).alias("repeats")
    )
    versions = timeline.look(
        versions, back={"unchanged_since": F.when(~F.col("repeats"), start)}
    )
    return versions.filter("repeats").drop("repeats")
