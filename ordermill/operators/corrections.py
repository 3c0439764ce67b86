"""Match manual corrections to rejected rows.

A correction identifies a row by all its original values, using null-safe equality and treating empty
strings as null. Corrections are ordered by corrected_on, then correction_id. They are deduplicated to
one per original row before joining, since many identical rejects can each match many corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.logic import first_matching_label
from ordermill.operators.joins import splittable_join
from ordermill.operators.validation import is_valid
from ordermill.schemas import TEXT, Feed

LOADED = "loaded"


def _row_struct(feed: Feed) -> Column:
    values = (
        F.nullif(c.name, F.lit("")) if c.dataType == TEXT else F.col(c.name)
        for c in feed.schema
    )
    return F.struct(*(value.alias(name) for value, name in zip(values, feed.columns)))


def _candidates(corrections: DataFrame, feed: Feed, is_pending: Column) -> DataFrame:
    """Return each `old_row` that has corrections, with the first valid one (or null) as `candidate`.

    Corrections that are already applied rank ahead of pending ones.
    """
    new_values = (F.col(f"new_{name}").alias(name) for name in feed.columns)
    rank = F.struct(is_pending.alias("pending"), "corrected_on", "correction_id").alias(
        "rank"
    )
    corrected_rows = corrections.select(
        _row_struct(feed).alias("old_row"), rank, *new_values
    )
    candidate = F.when(
        is_valid(feed), F.struct("rank", F.struct(*feed.columns).alias("new_row"))
    )
    return corrected_rows.groupBy("old_row").agg(F.min(candidate).alias("candidate"))


def corrected(df: DataFrame, corrections: DataFrame, feed: Feed) -> DataFrame:
    """Return all rows, replacing each invalid row with its first valid correction, if any."""
    invalid_df = df.filter(~is_valid(feed)).withColumn("old_row", _row_struct(feed))
    invalid_df = splittable_join(
        invalid_df, _candidates(corrections, feed, F.lit(True)), ["old_row"], "left"
    )
    corrected_values = {
        name: F.coalesce(f"candidate.new_row.{name}", name) for name in feed.columns
    }
    return df.filter(is_valid(feed)).union(
        invalid_df.withColumns(corrected_values).select(*df.columns)
    )


def resolve_reject_statuses(
    rejects: DataFrame, corrections: DataFrame, accepted: DataFrame, feed: Feed
) -> DataFrame:
    """Return each distinct reject with `rejected_rows`, `status`, and its candidate's id and `new_row`.

    The status is `open` if there is no correction, `still_invalid` if none is valid, `key_taken` if an
    accepted row or an earlier candidate has the new key, and `loaded` otherwise. `accepted` rows carry
    the correction_id that loaded them, if any. Later data never displaces a loaded correction.
    """
    applied = (
        accepted.select("correction_id").dropna().withColumn("applied", F.lit(True))
    )
    candidates = _candidates(
        corrections.join(applied, "correction_id", "left"), feed, F.isnull("applied")
    )
    reject_counts = rejects.groupBy(_row_struct(feed).alias("old_row")).agg(
        F.count("*").alias("rejected_rows")
    )
    joined = reject_counts.join(
        candidates.withColumn("has_correction", F.lit(True)), "old_row", "left"
    )

    correction_id = F.col("candidate.rank.correction_id")
    correctable = joined.filter("candidate IS NOT NULL").withColumn(
        "new_key", F.col("candidate.new_row")[feed.key]
    )
    existing_keys = accepted.select(
        F.col(feed.key).alias("new_key"), F.struct("correction_id").alias("holder")
    )
    keys = correctable.groupBy("new_key").agg(
        F.min("candidate.rank").alias("first_claim")
    )
    existing_id = F.col("holder.correction_id")
    first_candidate_id = F.col("first_claim.correction_id")
    selected_id = F.when(F.isnull("holder"), first_candidate_id).otherwise(existing_id)
    keys = (
        keys.join(existing_keys, "new_key", "left")
        .groupBy("new_key")
        .agg(F.min(selected_id).alias("entitled"))
    )
    resolved = splittable_join(correctable, keys, ["new_key"])
    resolved = resolved.unionByName(
        joined.filter("candidate IS NULL"), allowMissingColumns=True
    )

    status = first_matching_label(
        {
            "open": F.isnull("has_correction"),
            "still_invalid": F.isnull("candidate"),
            LOADED: correction_id == F.col("entitled"),
            "key_taken": F.lit(True),
        }
    )
    return resolved.select(
        "old_row.*",
        "rejected_rows",
        status.alias("status"),
        correction_id,
        "candidate.new_row",
    )
