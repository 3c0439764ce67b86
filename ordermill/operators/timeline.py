"""Skew-resistant lag/lead lookups, running totals and as-of joins over time-ordered rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.joins import splittable_join

# The maximum timeline length for a single task, and the number of time slices for longer timelines.
MAX_STEPS = 20_000
SLICES = 2_048

_SLICE = "_slice"


def roughly_distinct(column: Column | str) -> Column:
    return F.approx_count_distinct(column, rsd=0.2)


@dataclass(frozen=True)
class Timeline:
    """Window operations over data with at most one row per key and timestamp.

    `cuts` are the boundaries, in epoch microseconds, of time slices processed by separate tasks.
    """

    key: Sequence[str]
    instant: str
    cuts: Sequence[int] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        timestamp_col: str,
        num_timestamps: int | None = None,
    ) -> Timeline:
        """Build a timeline, with time slices if any key could have too many rows for one task.

        The distinct timestamp count bounds the rows per key, and is low for nightly loads. When it is
        high, time is split at its quantiles, so each slice gets a small share of even the hottest key.
        Pass an approximate `num_timestamps` to skip the scan that counts them.
        """
        if num_timestamps is None:
            num_timestamps = rows.agg(roughly_distinct(timestamp_col)).first()[0]
        if num_timestamps <= MAX_STEPS:
            return cls(key, timestamp_col)
        probabilities = [i / SLICES for i in range(1, SLICES)]
        boundaries = rows.select(
            F.unix_micros(timestamp_col).alias("at")
        ).approxQuantile("at", probabilities, 1e-4)
        return cls(
            key, timestamp_col, sorted({int(boundary) for boundary in boundaries})
        )

    def look(
        self,
        rows: DataFrame,
        back: Mapping[str, Column] | None = None,
        ahead: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add each expression's previous (`back`) or next (`ahead`) non-null value within the key."""
        back, ahead = back or {}, ahead or {}
        rows = rows.withColumns({**back, **ahead})

        def apply_lag_lead(
            df: DataFrame, partition_cols: Sequence[str], order_col: str
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(order_col)
            window_funcs = {
                **dict.fromkeys(back, "lag"),
                **dict.fromkeys(ahead, "lead"),
            }
            return df.withColumns(
                {
                    name: F.expr(f"{func}(`{name}`) IGNORE NULLS").over(window)
                    for name, func in window_funcs.items()
                }
            )

        if not self.cuts:
            return apply_lag_lead(rows, self.key, self.instant)

        # Process slices independently; values from other slices come from one summary row per slice.
        slice_key = [*self.key, _SLICE]
        value_cols = [*back, *ahead]
        # Input partitioned by key alone would satisfy the window and leave each key in a single task.
        sliced_df = self._sliced(rows).repartition(*slice_key)
        boundary_values = [
            agg_func(name, F.when(F.isnotnull(name), F.col(self.instant))).alias(name)
            for agg_func, exprs in ((F.max_by, back), (F.min_by, ahead))
            for name in exprs
        ]
        cross_slice_df = apply_lag_lead(
            sliced_df.groupBy(*slice_key).agg(*boundary_values), self.key, _SLICE
        )
        return (
            apply_lag_lead(sliced_df, slice_key, self.instant)
            .join(
                cross_slice_df.select(
                    *slice_key, F.struct(*value_cols).alias("_beyond")
                ),
                slice_key,
                "left",
            )
            .withColumns(
                {name: F.coalesce(name, F.col("_beyond")[name]) for name in value_cols}
            )
            .select(*rows.columns)
        )

    def running_total(
        self, rows: DataFrame, value_col: str, name: str, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Add the cumulative sum of `value_col` as `name`. Expects one row per group and timestamp."""
        # No window partition has more than about MAX_STEPS or SLICES rows.
        group_window = Window.partitionBy(*group_cols)
        if not self.cuts:
            return rows.withColumn(
                name, F.sum(value_col).over(group_window.orderBy(self.instant))
            )
        sliced_df = self._sliced(rows)
        slice_key = [*group_cols, _SLICE]
        totals_df = sliced_df.groupBy(*slice_key).agg(F.sum(value_col).alias(value_col))
        slice_offset = F.sum(value_col).over(group_window.orderBy(_SLICE)) - F.col(
            value_col
        )
        slice_running_total = F.sum(value_col).over(
            Window.partitionBy(*slice_key).orderBy(self.instant)
        )
        return sliced_df.join(
            totals_df.select(*slice_key, slice_offset.alias("_earlier")), slice_key
        ).select(*rows.columns, (F.col("_earlier") + slice_running_total).alias(name))

    def _sliced(self, rows: DataFrame) -> DataFrame:
        splits = [-math.inf, *sorted(set(map(float, self.cuts))), math.inf]
        micros_df = rows.withColumn(
            "_micros", F.unix_micros(self.instant).cast("double")
        )
        bucketizer = Bucketizer(splits=splits, inputCol="_micros", outputCol=_SLICE)
        return bucketizer.transform(micros_df).drop("_micros")


def as_of_join(
    facts: DataFrame, updates: DataFrame, timestamp_col: str, timeline: Timeline
) -> DataFrame:
    """Join each fact to the update effective at its timestamp (`in_effect`) and the next one (`upcoming`).

    Both are structs of the update's non-key columns, or null. If updates share a key and timestamp,
    the smallest is used. Only the facts' distinct timestamps are added to the timeline, so a key's
    facts are never joined to all of its updates or shuffled into a single task.
    """
    key, loaded_at = timeline.key, timeline.instant
    attributes = F.struct(*[name for name in updates.columns if name not in key])
    fact_times_df = facts.select(
        *key, F.col(timestamp_col).alias(loaded_at), F.lit(True).alias("asked")
    )
    events_df = (
        updates.select(*key, loaded_at, attributes.alias("delivered"))
        .unionByName(fact_times_df, allowMissingColumns=True)
        .groupBy(*key, loaded_at)
        .agg(F.min("delivered").alias("delivered"), F.bool_or("asked").alias("asked"))
    )
    lookup_df = timeline.look(
        events_df,
        back={"earlier": F.col("delivered")},
        ahead={"upcoming": F.col("delivered")},
    ).filter("asked")
    in_effect = F.coalesce("delivered", "earlier").alias("in_effect")
    lookup_df = lookup_df.select(
        *key, F.col(loaded_at).alias(timestamp_col), in_effect, "upcoming"
    )
    return splittable_join(facts, lookup_df, [*key, timestamp_col], "left")
