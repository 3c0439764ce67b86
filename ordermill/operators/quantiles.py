"""Exact quantiles without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Log-scale bins are 0.1 percent wide, so even the full decimal range needs fewer than 200,000.
_BANDS_PER_E_FOLD = 1_000


def compute_exact_quantiles(
    rows: DataFrame, group_col: str, value_col: str, steps: int
) -> DataFrame:
    """Return the value at rank ceil(n * step / steps) for each group and `step` from 1 to steps - 1.

    Values are first counted in narrow histogram bins; only bins containing a target rank are sorted.
    Neither column may contain nulls.
    """
    magnitude = F.floor(
        F.log1p(F.abs(F.col(value_col).cast("double"))) * _BANDS_PER_E_FOLD
    )
    bin_id = F.coalesce(
        F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude), F.lit(0)
    )
    counts_df = (
        rows.groupBy(group_col, value_col)
        .agg(F.count("*").alias("n"))
        .withColumn("band", bin_id)
    )

    group_window = Window.partitionBy(group_col)
    histogram_df = counts_df.groupBy(group_col, "band").agg(F.sum("n").alias("n"))
    target_bins_df = (
        histogram_df.withColumns(
            {
                "below": F.sum("n").over(group_window.orderBy("band")) - F.col("n"),
                "size": F.sum("n").over(group_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))))
        .withColumn(
            "position", F.expr(f"(size * step + {steps - 1}) div {steps} - below")
        )
        .filter("position BETWEEN 1 AND n")
        .select(group_col, "band", "step", "position")
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy(group_col, "step").orderBy(value_col)
    )
    return (
        counts_df.join(target_bins_df, [group_col, "band"])
        .withColumn("reached", cumulative_count)
        .filter("position BETWEEN reached - n + 1 AND reached")
        .select(group_col, "step", value_col)
    )
