"""Helpers for reproducible model training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def order_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort rows by their unique key, so the layout is the same in every session.

    Seeded estimators sample rows by position, so the same data would otherwise produce a different
    model whenever its file layout or row order changed.
    """
    # Every iteration relaunches all tasks, so scale sublinearly: 32 for a million rows, 1,000 for a billion.
    num_partitions = math.ceil(math.sqrt(row_count / 1_000))
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
