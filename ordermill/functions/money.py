"""Monetary expressions. Amounts are always decimals, so totals are exact and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schemas import TOTAL


def line_amount() -> Column:
    """Return unit price times quantity, or null if either is null."""
    return F.col("price_per_unit") * F.col("qty")


def total(amount: Column | str) -> Column:
    """Sum `amount` and cast to the shared `TOTAL` type. Return null if there are no non-null amounts."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)
