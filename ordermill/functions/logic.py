"""Multi-column predicates and conditional aggregates."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [F.when(condition, label) for label, condition in cases.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in cases.items()]
    )


def any_column_differs(left: str, right: str, columns: Iterable[str]) -> Column:
    """Check whether two structs or aliased tables differ in any of `columns`, using null-safe equality."""
    return any_of(
        ~F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
        for name in columns
    )


def sum_where(condition: Column, count: Column | str) -> Column:
    """Sum `count` over the rows matching `condition`, returning 0 if none match."""
    count = F.col(count) if isinstance(count, str) else count
    return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))


def exceeds_percentage(
    count: Column | int, total: Column | int, threshold_pct: float
) -> Column | bool:
    """Check whether count / total exceeds `threshold_pct` percent, using exact integer arithmetic."""
    threshold = Fraction(str(threshold_pct)) / 100
    return count * threshold.denominator > total * threshold.numerator
