"""String predicates and transformations. Trimming removes only spaces, not tabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel strings that source systems use for null in text fields.
NULL_MARKERS = ("Null", "null", "NULL")


def is_blank(column: str) -> Column:
    """Check whether the value is null, empty or only spaces."""
    return F.isnull(column) | (F.trim(column) == "")


def has_value(text: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Check that the value is not null, empty or an exact match for one of `null_markers`."""
    return text.isNotNull() & ~text.isin("", *null_markers)


def full_name(first_name_col: str, last_name_col: str) -> Column:
    """Trim and title-case both names and join them with a space. Return null if either is null."""
    return F.concat(
        F.initcap(F.trim(first_name_col)), F.lit(" "), F.initcap(F.trim(last_name_col))
    )


def normalize_text(column: str) -> Column:
    """Trim and lowercase user-entered text for matching."""
    return F.lower(F.trim(column))
