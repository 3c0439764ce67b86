"""Remove duplicates and rows with missing values or null markers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions.logic import all_of, any_of, first_matching_label
from ordermill.functions.text import NULL_MARKERS, has_value


@dataclass(frozen=True)
class CleaningCounts:
    """Row counts by cleaning outcome. Each row is counted under the first category that applies."""

    read_rows: int = 0
    malformed_rows: int = 0
    null_rows: int = 0
    marker_rows: int = 0
    duplicate_rows: int = 0
    kept_rows: int = 0


def is_clean(df: DataFrame, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Check that no field is null, empty or a null marker. Markers only apply to string columns."""
    return all_of(
        has_value(F.col(name), null_markers) if dtype == "string" else F.isnotnull(name)
        for name, dtype in df.dtypes
    )


def clean(df: DataFrame, null_markers: Sequence[str] = NULL_MARKERS) -> DataFrame:
    """Return the clean rows without deduplicating them. The filter is pushed down to the scan."""
    return df.filter(is_clean(df, null_markers))


def count_and_classify_rows(
    df: DataFrame,
    null_markers: Sequence[str] = NULL_MARKERS,
    malformed_flag: str | None = None,
) -> DataFrame:
    """Return each distinct row with its `defect` (null if clean) and occurrence count (`copies`).

    `malformed_flag` names a metadata column that flags malformed rows and is not treated as row data.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name != malformed_flag}
    string_columns = [
        F.col(name) for name, dtype in dtypes.items() if dtype == "string"
    ]
    defect = first_matching_label(
        {
            "malformed": F.col(malformed_flag) if malformed_flag else F.lit(False),
            "null": any_of(
                [*map(F.isnull, dtypes), *(column == "" for column in string_columns)]
            ),
            "marker": any_of(column.isin(*null_markers) for column in string_columns),
        }
    )
    return df.groupBy(*dtypes, defect.alias("defect")).agg(F.count("*").alias("copies"))


def cleaning_count_aggregates() -> list[Column]:
    """Return one aggregate per `CleaningCounts` field, for the output of `count_and_classify_rows`."""
    copies, defect = F.col("copies"), F.col("defect")
    count_exprs = {
        "read_rows": copies,
        "malformed_rows": F.when(defect == "malformed", copies),
        "null_rows": F.when(defect == "null", copies),
        "marker_rows": F.when(defect == "marker", copies),
        "duplicate_rows": F.when(defect.isNull(), copies - 1),
        "kept_rows": F.when(defect.isNull(), 1),
    }
    return [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name)
        for name, expr in count_exprs.items()
    ]


def select_clean_rows(classified_df: DataFrame, observation: Observation) -> DataFrame:
    """Select the clean rows from the output of `count_and_classify_rows`.

    Writing the result populates `observation` without an extra pass over the data.
    """
    return (
        classified_df.observe(observation, *cleaning_count_aggregates())
        .filter("defect IS NULL")
        .drop("defect", "copies")
    )
