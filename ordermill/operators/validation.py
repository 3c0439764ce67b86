"""Named validation rules, and helpers to split an input into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermill.functions.dates import parse_iso_date
from ordermill.functions.logic import all_matching_labels, any_of, first_matching_label
from ordermill.functions.text import is_blank
from ordermill.operators.picking import DUPLICATE_KEY, first_per_key, flag_duplicates
from ordermill.schemas import TEXT, Feed
from ordermill.sources.folders import ScratchStorage

# Maps each rejection reason to the condition that triggers it, in order of precedence.
Rules = Mapping[str, Column]


def entry_rules(feed: Feed) -> Rules:
    """Return the customer-order job's rules: IDs must be positive and names must not be blank."""
    rules = {}
    for field in feed.schema:
        if field.dataType == TEXT:
            rules[f"{field.name}_blank"] = is_blank(field.name)
        else:
            rules[f"{field.name}_null"] = F.isnull(field.name)
            rules[f"{field.name}_not_positive"] = F.col(field.name) <= 0
    return rules


def order_line_rules() -> Rules:
    """Return the order line rules: price and quantity must be positive and the date must be valid."""
    return {
        "price_missing": F.isnull("price_per_unit"),
        "price_not_positive": F.col("price_per_unit") <= 0,
        "qty_missing": F.isnull("qty"),
        "qty_not_positive": F.col("qty") <= 0,
        "date_invalid": parse_iso_date(F.col("order_date")).isNull(),
    }


def is_valid(feed: Feed) -> Column:
    return ~any_of(entry_rules(feed).values())


def accepted(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the smallest valid row per key."""
    return first_per_key(rows.filter(is_valid(feed)).select(*feed.columns), [feed.key])


def find_violations(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return rows that violate any rule, listing all violations in `reasons`."""
    return rows.filter(any_of(rules.values())).withColumn(
        "reasons", all_matching_labels(rules)
    )


@dataclass(frozen=True)
class ValidationCounts:
    read_rows: int = 0
    invalid_rows: int = 0
    duplicate_rows: int = 0
    valid_rows: int = 0


@dataclass(frozen=True)
class ValidationResult:
    """Validation output: every input row is either in `accepted`, or in `rejected` with a reason."""

    accepted: DataFrame
    rejected: DataFrame
    counts: ValidationCounts


def validate_and_deduplicate(
    rows: DataFrame,
    rules: Rules,
    unique_key: str | None,
    scratch: ScratchStorage,
    within: Sequence[str] = (),
) -> ValidationResult:
    """Reject rows that violate a rule, then deduplicate on `unique_key`, keeping the smallest row.

    Uniqueness is enforced per group of `within` columns. The input is parsed, validated and counted
    in a single pass and materialized in `scratch`.
    """
    reason = F.col("reason")
    observation = Observation()
    validated_df = rows.withColumn("reason", first_matching_label(rules))
    if unique_key:
        flagged_df = flag_duplicates(
            validated_df, [*within, unique_key], eligible=reason.isNull()
        )
        rejection_reason = F.when(F.col("is_repeat"), DUPLICATE_KEY).otherwise(reason)
        validated_df = flagged_df.select(
            *rows.columns, rejection_reason.alias("reason")
        )
    validated_df = scratch.keep(
        validated_df.observe(
            observation,
            F.count("*").alias("read_rows"),
            F.count_if(reason != DUPLICATE_KEY).alias("invalid_rows"),
            F.count_if(reason == DUPLICATE_KEY).alias("duplicate_rows"),
            F.count_if(reason.isNull()).alias("valid_rows"),
        )
    )
    return ValidationResult(
        validated_df.filter(reason.isNull()).drop("reason"),
        validated_df.filter(reason.isNotNull()),
        ValidationCounts(**observation.get),
    )
