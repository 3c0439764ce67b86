"""Entity resolution for duplicate customer records that exact deduplication misses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.text import has_value, normalize_text
from ordermill.operators.components import connected_components
from ordermill.operators.joins import splittable_join
from ordermill.sources.folders import ScratchStorage

_DIGEST_LENGTH = 64


def resolve_identities(
    customers: DataFrame, scratch: ScratchStorage, max_ids_per_address: int = 5
) -> DataFrame:
    """Group customer ids into connected components by shared email, labeled with their smallest id.

    Addresses used by more than `max_ids_per_address` ids are treated as placeholders and ignored.
    """
    customers_with_id = customers.filter(has_value(F.col("cust_id")))
    address_ids = (
        customers_with_id.filter(F.col("email_id").contains("@"))
        .select(
            normalize_text("email_id").alias("address"), F.col("cust_id").alias("node")
        )
        .distinct()
    )
    shared_addresses = address_ids.groupBy("address").agg(
        F.min("node").alias("other"), F.count("*").alias("ids")
    )
    shared_addresses = shared_addresses.filter(
        F.col("ids").between(2, max_ids_per_address)
    )
    edges = (
        splittable_join(address_ids, shared_addresses, ["address"])
        .filter("node != other")
        .select("node", "other")
    )

    components = scratch.keep(connected_components(scratch.keep(edges), scratch))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    customer_groups = splittable_join(
        components, groups, ["component"]
    ).withColumnRenamed("node", "cust_id")
    return (
        customers_with_id.select("cust_id")
        .distinct()
        .join(customer_groups, "cust_id", "left")
        .select(
            "cust_id",
            F.coalesce("group_id", "cust_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def find_similar_names(customers: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return the match count and nearest match for customers with a same-region name within one edit.

    Identical names are grouped first, so even a very common name is matched only once.
    """
    name_key = ["cust_region", "name"]
    normalized = customers.select(
        "cust_id", "cust_region", normalize_text("cust_name").alias("name")
    )
    # Spark applies the rank limit in every task before the shuffle.
    rank = F.row_number().over(Window.partitionBy(*name_key).orderBy("cust_id"))
    second_ids = normalized.withColumn("place", rank).filter("place = 2")
    names = scratch.keep(
        normalized.groupBy(*name_key)
        .agg(F.min("cust_id").alias("id"), F.count("*").alias("bearers"))
        .join(
            second_ids.select(*name_key, F.col("cust_id").alias("second_id")),
            name_key,
            "left",
        )
    )

    has_exact_match = F.col("bearers") > 1
    matched = names.join(_find_single_edit_matches(names), "id", "left")
    matched = matched.filter(has_exact_match | F.isnotnull("near_id"))
    exact_match_id = F.coalesce(F.nullif("id", "cust_id"), "second_id")
    return splittable_join(normalized, matched, name_key).select(
        "cust_id",
        (F.col("bearers") - 1 + F.coalesce("near_bearers", F.lit(0))).alias(
            "match_count"
        ),
        F.coalesce(exact_match_id, "near_id").alias("nearest_cust_id"),
        (~has_exact_match).cast("int").alias("name_distance"),
    )


def _find_single_edit_matches(names: DataFrame) -> DataFrame:
    """For each name `id`, return the smallest id and customer count of same-region names at edit distance 1.

    To avoid pairwise comparison, each name is expanded to itself and its single-character deletions.
    Two names differ by a substitution if deleting the same position makes them equal, and by an insertion
    if one is a deletion of the other. Only distinct names one character longer share a deletion variant,
    so window partition size is bounded by the alphabet rather than the number of customers.
    """
    name = F.col("name")
    position = F.col("position")
    one = F.lit(1)
    is_original = position == 0
    is_longer = F.col("is_longer")
    variant = F.when(is_original, name).otherwise(
        F.overlay(name, F.lit(""), position, one)
    )
    # Deleting any character in a repeated run gives the same variant, which must count as one insertion.
    is_run_start = (position == 1) | (
        name.substr(position, one) != name.substr(position - 1, one)
    )
    variants = (
        names.withColumn("position", F.explode(F.sequence(F.lit(0), F.length(name))))
        .withColumns({"text": variant, "is_longer": ~is_original & is_run_start})
        .withColumn("text", _hash_if_long(F.col("text")))
    )

    variant_window = Window.partitionBy("text", "cust_region")
    deletion_window = (
        Window.partitionBy("text", "cust_region", "position")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def aggregate_indel_matches(
        agg_fn: Callable[[Column], Column], column: str
    ) -> Column:
        longer, original = (
            agg_fn(F.when(condition, F.col(column)))
            for condition in (is_longer, is_original)
        )
        return F.when(is_original, longer.over(variant_window)).when(
            is_longer, original.over(variant_window)
        )

    first_id, second_id = (
        F.nth_value("id", rank).over(deletion_window) for rank in (1, 2)
    )
    substitution_match_count = F.sum("bearers").over(deletion_window) - F.col("bearers")
    return (
        variants.withColumns(
            {
                "near_id": aggregate_indel_matches(F.min, "id"),
                "near_bearers": aggregate_indel_matches(F.sum, "bearers"),
            }
        )
        .withColumns(
            {
                "near_id": F.least(
                    "near_id",
                    F.when(first_id == F.col("id"), second_id).otherwise(first_id),
                ),
                "near_bearers": F.coalesce("near_bearers", F.lit(0))
                + substitution_match_count,
            }
        )
        .filter("near_id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min("near_id").alias("near_id"),
            F.sum("near_bearers").alias("near_bearers"),
        )
    )


def _hash_if_long(text: Column) -> Column:
    """Replace long strings with their SHA-256 so shuffle size is not quadratic in name length."""
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))
