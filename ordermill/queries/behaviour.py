"""Queries for customer identity resolution and purchasing behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import baskets, customers, identity
from ordermill.sources.folders import ScratchStorage
from ordermill.sources.tables import read_table

_NEW_YEAR = date(2024, 1, 1)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, today: date = _NEW_YEAR
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores relative to all customers."""
    history = read_table(spark, data_dir, "order_summary")
    return customers.compute_rfm_scores(history, today, ScratchStorage(spark, "rfm"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for customer cohorts defined by first-purchase month."""
    return customers.compute_cohort_retention(
        read_table(spark, data_dir, "order_summary")
    )


def customer_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily, trailing 30-day and lifetime spend."""
    return customers.compute_rolling_spend(read_table(spark, data_dir, "order_summary"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that belong to the same person, linked transitively by shared email addresses."""
    snapshot, batches = (
        read_table(spark, data_dir, name).select("cust_id", "email_id")
        for name in ("customer_snapshot", "customer_drops")
    )
    return identity.resolve_identities(
        snapshot.union(batches), ScratchStorage(spark, "identity")
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers: same region and names within an edit distance of 1."""
    snapshot = read_table(spark, data_dir, "customer_snapshot")
    return identity.find_similar_names(snapshot, ScratchStorage(spark, "names"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that are frequently ordered together, with their confidence and lift."""
    return baskets.find_frequent_pairs(
        read_table(spark, data_dir, "order_drops"), ScratchStorage(spark, "baskets")
    )


def frequent_item_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of three or more items."""
    return baskets.find_frequent_itemsets(
        read_table(spark, data_dir, "order_drops"), ScratchStorage(spark, "baskets")
    )
