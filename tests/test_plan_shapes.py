"""Tests for the physical plan properties that queries need to handle large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from ordermill.analytics import reconciliation, revenue
from ordermill.operators import enrichment
from ordermill.operators.picking import flag_duplicates
from ordermill.queries import history, spend
from ordermill.session import overridden
from tests.support import get_executed_plan, nightly_timestamp, get_sample_dir

NUM_ROWS = 30_000
# Lower the thresholds so Spark plans the small test data like tables too large to broadcast.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def lopsided(spark):
    """Sequential IDs with a skewed `buyer` column: buyer 1 has a third of the rows."""
    with overridden(spark, CLUSTER_LIKE_CONF):
        buyer = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 2_000 + 1)
        yield spark.range(1, NUM_ROWS + 1, numPartitions=8).withColumn("buyer", buyer)


@pytest.mark.parametrize(
    "pair_up", [enrichment.customer_orders, reconciliation.orphans]
)
def test_daily_joins_split_skewed_partitions(lopsided, pair_up):
    customers = lopsided.selectExpr(
        "buyer AS cid", "'Ana' AS fname", "'Vel' AS lname"
    ).distinct()
    orders = lopsided.selectExpr(
        "id AS oid", "buyer AS cid", "md5(string(id)) AS oname"
    )
    assert "skew=true" in get_executed_plan(pair_up(customers, orders))


def joined_summary(orders, customers):
    current_dfs = enrichment.current_customers(customers), enrichment.current_orders(
        orders
    )
    return enrichment.build_order_summary(*current_dfs)


@pytest.mark.parametrize(
    "pair_up", [joined_summary, revenue.attribute_orders, reconciliation.amount_bridge]
)
def test_history_joins_split_skewed_partitions(lopsided, pair_up):
    df = lopsided.withColumns(
        {
            "cust_id": F.col("buyer").cast("string"),
            "loaded_at": F.lit(nightly_timestamp(0)),
        }
    )
    customers = df.selectExpr(
        "cust_id",
        "'Ana' AS cust_name",
        "'none' AS email_id",
        "'North' AS cust_region",
        "loaded_at",
    )
    orders = df.selectExpr(
        "md5(string(id)) AS order_id",
        "'Kettle' AS item_name",
        "CAST(id AS DECIMAL(10, 2)) AS price_per_unit",
        "hash(id) AS qty",
        "'2024-01-01' AS order_date",
        "cust_id",
        "loaded_at",
    )
    assert "skew=true" in get_executed_plan(pair_up(orders, customers))


def test_flag_duplicates_spreads_hot_key_across_partitions(lopsided):
    flagged_df = flag_duplicates(lopsided, ["buyer"], eligible=F.lit(True))
    partition_stats_df = flagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(~F.col("is_repeat"))
    )
    _, partition_sizes, unflagged_counts = zip(*partition_stats_df.collect())
    assert sum(unflagged_counts) == 2_000
    assert max(partition_sizes) < NUM_ROWS / 5


def test_as_of_filter_is_pushed_down_to_scan(spark):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            history.order_summary_as_of(spark, get_sample_dir("sf0.001"))
        )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(start_date.*GreaterThan\(end_date", plan
    )
    assert "Exchange" not in plan


def test_spend_by_level_uses_one_column_pruned_scan(spark):
    plan = get_executed_plan(spend.spend_by_level(spark, get_sample_dir("sf0.001")))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)]", plan)
    assert (
        re.sub(r"#\d+", "", columns)
        == "cust_name,price_per_unit,qty,order_date,is_active"
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark):
    plan = get_executed_plan(
        spend.top_customers_by_region(spark, get_sample_dir("sf0.001"))
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
