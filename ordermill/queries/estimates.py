"""Approximate and model-based queries, tested against error bounds rather than reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import estimates
from ordermill.models.forecast import forecast_spend
from ordermill.models.recommendations import backtest
from ordermill.models.repeat_purchase import predict_repeat_purchases
from ordermill.models.segments import segment_customers
from ordermill.sources.folders import ScratchStorage
from ordermill.sources.tables import read_table

_NOVEMBER = date(2023, 11, 1)
_APRIL = date(2024, 4, 1)
_JULY = date(2024, 7, 1)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per item and month, per item, per month and overall."""
    return estimates.estimate_distinct_buyers(
        read_table(spark, data_dir, "order_drops")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower quartile, median and upper percentiles of order value per region."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "order_summary")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter customer IDs in the order feed, with estimated row counts."""
    return estimates.find_heavy_hitter_customers(
        read_table(spark, data_dir, "order_drops")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency, quantity and monetary value."""
    return segment_customers(
        read_table(spark, data_dir, "order_summary"), ScratchStorage(spark, "segments")
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, start: date = _APRIL, end: date = _JULY
) -> DataFrame:
    """Return each customer's predicted repeat-purchase probability and actual outcome for a quarter."""
    order_drops = read_table(spark, data_dir, "order_drops")
    return predict_repeat_purchases(
        order_drops, start, end, ScratchStorage(spark, "repeat-purchase")
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = _APRIL
) -> DataFrame:
    """Recommend five new items per customer from orders before `cutoff` and flag those later bought."""
    return backtest(
        read_table(spark, data_dir, "order_drops"),
        cutoff,
        ScratchStorage(spark, "recommend"),
    )


def region_spend_forecast(
    spark: SparkSession, data_dir: str, start: date = _NOVEMBER
) -> DataFrame:
    """Return a four-week forecast of daily spend per region alongside actual spend."""
    return forecast_spend(read_table(spark, data_dir, "order_summary"), start)
