"""Customer purchase behavior: RFM scores, cohort retention and rolling spend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_of
from ordermill.functions.money import total
from ordermill.operators.quantiles import compute_exact_quantiles
from ordermill.operators.spend import active_amounts, dated, filter_valid_purchases
from ordermill.schemas import TOTAL
from ordermill.sources.folders import ScratchStorage

_SCORE_LEVELS = 5


def compute_rfm_scores(
    history: DataFrame, today: date, scratch: ScratchStorage
) -> DataFrame:
    """Score customers from 1 to 5 on each RFM metric by the fraction of others who are strictly worse.

    A score is one plus the number of exact quintile boundaries exceeded, which avoids a global ranking.
    """
    customers = scratch.keep(
        filter_valid_purchases(history)
        .groupBy("cust_id")
        .agg(
            F.datediff(F.lit(today), F.max("order_day")).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            total("amount").alias("monetary"),
        )
    )
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = customers.select(
        *[metric.cast(TOTAL).alias(score) for score, metric in metrics.items()]
    )
    values = values.unpivot([], list(metrics), "score", "merit")
    quintiles = compute_exact_quantiles(
        values, "score", "merit", _SCORE_LEVELS
    ).collect()

    scores = dict.fromkeys(metrics, F.lit(1))
    for quintile in quintiles:
        scores[quintile.score] += (metrics[quintile.score] > quintile.merit).cast("int")
    return customers.withColumns(scores)


def compute_cohort_retention(history: DataFrame) -> DataFrame:
    """Compute monthly buyers, retention and spend for each cohort, defined by first-purchase month."""
    monthly_spend = (
        filter_valid_purchases(history)
        .groupBy("cust_id", month_of("order_day").alias("month"))
        .agg(total("amount").alias("amount"))
    )
    # In both windows, a partition has at most one row per month.
    activity = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("cust_id"))
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("buyers"), total("amount").alias("total_amount"))
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        (F.col("buyers") / cohort_size).alias("retention"),
        "total_amount",
    )


def compute_rolling_spend(history: DataFrame) -> DataFrame:
    """Compute each customer's daily, trailing 30-day and cumulative spend.

    Orders are pre-aggregated, so even the largest customer's window partition has at most one row per day.
    """
    daily = dated(active_amounts(history)).groupBy("cust_id", "order_day")
    daily = daily.agg(total("amount").alias("day_amount")).withColumn(
        "day", F.unix_date("order_day")
    )
    customer_window = Window.partitionBy("cust_id").orderBy("day")
    return daily.select(
        "cust_id",
        "order_day",
        "day_amount",
        F.sum("day_amount")
        .over(customer_window.rangeBetween(-29, 0))
        .cast(TOTAL)
        .alias("amount_30d"),
        F.sum("day_amount").over(customer_window).cast(TOTAL).alias("lifetime_amount"),
        (F.col("day") - F.lag("day").over(customer_window)).alias(
            "days_since_previous"
        ),
    )
