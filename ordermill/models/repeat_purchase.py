"""Predict which customers will order again in the next period."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.cleaning import clean
from ordermill.operators.spend import dated
from ordermill.sources.folders import ScratchStorage

_RECENT_DAYS = (30, 90, 180)


def predict_repeat_purchases(
    raw_orders: DataFrame, start: date, end: date, scratch: ScratchStorage
) -> DataFrame:
    """Return each existing customer's probability of ordering in [`start`, `end`), and the actual outcome.

    Training labels come from the period of equal length just before `start`, and training features
    from the orders before that period. Rows on or after `start` are only used for `ordered_again`.
    """
    label_start = start - (end - start)
    day = F.col("order_day")
    orders = (
        dated(clean(raw_orders))
        .groupBy("cust_id", "order_id")
        .agg(
            F.min(day).alias("order_day"),
            F.bool_or((day >= label_start) & (day < start)).alias("in_rehearsal"),
            F.bool_or((day >= start) & (day < end)).alias("in_period"),
        )
    )
    customers = orders.groupBy("cust_id").agg(
        F.count_if(day < start).alias("past_orders"),
        F.bool_or("in_period").alias("ordered_again"),
        F.bool_or("in_rehearsal").cast("double").alias("label"),
        _purchase_features_before(label_start).alias("habits_then"),
        _purchase_features_before(start).alias("habits_now"),
    )
    customers = scratch.keep(customers.filter("past_orders > 0"))

    training_df = customers.filter("habits_then IS NOT NULL")
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < positive_count < row_count:
        training_df = training_df.select(
            "label", array_to_vector("habits_then").alias("features")
        )
        model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(
            training_df
        )
        weighted_features = (
            F.col("habits_now")[i] * float(w) for i, w in enumerate(model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))
    else:
        # Fall back to a Laplace-smoothed base rate when the training data has fewer than two classes.
        probability = F.lit((positive_count + 1) / (row_count + 2))
    return customers.select(
        "cust_id",
        "past_orders",
        "ordered_again",
        F.round(probability, 6).alias("probability"),
    )


def _purchase_features_before(cutoff: date) -> Column:
    """Aggregate a customer's orders before `cutoff` into a feature array, or null if there are none."""
    age = F.when(F.col("order_day") < cutoff, F.datediff(F.lit(cutoff), "order_day"))
    order_count = F.count(age)
    recency = F.min(age)
    tenure = F.max(age)
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_count = recency * order_count / (tenure + 30)
    recent_counts = [F.count_if(age <= days) for days in _RECENT_DAYS]
    return F.when(
        order_count > 0,
        F.array(
            *map(
                F.log1p, [order_count, recency, tenure, expected_count, *recent_counts]
            )
        ),
    )
