"""Customer segmentation by order count, total quantity and total spend."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import total
from ordermill.models.training import order_deterministically
from ordermill.operators.spend import filter_valid_purchases
from ordermill.sources.folders import ScratchStorage


def segment_customers(
    history: DataFrame, scratch: ScratchStorage, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on the standardized logs of their order count, quantity and spend.

    The log transform prevents a few outliers from forming their own segments.
    """
    customers, customer_count = scratch.keep_and_count(
        filter_valid_purchases(history)
        .groupBy("cust_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("qty").alias("total_qty"),
            total("amount").alias("total_amount"),
        )
    )
    if not customer_count:
        return customers.withColumn("segment", F.lit(0))

    log_totals = F.array(
        *[F.log(name) for name in ("order_count", "total_qty", "total_amount")]
    )
    features_df = customers.withColumn("logarithms", array_to_vector(log_totals))
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", seed=1, maxIter=40, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(
        order_deterministically(features_df, "cust_id", customer_count)
    )
    return model.transform(features_df).select(*customers.columns, "segment")
