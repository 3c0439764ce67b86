"""Item recommendations based on the purchases of customers with similar preferences.

Customers are clustered by purchased items, and the full catalog is ranked within each cluster. No
item pairs are computed, so the cost is linear in the number of purchases and every item is a candidate.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.models.training import order_deterministically
from ordermill.operators.cleaning import clean
from ordermill.operators.joins import splittable_join
from ordermill.operators.spend import dated
from ordermill.sources.folders import ScratchStorage


def cluster_preferences(
    purchases: DataFrame, num_clusters: int, scratch: ScratchStorage
) -> DataFrame:
    """Return each customer's item count (`owned_items`) and cosine k-means cluster (`taste`).

    Each item is a separate feature, so the model size grows with the catalog.
    """
    customers, customer_count = scratch.keep_and_count(
        purchases.groupBy("cust_id").agg(
            F.count("*").alias("owned_items"), F.collect_set("item_name").alias("items")
        )
    )
    if not customer_count:
        return customers.select("cust_id", "owned_items", F.lit(0).alias("taste"))

    vocabulary = sorted(
        name for (name,) in purchases.select("item_name").distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="items", outputCol="features"
    )
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure="cosine",
        predictionCol="taste",
        seed=1,
        maxIter=8,
    )
    model = kmeans.fit(
        vectorizer.transform(
            order_deterministically(customers, "cust_id", customer_count)
        )
    )
    clustered = model.transform(vectorizer.transform(customers))
    return scratch.keep(clustered.select("cust_id", "owned_items", "taste"))


def rank_items_by_cluster(
    purchases: DataFrame, customers: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each item's rank (`place`) per cluster, ordered by cluster buyers, total buyers, then name."""
    buyer_counts = (
        splittable_join(purchases, customers, ["cust_id"])
        .groupBy("item_name")
        .agg(
            F.count("*").alias("all_buyers"),
            F.array(
                *[
                    F.count_if(F.col("taste") == cluster)
                    for cluster in range(num_clusters)
                ]
            ).alias("by_taste"),
        )
        .select(
            "item_name", "all_buyers", F.posexplode("by_taste").alias("taste", "buyers")
        )
    )
    # Each window partition has one row per item, regardless of the number of customers and orders.
    rank_window = Window.partitionBy("taste").orderBy(
        F.desc("buyers"), F.desc("all_buyers"), "item_name"
    )
    return buyer_counts.select(
        "taste", F.row_number().over(rank_window).alias("place"), "item_name"
    )


def recommend(
    purchases: DataFrame,
    scratch: ScratchStorage,
    top_k: int = 5,
    num_clusters: int = 24,
) -> DataFrame:
    """Return each customer's top-ranked unpurchased items, given distinct (cust_id, item_name) rows.

    For a customer with n purchased items, only the first n + `top_k` ranks need to be considered.
    """
    customers = cluster_preferences(purchases, num_clusters, scratch)
    ranked_items = scratch.keep(
        rank_items_by_cluster(purchases, customers, num_clusters)
    )
    candidate_ranks = F.sequence(F.lit(1), (F.col("owned_items") + top_k).cast("int"))
    candidates = customers.select(
        "cust_id", "taste", F.explode(candidate_ranks).alias("place")
    )
    rank = F.row_number().over(Window.partitionBy("cust_id").orderBy("place"))
    return (
        splittable_join(candidates, ranked_items, ["taste", "place"])
        .join(purchases, ["cust_id", "item_name"], "left_anti")
        .select("cust_id", rank.alias("item_rank"), "item_name")
        .filter(F.col("item_rank") <= top_k)
    )


def backtest(raw_orders: DataFrame, cutoff: date, scratch: ScratchStorage) -> DataFrame:
    """Generate recommendations from orders before `cutoff` and flag the items that were ordered later."""
    purchases = dated(clean(raw_orders)).groupBy("cust_id", "item_name")
    purchases = scratch.keep(
        purchases.agg((F.min("order_day") >= cutoff).alias("ordered_later"))
    )
    return (
        recommend(purchases.filter("NOT ordered_later").drop("ordered_later"), scratch)
        .join(purchases.filter("ordered_later"), ["cust_id", "item_name"], "left")
        .select("cust_id", "item_rank", "item_name", "ordered_later")
        .fillna({"ordered_later": False})
    )
