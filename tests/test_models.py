"""Tests for the ML models: deterministic columns, held-out accuracy and absence of data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy
import pytest

from ordermill.models.forecast import forecast_spend
from ordermill.queries import estimates
from ordermill.queries.common_sql import CLEAN_ORDERS, ORDER_DAY, PURCHASES
from ordermill.schemas import ORDER_SUMMARY
from tests.support import (
    customer,
    make_df,
    order,
    collect_sorted_rows,
    get_sample_dir,
    fetch_sql_rows,
    version,
    write_variant,
)

DATED_ORDERS_CTE = (
    f"{CLEAN_ORDERS}, dated AS (FROM clean_orders WHERE ({ORDER_DAY}) IS NOT NULL)"
)
BEFORE_APRIL = "order_date < '2024-04-01'"
NOVEMBER = date(2023, 11, 1)


def compute_segment_distances(
    segments: list[tuple],
) -> tuple[numpy.ndarray, numpy.ndarray, float]:
    """Return squared distances to the assigned and nearest centroids, and the total sum of squares."""
    points = numpy.log(numpy.array([row[1:4] for row in segments], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    _, labels = numpy.unique([row[4] for row in segments], return_inverse=True)
    centroids = numpy.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return (
        distances[numpy.arange(len(points)), labels],
        distances.min(axis=1),
        (points**2).sum(),
    )


def test_every_buyer_gets_totals_and_a_segment(spark, data_dir):
    reference_sql = f"""WITH {PURCHASES}
        SELECT cust_id, count(DISTINCT order_id), sum(qty), sum(amount) FROM purchases GROUP BY ALL"""
    segments = collect_sorted_rows(estimates.customer_segments(spark, data_dir))
    assert [row[:4] for row in segments] == fetch_sql_rows(reference_sql, data_dir)
    assert {row[4] for row in segments} <= set(range(5))


def test_segments_explain_three_quarters_of_the_variance(spark):
    segments = collect_sorted_rows(
        estimates.customer_segments(spark, get_sample_dir("sf0.01"))
    )
    assigned_distances, nearest_distances, total_sum_of_squares = (
        compute_segment_distances(segments)
    )
    assert (assigned_distances == nearest_distances).mean() >= 0.9
    assert assigned_distances.sum() <= 0.25 * total_sum_of_squares


def test_every_customer_with_past_orders_gets_a_probability(spark, data_dir):
    reference_sql = f"""WITH {DATED_ORDERS_CTE}
        SELECT cust_id, count(DISTINCT order_id) FILTER ({BEFORE_APRIL}) AS past_orders,
            bool_or(order_date BETWEEN '2024-04-01' AND '2024-06-30')
        FROM dated GROUP BY cust_id HAVING past_orders > 0"""
    predictions = collect_sorted_rows(estimates.repeat_purchase_model(spark, data_dir))
    assert [row[:3] for row in predictions] == fetch_sql_rows(reference_sql, data_dir)
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_repeat_purchase_model_is_accurate_without_leakage(spark, earlier_drops):
    predictions = collect_sorted_rows(
        estimates.repeat_purchase_model(spark, get_sample_dir("sf0.01"))
    )
    labels, probabilities = (
        numpy.array([row[column] for row in predictions]) for column in (2, 3)
    )
    area_under_curve = (probabilities[labels][:, None] > probabilities[~labels]).mean()
    assert area_under_curve >= 0.8
    assert ((probabilities - labels) ** 2).mean() < labels.var()

    without_holdout = collect_sorted_rows(
        estimates.repeat_purchase_model(spark, earlier_drops)
    )
    assert [row[3] for row in without_holdout] == pytest.approx(probabilities, abs=1e-5)


@pytest.fixture
def earlier_drops(tmp_path):
    shuffled_training_sql = (
        f"FROM order_drops WHERE {BEFORE_APRIL} ORDER BY hash(order_id)"
    )
    return write_variant(
        tmp_path, get_sample_dir("sf0.01"), "order_drops", shuffled_training_sql
    )


def get_items_by_customer(data_dir: str, condition: str) -> dict[str, set[str]]:
    sql = f"WITH {DATED_ORDERS_CTE} SELECT cust_id, list(item_name) FROM dated WHERE {condition} GROUP BY cust_id"
    return defaultdict(
        set, {cust_id: set(items) for cust_id, items in fetch_sql_rows(sql, data_dir)}
    )


def test_recommends_five_unpurchased_items_per_customer_or_all_available(
    spark, data_dir
):
    past_items, holdout_items = (
        get_items_by_customer(data_dir, condition)
        for condition in (BEFORE_APRIL, f"NOT {BEFORE_APRIL}")
    )
    all_items = set().union(*past_items.values())
    recommended = defaultdict(list)
    for cust_id, rank, item, ordered_later in collect_sorted_rows(
        estimates.item_recommendations(spark, data_dir)
    ):
        recommended[cust_id].append(item)
        assert rank == len(recommended[cust_id])
        assert cust_id in past_items and item in all_items - past_items[cust_id]
        assert ordered_later == (item in holdout_items[cust_id])
    for cust_id, items in past_items.items():
        assert (
            len(recommended[cust_id])
            == len(set(recommended[cust_id]))
            == min(5, len(all_items - items))
        )


def test_recommendations_beat_best_seller_baseline_without_leakage(
    spark, earlier_drops
):
    data_dir = get_sample_dir("sf0.01")
    past_items, holdout_items = (
        get_items_by_customer(data_dir, condition)
        for condition in (BEFORE_APRIL, f"NOT {BEFORE_APRIL}")
    )
    buyer_counts = Counter(item for items in past_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    best_seller_hits = sum(
        len(
            holdout_items[cust_id].intersection(
                [item for item in best_sellers if item not in items][:5]
            )
        )
        for cust_id, items in past_items.items()
    )
    recommended = collect_sorted_rows(estimates.item_recommendations(spark, data_dir))
    assert sum(row[3] for row in recommended) >= 3 * best_seller_hits

    without_holdout = collect_sorted_rows(
        estimates.item_recommendations(spark, earlier_drops)
    )
    assert [row[:3] for row in without_holdout] == [row[:3] for row in recommended]


def daily_spend(data_dir: str) -> Counter:
    sql = f"""WITH {PURCHASES}
        SELECT cust_region, order_day, sum(amount) FROM purchases
        WHERE cust_region IS NOT NULL GROUP BY ALL"""
    return Counter(
        {(region, day): amount for region, day, amount in fetch_sql_rows(sql, data_dir)}
    )


def test_every_region_gets_four_weeks_of_forecast(spark, data_dir):
    spend = daily_spend(data_dir)
    days = [NOVEMBER + timedelta(offset) for offset in range(28)]
    regions = sorted({region for region, day in spend if day < NOVEMBER})
    forecast = collect_sorted_rows(estimates.region_spend_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        (r, day, spend[r, day]) for r in regions for day in days
    ]
    assert all(0 <= row[3] < float("inf") for row in forecast)


def test_forecast_beats_trailing_mean_baseline_without_leakage(spark, tmp_path):
    data_dir = get_sample_dir("sf0.1")
    spend = daily_spend(data_dir)
    forecast = collect_sorted_rows(estimates.region_spend_forecast(spark, data_dir))

    def compute_trailing_mean(region: str):
        return (
            sum(spend[region, NOVEMBER - timedelta(offset + 1)] for offset in range(28))
            / 28
        )

    error = sum(abs(float(actual) - predicted) for _, _, actual, predicted in forecast)
    assert error < sum(
        abs(actual - compute_trailing_mean(region)) for region, _, actual, _ in forecast
    )

    training_sql = f"FROM order_summary WHERE order_date < '{NOVEMBER}'"
    training_dir = write_variant(tmp_path, data_dir, "order_summary", training_sql)
    without_holdout = collect_sorted_rows(
        estimates.region_spend_forecast(spark, training_dir)
    )
    assert [row[3] for row in without_holdout] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_forecast_matches_weighted_regression_over_all_days_since_first_purchase(spark):
    sales = {
        "North": {304: 900, 40: 50, 9: 20, 8: 30, 2: 10},
        "South": {3: 70},
        "East": {738_000: 5, 1: 5},
    }
    versions = [
        version(
            customer("C1", region=region),
            order(str(age), "C1", f"{amount}.00", 1, day),
            0,
        )
        for region, amounts in sales.items()
        for age, amount in amounts.items()
        for day in [str(NOVEMBER - timedelta(age))]
    ]
    projections, weekday_spend, weekday_trend = {}, numpy.zeros(7), numpy.zeros(7)
    for region, amounts in sales.items():
        ages = numpy.arange(1, max(amounts) + 1)
        weights = 0.5 ** (ages / 120)
        spend = numpy.bincount(list(amounts), list(amounts.values()))[1:]
        centred = ages - numpy.average(ages, weights=weights)
        slope = (weights * centred * spend).sum() / (
            (weights * centred**2).sum() + 56**3 / 12
        )
        trend = numpy.average(spend, weights=weights) + slope * centred
        projections[region] = trend[0] - slope * numpy.arange(1, 29)
        weekday_spend += numpy.bincount(-ages % 7, weights * spend, 7)
        weekday_trend += numpy.bincount(-ages % 7, weights * trend, 7)

    expected = [
        projections[region].clip(min=0) * numpy.tile(weekday_spend / weekday_trend, 4)
        for region in sorted(sales)
    ]
    forecast = collect_sorted_rows(
        forecast_spend(make_df(spark, versions, ORDER_SUMMARY), NOVEMBER)
    )
    assert [row[3] for row in forecast] == pytest.approx(numpy.concatenate(expected))
