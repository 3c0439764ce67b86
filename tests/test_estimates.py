"""Verify that sketch-based estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from ordermill.queries import estimates
from ordermill.queries.common_sql import (
    ACTIVE_AMOUNTS,
    CLEAN_ORDERS,
    NULL_MARKERS,
    ORDER_DAY,
    month_start,
)
from ordermill.session import overridden
from tests.support import (
    drop,
    order,
    collect_sorted_rows,
    get_sample_dir,
    fetch_sql_rows,
    write_data_dir,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request):
    """Return each test dataset, using the largest sample because sketches are exact on small inputs."""
    if request.param == "large":
        return get_sample_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH {CLEAN_ORDERS}, dated AS (SELECT *, {month_start(ORDER_DAY)} AS order_month FROM clean_orders)
        SELECT ['item_month', 'item', 'month', 'all'][grouping(item_name, order_month) + 1],
            item_name, order_month, count(*), count(DISTINCT cust_id)
        FROM dated WHERE order_month IS NOT NULL
        GROUP BY CUBE (item_name, order_month) HAVING count(*) > 0"""
    actual = collect_sorted_rows(estimates.approx_distinct_buyers(spark, data_dir))
    expected = fetch_sql_rows(exact_sql, data_dir)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]

    errors = [
        (abs(estimate[4] - exact[4]), exact[4])
        for estimate, exact in zip(actual, expected)
    ]
    assert sum(
        error > max(0.05 * buyer_count, 2) for error, buyer_count in errors
    ) <= 0.01 * len(errors)
    assert all(error <= max(0.15 * buyer_count, 4) for error, buyer_count in errors)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts = defaultdict(list)
    exact_sql = f"WITH {ACTIVE_AMOUNTS} SELECT cust_region, amount FROM active_amounts"
    for region, amount in fetch_sql_rows(exact_sql, data_dir):
        amounts[region].append(amount)

    actual = collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, data_dir)
    )
    expected_keys = [(region, pct) for region in amounts for pct in (25, 50, 90, 99)]
    assert [row[:2] for row in actual] == expected_keys
    for region, pct, row_count, amount in actual:
        min_rank = bisect_left(amounts[region], amount) + 1
        max_rank = bisect_right(amounts[region], amount)
        tolerance = 0.001 * row_count + 1
        assert row_count == len(amounts[region])
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= row_count * pct / 100 <= max_rank + tolerance
        )


def assert_finds_heavy_hitters(spark, data_dir):
    exact_sql = f"SELECT cust_id, count(*) FROM order_drops WHERE cust_id NOT IN {NULL_MARKERS} GROUP BY ALL"
    exact_counts = dict(fetch_sql_rows(exact_sql, data_dir))
    exact_total = sum(exact_counts.values())

    actual = collect_sorted_rows(estimates.approx_heavy_customers(spark, data_dir))
    assert {row[0] for row in actual} >= {
        cust_id
        for cust_id, count in exact_counts.items()
        if count >= 0.005 * exact_total
    }
    for cust_id, estimated_rows, total_rows in actual:
        assert total_rows == exact_total
        assert (
            abs(estimated_rows - exact_counts[cust_id])
            <= 0.0025 * exact_total
            <= exact_counts[cust_id]
        )


def test_heavy_hitters_include_frequent_and_exclude_infrequent_customers(
    spark, data_dir
):
    assert_finds_heavy_hitters(spark, data_dir)


def test_finds_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    cust_ids = [
        "heavy" if n % 200 == 0 else "light" if n % 500 == 1 else f"C{n}"
        for n in range(60_000)
    ]
    order_rows = drop(0, *(order("O1", cust_id) for cust_id in cust_ids))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_finds_heavy_hitters(
            spark, write_data_dir(tmp_path, {"order_drops": order_rows})
        )
