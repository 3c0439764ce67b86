"""Compare reports with expected results computed by hand or by brute force."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

from ordermill.analytics import baskets, deliveries, quality, reconciliation
from ordermill.operators.history_audit import find_redundant_versions
from ordermill.schemas import (
    CUSTOMER_DROP,
    ORDER,
    ORDER_DROP,
    ORDER_SUMMARY,
    SUMMARY_KEY,
)
from tests.support import (
    customer,
    drop,
    make_df,
    nightly_timestamp,
    order,
    collect_sorted_rows,
    version,
)

KETTLE_ORDER = order("O1", "C1")


def test_amount_bridge_attributes_removed_amounts_to_each_step(spark):
    first_drop = drop(
        0,
        KETTLE_ORDER,
        KETTLE_ORDER,
        order("O2", "C1", "1.00", item="Null"),
        order("O3", "C9", "0.50"),
    )
    orders = make_df(
        spark, first_drop + drop(1, order("O1", "C1", "12.00")), ORDER_DROP.schema
    )
    customers = make_df(
        spark, drop(0, customer("C1"), customer("C1", "Ana Roo")), CUSTOMER_DROP.schema
    )
    assert collect_sorted_rows(reconciliation.amount_bridge(orders, customers)) == [
        (1, "delivered", 5, Decimal("33.50"), 0, 0),
        (2, "clean", 4, Decimal("32.50"), 1, 1),
        (3, "distinct", 3, Decimal("22.50"), 1, 10),
        (4, "one_per_order", 2, Decimal("12.50"), 1, 10),
        (5, "with_customer", 1, Decimal("12.00"), 1, Decimal("0.50")),
    ]


def test_unmatched_orders_include_reason(spark):
    order_rows = drop(
        0, KETTLE_ORDER, order("O2", " c1"), order("O3", "C2"), order("O4", "C3")
    )
    customers = make_df(
        spark, drop(0, customer("C1"), customer("C2", None)), CUSTOMER_DROP.schema
    )
    unmatched_df = reconciliation.find_unmatched_orders(
        make_df(spark, order_rows, ORDER_DROP.schema), customers
    )
    assert collect_sorted_rows(
        unmatched_df, "order_id", "reason", "likely_cust_id"
    ) == [
        ("O2", "misspelled_id", "C1"),
        ("O3", "customer_unclean", None),
        ("O4", "customer_unknown", None),
    ]


def test_volume_anomalies_use_median_baseline_unaffected_by_full_extract(spark):
    sizes = [500, *[10] * 6, 0, 4, 5, 20, 21]
    rows = [
        row
        for night, size in enumerate(sizes)
        for row in drop(night, *[KETTLE_ORDER] * size)
    ]
    volumes_df = deliveries.compute_daily_volumes(
        make_df(spark, rows, ORDER_DROP.schema), ORDER
    )
    statuses = [
        row[-1]
        for row in collect_sorted_rows(deliveries.detect_volume_anomalies(volumes_df))
    ]
    assert statuses == [*["no_baseline"] * 7, "missing", "low", "ok", "ok", "high"]


def test_version_reverting_to_earlier_values_is_not_redundant(spark):
    names = ["Ana Vel", None, None, None, "Ana Vel"]
    versions = [
        version(customer("C1", name), KETTLE_ORDER, start)
        for start, name in enumerate(names)
    ]
    redundant_df = find_redundant_versions(
        make_df(spark, versions, ORDER_SUMMARY), SUMMARY_KEY
    )
    assert collect_sorted_rows(redundant_df) == [
        ("C1", "O1", nightly_timestamp(start), nightly_timestamp(1)) for start in (2, 3)
    ]


def test_warns_when_cleaning_removes_all_rows_of_a_drop(spark, caplog):
    df = make_df(
        spark, drop(0, KETTLE_ORDER) + drop(1, order("O2", "NULL")), ORDER_DROP.schema
    )
    quality.warn_on_emptied_drops(quality.count_removed_per_drop(df, ORDER))
    assert caplog.text.count("Cleaning leaves no row of the order drop") == 1


def test_frequent_pairs_in_large_baskets_match_brute_force_counts(spark, scratch):
    rng = random.Random(1)
    items = [f"item {number}" for number in range(260)]
    basket_items = [
        rng.sample(items, size) for size in (260, 200, 193, 129, 128, 65, 64, 2, 1)
    ]
    basket_items.append(basket_items[4])
    rows = [
        order(f"O{n}", "C1", item=item)
        for n, basket in enumerate(basket_items)
        for item in basket
    ]
    pair_counts = Counter(
        pair for basket in basket_items for pair in combinations(sorted(basket), 2)
    )

    pairs_df = baskets.find_frequent_pairs(
        make_df(spark, drop(0, *rows), ORDER_DROP.schema), scratch
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 3
    )
    assert collect_sorted_rows(pairs_df, "item_a", "item_b", "pair_baskets") == expected
