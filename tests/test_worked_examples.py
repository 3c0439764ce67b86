"""Query tests with hand-computed results, covering ties, nulls and boundary values.

All people, addresses and malformed values are synthetic.
"""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from ordermill.queries.runner import discover_queries
from tests.support import (
    customer,
    drop,
    nightly_timestamp,
    order,
    collect_sorted_rows,
    version,
    write_data_dir,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
DECEMBER = date(2023, 12, 1)
# January's month-end close (February 1, 00:00 UTC) as a `nightly_timestamp` offset.
CLOSE = 30 + 1 / 24


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: collect_sorted_rows(
        discover_queries()[name](spark, write_data_dir(tmp_path, tables))
    )


def make_order_version(
    cust_id,
    order_id,
    price="10.00",
    day="2024-01-01",
    start=0,
    end=None,
    **customer_attrs,
):
    return version(
        customer(cust_id, **customer_attrs),
        order(order_id, cust_id, price, 1, day),
        start,
        end,
    )


def make_landing_tables(*files):
    return {
        "landing_files": [
            (n, "order", name, nightly_timestamp(0))
            for n, (name, *_) in enumerate(files)
        ],
        "landing_lines": [
            (n, *line)
            for n, (_, *lines) in enumerate(files)
            for line in enumerate(lines, 1)
        ],
    }


def test_cohort_retention_counts_only_valid_purchases_by_calendar_month(answer):
    versions = [
        *(
            make_order_version("A", "1", day="2023-12-31"),
            make_order_version("A", "2", "2.00"),
            make_order_version("A", "3", "3.00"),
        ),
        *(
            make_order_version("B", "4", day="2023-12-01"),
            make_order_version("B", "5", "0.00"),
            make_order_version("B", "6", end=1),
        ),
    ]
    expected = [(DECEMBER, 0, 2, 2, 1.0, 20), (DECEMBER, 1, 2, 1, 0.5, 5)]
    assert answer("cohort_retention", order_summary=versions) == expected


def test_tied_values_get_equal_rfm_scores(answer):
    versions = [
        *(
            make_order_version("A", "1", "5.00", "2023-12-31"),
            make_order_version("A", "2", "5.00", "2023-01-01"),
        ),
        *(
            make_order_version("B", "3", "10.00", "2023-12-31"),
            make_order_version("C", "4", "1.00", "2023-12-01"),
        ),
        make_order_version("D", "5", None),
    ]
    expected = [
        ("A", 1, 2, 10, 2, 4, 2),
        ("B", 1, 1, 10, 2, 1, 2),
        ("C", 31, 1, 1, 1, 1, 1),
    ]
    assert answer("customer_rfm_scores", order_summary=versions) == expected


def test_rolling_spend_window_spans_exactly_thirty_days(answer):
    price_by_day = {
        "2024-01-01": "1.00",
        "2024-01-30": "-2.00",
        "2024-01-31": "4.00",
        "2024-02-30": "8.00",
    }
    versions = [
        make_order_version("A", day, price, day) for day, price in price_by_day.items()
    ]
    actual = [
        row[2:] for row in answer("customer_rolling_spend", order_summary=versions)
    ]
    assert actual == [(1, 1, 1, None), (-2, -1, -1, 29), (4, 2, 3, 1)]


def test_identity_groups_ignore_emails_shared_by_more_than_five_ids(answer):
    ids_by_email = {
        "five@x.test": "ABCDE",
        " Chain@x.test": "E",
        "chain@X.test": "F",
        "six@x.test": "FGHIJK",
    }
    ids_by_email["no address"] = "GH"
    rows = [
        (cust_id, None, email, None)
        for email, ids in ids_by_email.items()
        for cust_id in ids
    ]
    assert answer("customer_identity_groups", customer_drops=drop(0, *rows)) == [
        *((cust_id, "A", 6) for cust_id in "ABCDEF"),
        *((cust_id, cust_id, 1) for cust_id in "GHIJK"),
    ]


def test_similar_names_match_within_edit_distance_one_in_same_region(answer):
    names = {"A": "Anna", "B": " ANA ", "C": "ana", "D": "Annas", "E": "Naa"}
    rows = [
        *(customer(*id_and_name) for id_and_name in names.items()),
        customer("F", "Ana", "South"),
    ]
    expected = [("A", 3, "B", 1), ("B", 2, "C", 0), ("C", 2, "B", 0), ("D", 1, "A", 1)]
    assert (
        answer("similar_customer_names", customer_snapshot=drop(0, *rows)) == expected
    )


def test_frequent_bundle_requires_two_distinct_baskets(answer):
    baskets = {"1": "abcd", "2": "cbae", "3": "xyzxyz"}
    rows = [
        order(order_id, "C1", item=item)
        for order_id, items in baskets.items()
        for item in items
    ]
    bundles = answer(
        "frequent_item_bundles", order_drops=drop(0, *rows) + drop(1, *rows)
    )
    assert bundles == [(list("abc"), 3, 2)]


def test_month_end_positions_use_inclusive_start_and_exclusive_end(answer):
    assert nightly_timestamp(CLOSE) == datetime(2024, 2, 1, tzinfo=UTC)
    versions = [
        make_order_version("A", "1", end=CLOSE),
        make_order_version("A", "1", None, start=CLOSE, region=None),
    ]
    versions += [
        make_order_version("B", "2", "-3.00", end=40),
        make_order_version("B", "2", "1.00", start=1, end=40),
    ]
    expected = [
        (JANUARY, None, 1, 1, 0),
        (JANUARY, "North", 2, 1, -2),
        (FEBRUARY, None, 1, 1, 0),
    ]
    assert answer("month_end_positions", order_summary=versions) == expected


def test_restatement_distinguishes_late_orders_from_corrections(answer):
    versions = [
        make_order_version("A", "1", end=40),
        make_order_version("A", "1", "12.00", start=40),
    ]
    versions += [
        make_order_version("A", "2", "5.00", start=CLOSE),
        make_order_version("A", "3", "100.00", start=31),
    ]
    assert answer("spend_restatement", order_summary=versions) == [
        (JANUARY, 15, 117, 100, 2)
    ]


def test_spend_namesakes_requires_exact_name_match(answer):
    versions = [
        make_order_version("A", "1"),
        make_order_version("B", "2", "-4.00"),
        make_order_version("C", "3", name="ana vel"),
    ]
    versions += [
        make_order_version("D", "4", None),
        make_order_version("E", "5", name=None),
        make_order_version("F", "6", name=None),
    ]
    expected = [("Ana Vel", "A", 10, 6, 2), ("Ana Vel", "B", -4, 6, 2)]
    assert answer("spend_namesakes", order_summary=versions) == expected


def test_spend_totals_match_across_aggregation_levels(answer):
    price_by_day = {
        "2024-01-01": "1.00",
        "2024-01-02": "2.00",
        "2024-1-3": "4.00",
        None: "8.00",
    }
    versions = [
        make_order_version("A", price, price, day, name=None)
        for day, price in price_by_day.items()
    ]
    assert answer("spend_by_level", order_summary=versions) == [
        *(
            ("daily", None, "2024-01-01", 1),
            ("daily", None, "2024-01-02", 2),
            ("daily", None, "unknown", 12),
        ),
        *(
            ("monthly", None, "2024-01", 3),
            ("monthly", None, "unknown", 12),
            ("total", None, "all", 15),
        ),
    ]


def test_top_customers_breaks_tenth_place_tie_by_lowest_id(answer):
    versions = [make_order_version(cust_id, "1") for cust_id in "ABCDEFGHIJZ"]
    versions += [
        make_order_version("Z", "2", "0.01"),
        make_order_version("Y", "1", "99.00", region=None),
    ]
    assert [
        row[2:] for row in answer("top_customers_by_region", order_summary=versions)
    ] == [
        (1, "Z", Decimal("10.01"), 2),
        *((rank, cust_id, 10, 1) for rank, cust_id in enumerate("ABCDEFGHI", 2)),
    ]


def test_price_at_threshold_is_not_an_outlier(answer):
    prices = ["0.00", "1.99", "2.00", "10.00", "11.00", "50.00", *["50.01"] * 9]
    outliers = answer(
        "price_outliers",
        order_drops=drop(0, *(order(price, "C1", price) for price in prices)),
    )
    assert [(row[0], *row[-2:]) for row in outliers] == [
        ("1.99", 10, "low"),
        ("50.01", 10, "high"),
    ]


def test_order_keys_conflict_only_within_same_drop(answer):
    kettle = order("O1", "C1")
    whisk = order("O1", "C1", "-1.00", item="Whisk")
    rows = drop(0, kettle, kettle, whisk, order("O1", "C1", "9.00")) + drop(
        1, whisk, order("O1", "C1", None)
    )
    assert answer("conflicting_order_keys", order_drops=rows) == [
        (nightly_timestamp(0), "C1", "O1", 3, 2, 9, 9)
    ]


def test_column_profile_distinguishes_nulls_blanks_and_null_markers(answer):
    names = [None, "", " ", "\t", "Null", "Null", "nULL", "😀" * 5]
    profile = answer(
        "column_profile",
        customer_drops=drop(0, *(customer("C1", name) for name in names)),
    )
    assert len(profile) == 10
    assert ("customer", "cust_name", 8, 1, 2, 2, 6, 5) in profile
    assert ("order", "qty", 0, 0, 0, 0, 0, None) in profile


def test_csv_read_uses_first_occurrence_of_duplicate_column(answer):
    tables = make_landing_tables(
        ("a.csv", "QTY,x,orderid,Qty, date", '1,,"O,1",2,d', "", "3"),
        ("b.csv", "x", "1"),
    )
    assert answer("csv_read_by_header", **tables) == [
        (0, 2, "O,1", None, None, "1", None, None),
        (0, 4, None, None, None, "3", None, None),
    ]


def test_schema_inference_selects_narrowest_compatible_type(answer):
    tables = make_landing_tables(
        (
            "a.csv",
            "A,b,c,d,e,f",
            "2147483647,2147483648,1,2024-02-29,1.,",
            "+0,1,-0.5,,1,",
        )
    )
    expected = [
        ("int", 2),
        ("bigint", 2),
        ("double", 2),
        ("date", 1),
        ("string", 2),
        ("string", 0),
    ]
    assert [row[3:] for row in answer("csv_schema_inference", **tables)] == expected


def test_change_feed_includes_null_transitions_and_skips_unchanged_values(answer):
    versions = [
        make_order_version("A", "1", price, start=n)
        for n, price in enumerate(["0.50", None, None, "2.00"])
    ]
    assert [
        row[2:] for row in answer("history_change_feed", order_summary=versions)
    ] == [
        (nightly_timestamp(1), "price_per_unit", "0.50", None),
        (nightly_timestamp(3), "price_per_unit", None, "2.00"),
    ]


def test_key_is_classified_against_latest_active_version(answer):
    versions = [
        make_order_version("A", "1", "9.00"),
        make_order_version("A", "1", start=1),
        make_order_version("A", "2", None),
    ]
    versions += [make_order_version("A", "3", end=1), make_order_version("A", "4")]
    orders = drop(
        2, *(order(order_id, "A") for order_id in "123"), order("5", "unknown")
    )
    tables = {
        "order_summary": versions,
        "order_drops": orders,
        "customer_drops": drop(2, customer("A")),
    }
    assert [row[1:] for row in answer("order_change_classification", **tables)] == [
        *(("1", "unchanged", False, False), ("2", "changed", False, True)),
        *(("3", "new", None, None), ("4", "absent", None, None)),
    ]


def test_upsert_counts_are_reported_per_drop(answer):
    original = order("1", "A")
    repriced = order("1", "A", "11.00")
    rows = (
        drop(0, original, original, repriced)
        + drop(1, original, order("2", "A"))
        + drop(2, repriced)
    )
    expected = [
        (nightly_timestamp(0), 1, 0, 0, 2, 1),
        (nightly_timestamp(1), 1, 0, 1, 0, 2),
        (nightly_timestamp(2), 0, 1, 0, 0, 2),
    ]
    assert (
        answer("order_upsert_counts", order_drops=rows + drop(3, order("3", "Null")))
        == expected
    )


def test_all_rule_violations_are_listed_in_order(answer):
    rows = [order("1", "A", "0.00", None, "2024-02-30"), order("3", None, "0.01")]
    rows += [order("2", "A", None, 0)] * 2
    assert [
        row[-1] for row in answer("order_rule_violations", order_drops=drop(0, *rows))
    ] == [
        "price_not_positive,qty_missing,date_invalid",
        *["price_missing,qty_not_positive"] * 2,
    ]


def test_orphan_orders_are_detected_after_deduplication(answer):
    customers = [(1, " ", "Vel", JANUARY), (3, "\t", "Vel", JANUARY)]
    orders = [
        (oid, cid, "Pan", JANUARY)
        for oid, cid in ((1, 1), (2, 3), (2, 2), (3, 3), (0, 9))
    ]
    expected = [(1, 1, "Pan", "customer_rejected"), (2, 2, "Pan", "customer_unknown")]
    assert (
        answer("orphan_orders", customer_master=customers, order_entries=orders)
        == expected
    )


def test_only_active_rows_can_be_stale(answer):
    versions = [
        make_order_version("A", "1"),
        make_order_version("A", "2", start=2, name=None),
        make_order_version("A", "3", end=1, name="Old"),
    ]
    tables = {
        "order_summary": [*versions, make_order_version("B", "4")],
        "customer_snapshot": drop(0, customer("A")),
    }
    expected = [
        ("A", True, 2, 1, nightly_timestamp(2)),
        ("B", False, 1, 1, nightly_timestamp(0)),
    ]
    assert answer("summary_stale_customers", **tables) == expected


def test_december_order_arriving_in_january_is_late(answer):
    one_day_late, seven_days_late, eight_days_late = (
        order(order_id, "A", day="2023-12-31") for order_id in "123"
    )
    rows = (
        drop(0, one_day_late)
        + drop(6, seven_days_late, one_day_late)
        + drop(7, eight_days_late, order("4", "A", day="2024-01-08"))
    )
    expected = [(DECEMBER, 1, 0, 1, 1, 0, 8), (JANUARY, 0, 1, 0, 0, 0, 0)]
    assert answer("order_arrival_delays", order_drops=rows) == expected


def test_stopped_feed_is_flagged_missing_on_each_subsequent_day(answer):
    customers = [row for night in range(12) for row in drop(night, customer("A"))]
    orders = [row for night in range(9) for row in drop(night, order("1", "A"))]
    alerts = answer("drop_volume_alerts", customer_drops=customers, order_drops=orders)
    statuses = [row[-1] for row in alerts if row[0] == "order"]
    assert statuses == ["no_baseline"] * 7 + ["ok"] * 2 + ["missing"] * 3


def test_order_lines_keep_repeated_items_and_upsert_by_line_number(answer):
    def make_line(line_number, item):
        return "O1", line_number, *order("O1", "A", item=item)[1:]

    lines = drop(
        0,
        make_line(1, "Pan"),
        make_line(2, "Pan"),
        make_line(3, "Ketle"),
        make_line(None, "Pan"),
    )
    lines += drop(1, make_line(3, "Kettle"))
    actual = answer(
        "order_line_summary_load",
        order_line_drops=lines,
        customer_drops=drop(0, customer("A")),
    )
    assert [(row[5], row[9]) for row in actual] == [
        ("Kettle", 3),
        ("Pan", 1),
        ("Pan", 2),
    ]


def test_logs_warning_for_each_drop_emptied_by_cleaning(answer, caplog):
    answer(
        "cleaning_removed_counts",
        order_drops=[row for n in range(150) for row in drop(n, order("1", ""))],
    )
    assert caplog.text.count("Cleaning leaves no row") == 150
