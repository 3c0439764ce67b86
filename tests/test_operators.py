"""Tests for cleaning, validation, deduplication, order totals, quantiles and connected components."""

import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ordermill.errors import SchemaMismatch
from ordermill.operators.cleaning import (
    CleaningCounts,
    clean,
    select_clean_rows,
    count_and_classify_rows,
)
from ordermill.operators.components import connected_components
from ordermill.operators.joins import splittable_join
from ordermill.operators.picking import (
    MIN_HOT_ROWS,
    first_per_key,
    flag_duplicates,
    latest_per_key,
    deduplicate_latest,
)
from ordermill.operators.quantiles import compute_exact_quantiles
from ordermill.operators.spend import compute_order_totals
from ordermill.operators.validation import (
    ValidationCounts,
    entry_rules,
    validate_and_deduplicate,
)
from ordermill.schemas import CUSTOMER, CUSTOMER_MASTER, ORDER, ORDER_DROP
from ordermill.sources.folders import list_child_names
from tests.support import (
    customer,
    drop,
    make_df,
    sort_rows,
    nightly_timestamp,
    order,
    collect_sorted_rows,
)


def test_cleaning_counts_each_row_under_its_first_defect(spark):
    rows = [
        *[order("O1", "C1")] * 3,
        order("O2", "C1", price=None, day="Null"),
        order("O3", "C1", day="Null"),
        order("O4", "C1", price="0.00", qty=-1, item="nULL"),
        order("O5", ""),
    ]
    counts = Observation()
    clean_df = select_clean_rows(
        count_and_classify_rows(make_df(spark, rows, ORDER.schema)), counts
    )
    assert sorted(row.order_id for row in clean_df.collect()) == ["O1", "O4"]
    assert CleaningCounts(**counts.get) == CleaningCounts(
        read_rows=7, null_rows=2, marker_rows=1, duplicate_rows=2, kept_rows=2
    )


@pytest.mark.parametrize(
    ("markers", "kept"),
    [(["Null"], ["C2", "C3"]), (["N/A"], ["C1", "C2"]), ([], ["C1", "C2", "C3"])],
)
def test_null_markers_are_configurable(spark, markers, kept):
    rows = [customer("C1", "Null"), customer("C2", "NULL"), customer("C3", "N/A")]
    customers = make_df(spark, rows, CUSTOMER.schema)
    expected = [(cust_id,) for cust_id in kept]
    assert collect_sorted_rows(clean(customers, markers), "cust_id") == expected
    assert (
        collect_sorted_rows(
            count_and_classify_rows(customers, markers).filter("defect IS NULL"),
            "cust_id",
        )
        == expected
    )


def test_validation_splits_input_and_reports_first_rejection_reason(spark, scratch):
    accepted = [(1, "Ana", "Vel"), (2, "\t", "Null"), (5, "Bo", "Keef")]
    rejected = [
        (None, "", "Vel", "cid_null"),
        (0, None, "Vel", "cid_not_positive"),
        (5, " ", None, "fname_blank"),
        (4, "Cy", None, "lname_blank"),
        (1, "Ana", "Vel", "duplicate_key"),
        (1, "ana", "Aal", "duplicate_key"),
    ]
    df = make_df(
        spark, [row[:3] for row in rejected] + accepted, CUSTOMER_MASTER.schema
    )
    result = validate_and_deduplicate(df, entry_rules(CUSTOMER_MASTER), "cid", scratch)
    assert collect_sorted_rows(result.accepted) == accepted
    assert collect_sorted_rows(result.rejected) == sort_rows(rejected)
    assert result.counts == ValidationCounts(
        9, invalid_rows=4, duplicate_rows=2, valid_rows=3
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_duplicates_are_flagged_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.randrange(-2, 4)) for _ in range(200)
    ]
    df = make_df(spark, rows, "key int, value int").repartition(partitions)
    flagged = collect_sorted_rows(
        flag_duplicates(df, ["key"], eligible=F.col("value") >= 0)
    )

    min_eligible_by_key = {
        key: min(v for k, v in rows if k == key and v >= 0) for key, _ in rows
    }
    expected_unflagged = [row for row in rows if row[1] < 0] + list(
        min_eligible_by_key.items()
    )
    assert Counter(row[:2] for row in flagged) == Counter(rows)
    assert Counter(row[:2] for row in flagged if not row[2]) == Counter(
        expected_unflagged
    )


def test_first_per_key_orders_strings_by_code_point(spark):
    df = make_df(
        spark,
        [(1, "😀"), (1, "￮"), (2, "a"), (2, "B"), (None, "x")],
        "key int, text string",
    )
    assert collect_sorted_rows(first_per_key(df, ["key"])) == [
        (None, "x"),
        (1, "￮"),
        (2, "B"),
    ]


@pytest.mark.parametrize(
    ("kind", "older", "newer"),
    [("timestamp", nightly_timestamp(0), nightly_timestamp(1)), ("string", "a", "b")],
)
def test_latest_per_key_keeps_latest_row_and_treats_null_as_oldest(
    spark, kind, older, newer
):
    rows = [
        (1, "a", None),
        (1, "b", older),
        (1, "d", newer),
        (1, "c", newer),
        (2, "z", None),
    ]
    latest_df = latest_per_key(
        make_df(spark, rows, f"key int, text string, at {kind}"), ["key"], "at"
    )
    assert collect_sorted_rows(latest_df) == [(1, "c", newer), (2, "z", None)]


def test_deduplication_rejects_only_conflicting_rows_from_latest_drop(spark, scratch):
    cheap_order = order("O1", "C1", "1.00")
    expensive_order = order("O1", "C1", "2.00")
    drops_df = make_df(
        spark,
        drop(0, cheap_order, expensive_order)
        + drop(1, cheap_order, cheap_order, expensive_order),
        ORDER_DROP.schema,
    )
    result = deduplicate_latest(drops_df, ["order_id"], scratch)
    assert collect_sorted_rows(result.winners) == drop(1, cheap_order)
    assert collect_sorted_rows(result.tie_losers) == [
        (*expensive_order, nightly_timestamp(1), "duplicate_key")
    ]


def test_hot_keys_are_deduplicated_like_regular_keys(spark, scratch):
    num_copies = MIN_HOT_ROWS + 1
    hot_rows = (
        drop(0, ("hot", "a")) * num_copies
        + drop(1, ("hot", "b"), ("hot", "c")) * num_copies
    )
    regular_rows = drop(1, ("k", "x"), ("k", "y"))
    df = make_df(
        spark, hot_rows + regular_rows, "id string, v string, loaded_at timestamp"
    )
    result = deduplicate_latest(df, ["id"], scratch)
    assert collect_sorted_rows(result.winners, "id", "v") == [("hot", "b"), ("k", "x")]
    assert collect_sorted_rows(result.tie_losers, "id", "v") == [
        ("hot", "c")
    ] * num_copies + [("k", "y")]


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(SchemaMismatch, match="string and int"):
        splittable_join(
            make_df(spark, [], "id string"), make_df(spark, [], "id int"), ["id"]
        )


def test_order_totals(spark):
    lines = [
        order("O1", "C1", "100.00", 2),
        order("O1", "C1", "50.00", 1, item="Whisk"),
    ]
    # The mean price is -0.0003125, an exact tie when rounding to six decimal places.
    lines += [order("O2", "C1", "-0.01", 3), *[order("O2", "C1", "0.00", 0)] * 31]
    assert collect_sorted_rows(
        compute_order_totals(make_df(spark, lines, ORDER.schema))
    ) == [
        ("O1", Decimal("250.00"), 2, Decimal("75.000000"), 2, 1),
        ("O2", Decimal("-0.03"), 32, Decimal("-0.000313"), 3, 0),
    ]


def test_exact_quantiles_match_sorted_list_reference(spark):
    rng = random.Random(0)
    groups = {
        "one": [7],
        "constant": [3] * 20,
        "close": [10**9 + rng.randrange(50) for _ in range(101)],
        "wide": [
            rng.choice([-1, 0, 1]) * rng.randrange(10 ** rng.randrange(1, 15))
            for _ in range(500)
        ],
    }
    df = make_df(
        spark,
        [(g, v) for g, values in groups.items() for v in values],
        "g string, v long",
    )
    assert collect_sorted_rows(
        compute_exact_quantiles(df, "g", "v", steps=5)
    ) == sorted(
        (group, step, sorted(values)[math.ceil(len(values) * step / 5) - 1])
        for group, values in groups.items()
        for step in range(1, 5)
    )


def test_connected_components_of_long_chain_star_and_cycle(spark, scratch):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001)]
    edges_df = make_df(spark, chain + star + cycle, "node int, other int")

    nodes_by_component = {}
    for node, component in collect_sorted_rows(connected_components(edges_df, scratch)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [*range(301)],
        [*range(1000, 1200)],
        [2000, 2001, 2002],
    ]


def test_large_star_graph_converges_to_one_component_in_two_passes(spark, scratch):
    star_df = spark.range(1, 20_000).selectExpr("id AS node", "0L AS other")
    assert collect_sorted_rows(
        connected_components(star_df, scratch).groupBy("component").count(), "count"
    ) == [(20_000,)]
    assert len(list_child_names(spark, scratch.folder)) == 2
