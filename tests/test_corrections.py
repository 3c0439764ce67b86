"""Test quarantine replay and the release of held deliveries. All customer data is synthetic."""

from datetime import date

import pytest

from ordermill.plans import customer_orders, held_deliveries, quarantine_replay
from ordermill.schemas import CUSTOMER_MASTER, ORDER_ENTRIES
from ordermill.sources.files import Input, read_rows
from tests.support import (
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    write_lines,
    write_parquet,
)

FIRST, SECOND, THIRD = (date(2024, 7, day) for day in (1, 2, 3))


def test_corrected_row_is_loaded_once_despite_duplicate_or_out_of_order_corrections(
    spark, tmp_path
):
    paths = {
        f"{name}_path": str(tmp_path / name)
        for name in ("target", "quarantine", "replay")
    }
    reject_paths = {"orders": str(tmp_path / "bad_orders")}
    settings = customer_orders.LoadSettings(
        **paths, run_date=FIRST, reject_paths=reject_paths
    )
    orders = [(1, 1, "Pan"), (2, 2, "Pot"), *[(None, 1, "Cup")] * 2]
    orders += [(0, 1, "Jug"), (-1, 1, "Mug"), (9, 1, "")]
    customers_df = make_df(
        spark, [(1, "Ana", "Vel"), (2, "Bo", "")], CUSTOMER_MASTER.schema
    )
    customer_orders.load(
        customers_df,
        make_df(spark, [*orders, (8, 0, "Lid")], ORDER_ENTRIES.schema),
        settings,
    )
    quarantine_mtimes = get_file_mtimes(tmp_path / "bad_orders")

    def replay(*corrections):
        feeds = (CUSTOMER_MASTER, ORDER_ENTRIES)
        correction_dfs = [
            make_df(spark, rows, feed.corrections().schema)
            for rows, feed in zip(corrections, feeds)
        ]
        return quarantine_replay.replay(*correction_dfs, settings)

    order_corrections = [
        (5, None, 1, "Cup", 3, 1, "Cup", SECOND),
        (6, 0, 1, "Jug", 3, 1, "Jug", SECOND),
        (7, -1, 1, "Mug", 1, 1, "Mug", SECOND),
        (8, 9, 1, None, 9, 1, " ", SECOND),
    ]
    customer_corrections = [(1, 2, "Bo", None, 2, "Bo", "Keef", FIRST)]
    assert replay(customer_corrections, order_corrections) == quarantine_replay.Report(
        1, 1, 3
    )
    backdated_correction = (4, None, 1, "Cup", 4, 1, "Cup", FIRST)
    assert replay(
        [], [order_corrections[0], backdated_correction]
    ) == quarantine_replay.Report(0, 0, 3)

    assert collect_sorted_rows(
        quarantine_replay.read_statuses(spark, settings, ORDER_ENTRIES)
    ) == [
        (None, 1, "Cup", 2, "loaded", 5),
        (-1, 1, "Mug", 1, "key_taken", 7),
        (0, 1, "Jug", 1, "key_taken", 6),
        (8, 0, "Lid", 1, "open", None),
        (9, 1, None, 1, "still_invalid", None),
    ]
    loaded_rows = collect_sorted_rows(
        customer_orders.read_table(spark, settings), "oname", "full_name", "order_count"
    )
    assert loaded_rows == [
        ("Cup", "Ana Vel", 2),
        ("Pan", "Ana Vel", 2),
        ("Pot", "Bo Keef", 1),
    ]
    assert (
        quarantine_mtimes
        and get_file_mtimes(tmp_path / "bad_orders") == quarantine_mtimes
    )


def test_held_delivery_is_released_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    names_by_day = {
        FIRST: ["Pan"] * 9 + [""],
        SECOND: ["Pan"] * 8 + ["", ""],
        THIRD: ["Pan", " "],
    }
    lines = [
        f"{oid},1,{name},{day}"
        for day in names_by_day
        for oid, name in enumerate(names_by_day[day], 1)
    ]
    paths = {
        f"{name}_path": str(tmp_path / name)
        for name in ("target", "customer_reject", "order_reject")
    }
    receive_settings = held_deliveries.ReceiveSettings(
        customers=Input(
            write_lines(tmp_path / "c.csv", CUSTOMER_MASTER.dated().header_line)
        ),
        orders=Input(
            write_lines(tmp_path / "o.csv", ORDER_ENTRIES.dated().header_line, *lines)
        ),
        **paths,
    )
    assert held_deliveries.receive(spark, receive_settings).held == [
        ("orders", SECOND, 20),
        ("orders", THIRD, 50),
    ]

    def write_corrections(feed, *rows):
        return Input(
            write_parquet(tmp_path / feed.name, rows, feed.corrections().schema),
            "parquet",
        )

    release_settings = held_deliveries.ReleaseSettings(
        customer_corrections=write_corrections(CUSTOMER_MASTER),
        order_corrections=write_corrections(
            ORDER_ENTRIES, (1, 10, 1, None, 10, 1, "Pot", THIRD)
        ),
        **paths,
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(held_deliveries, "_conclude", None)
        held_deliveries.release(spark, release_settings)
    for _ in range(2):
        assert held_deliveries.release(spark, release_settings).held == [
            ("orders", THIRD, 50)
        ]

    verdicts = [
        row[2:] for row in collect_sorted_rows(release_settings.verdicts(spark).read())
    ]
    assert verdicts == [
        (10, 1, None, "passed"),
        (10, 2, 1, "released"),
        (2, 1, 1, "held"),
    ]
    loaded_groups = read_rows(
        spark, release_settings.folder("loaded", ORDER_ENTRIES)
    ).groupBy("received_on", "oname")
    assert collect_sorted_rows(loaded_groups.count()) == [
        (FIRST, "Pan", 9),
        (SECOND, "Pan", 8),
        (SECOND, "Pot", 1),
    ]
    rejected_df = read_rows(spark, release_settings.order_reject_path, "csv")
    assert collect_sorted_rows(rejected_df, "received_on", "oid") == [
        (FIRST, 10),
        (SECOND, 9),
    ]
