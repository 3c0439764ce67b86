"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

import os
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest

from ordermill.errors import SettingsError, StreamError
from ordermill.schemas import (
    CUSTOMER_DROP,
    ORDER,
    ORDER_DROP,
    ORDER_ENTRIES,
    ORDER_SUMMARY,
    SUMMARY_KEY,
    Feed,
)
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.keyed_table import UpsertTable
from ordermill.streaming import (
    customer_changes,
    daily_spend,
    distinct_orders,
    order_counts,
    reject_alarms,
    runtime,
    waiting_orders,
)
from ordermill.streaming.runtime import StreamSettings
from ordermill.streaming.waiting_orders import RELEASED, UNMATCHED, WAITING
from tests.support import (
    customer,
    drop,
    sort_rows,
    nightly_timestamp,
    order,
    collect_sorted_rows,
    version,
    write_lines,
    write_parquet,
)

ANA = customer("C1")
ANA_MOVED = customer("C1", region="South")
BO = customer("C2", "Bo Keef")
KETTLE = order("O1", "C1")
EASEL = order("O2", "C2", item="Easel")

_MTIME_COUNTER = count(1_700_000_000)


def write_feed_files(input_dir: str, feed: Feed, *files: list[tuple]) -> None:
    """Write Parquet files with increasing modification times, which the stream uses to order them."""
    for rows, mtime in zip(files, _MTIME_COUNTER):
        os.utime(
            write_parquet(Path(input_dir, f"{mtime}.parquet"), rows, feed.schema),
            (mtime, mtime),
        )


@pytest.fixture
def places(tmp_path, database):
    return {
        "inbox": str(tmp_path / "inbox"),
        "target_path": str(tmp_path / "target"),
        "max_files_per_batch": 1,
        "state_partitions": 2,
        "database": database.name,
    }


@pytest.fixture
def run_and_crash(spark, monkeypatch):
    """Return a runner that fails a stream after its next batch is written, before the checkpoint commit."""
    original_start = runtime.start

    def start_failing_stream(stream, settings, name, on_batch):
        def write_and_fail(batch):
            on_batch(batch)
            raise RuntimeError("power cut")

        return original_start(stream, settings, name, write_and_fail)

    def run(job, settings):
        with monkeypatch.context() as patch, pytest.raises(
            StreamError, match="power cut"
        ):
            patch.setattr(runtime, "start", start_failing_stream)
            job.run(spark, settings)

    return run


def test_deduplicates_resent_rows_regardless_of_lateness(
    spark, places, database, run_and_crash
):
    settings = StreamSettings(**places)
    corrected = order("O1", "C1", "12.00")
    write_feed_files(
        settings.inbox,
        ORDER_DROP,
        drop(1, KETTLE) + drop(0, KETTLE, KETTLE, order("O3", "Null")),
    )
    run_and_crash(distinct_orders, settings)
    write_feed_files(
        settings.inbox, ORDER_DROP, drop(2, corrected), drop(400, KETTLE, EASEL)
    )
    distinct_orders.run(spark, settings)

    expected = drop(0, KETTLE) + drop(2, corrected) + drop(400, EASEL)
    assert collect_sorted_rows(
        distinct_orders.read_cleaned_orders(spark, settings)
    ) == sort_rows(expected)
    assert collect_sorted_rows(
        database.table("distinct_orders").drop("batch")
    ) == sort_rows(expected)


def test_correction_updates_spend_exactly_once_regardless_of_failure_point(
    spark, places, run_and_crash, monkeypatch
):
    settings = StreamSettings(**places)
    corrected = order("O1", "C1", "3.00", 2, "2024-01-02")
    write_feed_files(settings.inbox, ORDER_DROP, drop(1, KETTLE, EASEL))
    run_and_crash(daily_spend, settings)

    write_feed_files(settings.inbox, ORDER_DROP, drop(2, corrected, EASEL))
    with monkeypatch.context() as patch, pytest.raises(StreamError):
        # Fail after updating the spend table but before upserting the current orders.
        patch.setattr(UpsertTable, "update", None)
        daily_spend.run(spark, settings)
    write_feed_files(settings.inbox, ORDER_DROP, drop(0, order("O1", "C1", "99.00")))
    daily_spend.run(spark, settings)

    assert collect_sorted_rows(spark.table(f"{settings.database}.daily_spend")) == [
        ("C1", "2024-01-02", 1, Decimal("6.00")),
        ("C2", "2024-01-01", 1, Decimal("10.00")),
    ]


def test_customer_changes_are_applied_to_history_exactly_once(
    spark, tmp_path, places, database, run_and_crash
):
    initial_versions = [version(ANA, KETTLE, 0), version(BO, EASEL, 0)]
    history = HistoryTable(spark, str(tmp_path / "history"), SUMMARY_KEY)
    history.adopt(
        write_parquet(tmp_path / "stored", initial_versions, ORDER_SUMMARY),
        ORDER_SUMMARY,
    )
    settings = customer_changes.Settings(history_path=history.log.path, **places)

    write_feed_files(
        settings.inbox, CUSTOMER_DROP, drop(1, ANA_MOVED, BO, customer("C3"))
    )
    run_and_crash(customer_changes, settings)
    write_feed_files(
        settings.inbox,
        CUSTOMER_DROP,
        drop(2, ANA_MOVED, customer("C2", None)),
        drop(3, ANA),
    )
    customer_changes.run(spark, settings)

    ana_versions = [
        version(ANA, KETTLE, 0, 1),
        version(ANA_MOVED, KETTLE, 1, 3),
        version(ANA, KETTLE, 3),
    ]
    assert collect_sorted_rows(database.table("order_summary")) == sort_rows(
        [*ana_versions, version(BO, EASEL, 0)]
    )


def test_orders_are_counted_and_quarantined_exactly_once(
    spark, places, database, run_and_crash
):
    settings = StreamSettings(**places)
    first_day = date(2024, 6, 1)
    second_day = date(2024, 6, 2)
    entries = [
        (1, 8, "Kettle", first_day),
        (1, 7, "Kettle", first_day),
        (2, 7, " ", first_day),
    ]
    write_feed_files(settings.inbox, ORDER_ENTRIES.dated(), entries)
    run_and_crash(order_counts, settings)
    write_feed_files(
        settings.inbox,
        ORDER_ENTRIES.dated(),
        [(1, 5, "Kettle", second_day), (2, 7, "Easel", second_day)],
    )
    order_counts.run(spark, settings)

    assert collect_sorted_rows(database.table("order_counts")) == [
        (7, 2, first_day, second_day)
    ]
    assert collect_sorted_rows(order_counts.quarantined(spark, settings)) == [
        (2, 7, " ", first_day, "oname_blank")
    ]


def test_alarm_is_raised_only_above_reject_rate_threshold(
    spark, places, database, run_and_crash, caplog
):
    settings = reject_alarms.Settings(**places)
    invalid_order = order("O9", "C1", None)
    write_feed_files(settings.inbox, ORDER_DROP, drop(2, invalid_order, *[KETTLE] * 9))
    run_and_crash(reject_alarms, settings)
    assert "fail cleaning" not in caplog.text
    write_feed_files(settings.inbox, ORDER_DROP, drop(4, invalid_order))
    reject_alarms.run(spark, settings)

    reject_rates = collect_sorted_rows(database.table("reject_rates"))
    assert [
        (start.day, row_count, rejected_count, alarm)
        for start, row_count, rejected_count, _, alarm in reject_rates
    ] == [
        *((1, 10, 1, False), (2, 10, 1, False)),
        *((3, 11, 2, True), (4, 1, 1, True), (5, 1, 1, True)),
    ]
    assert caplog.text.count("fail cleaning") == 3


def test_order_is_buffered_up_to_one_week_for_customer_match_across_restarts(
    spark, tmp_path, places, run_and_crash
):
    places |= {
        "customer_inbox": str(tmp_path / "customers"),
        "max_files_per_batch": None,
    }
    settings = waiting_orders.Settings(**places)

    def collect_orders(output: str) -> list[tuple]:
        orders_df = spark.table(f"{settings.database}.{output}_orders")
        return collect_sorted_rows(orders_df, "order_id", "status", "released_at")

    write_feed_files(settings.customer_inbox, CUSTOMER_DROP, drop(0, ANA))
    write_feed_files(
        settings.inbox, ORDER_DROP, drop(0, KETTLE, EASEL, order("O3", "C3"))
    )
    run_and_crash(waiting_orders, settings)
    assert collect_orders(WAITING) == [("O2", WAITING, None), ("O3", WAITING, None)]

    write_feed_files(
        settings.customer_inbox, CUSTOMER_DROP, drop(7, BO) + drop(8, customer("C3"))
    )
    write_feed_files(
        settings.inbox,
        ORDER_DROP,
        drop(8, KETTLE, order("O3", "C3"), order("O4", "C4")),
    )
    waiting_orders.run(spark, settings)
    assert collect_orders(RELEASED) == [
        ("O1", "ready", nightly_timestamp(0)),
        ("O2", "waited", nightly_timestamp(7)),
    ]
    assert collect_orders(UNMATCHED) == [("O3", UNMATCHED, None)]

    waiting_orders.close(spark, settings)
    assert collect_orders(UNMATCHED) == [
        ("O3", UNMATCHED, None),
        ("O4", UNMATCHED, None),
    ]
    assert collect_orders(WAITING) == []


def test_stream_rejects_existing_output_without_checkpoint(spark, places):
    settings = StreamSettings(**places)
    write_feed_files(settings.inbox, ORDER_DROP, drop(0, KETTLE))
    write_lines(Path(settings.folder("cleaned_order/batch=0/rows")))
    with pytest.raises(SettingsError, match="no saved progress"):
        distinct_orders.run(spark, settings)


def upload_order_files(settings: StreamSettings, *file_names: str) -> None:
    for file_name in file_names:
        write_lines(
            Path(settings.inbox, file_name),
            ORDER.header_line,
            "O1,Kettle,10.00,1,2024-01-01,C1",
        )
