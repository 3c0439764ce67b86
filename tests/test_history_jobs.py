"""Tests for the SCD Type 2 order summary jobs: merge, customer changes, maintenance and full refresh."""

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.errors import HistoryError, SchemaMismatch, SettingsError, SourceError
from ordermill.operators import history_audit
from ordermill.operators.timeline import Timeline
from ordermill.operators.versioning import join_histories, validity_columns
from ordermill.plans import (
    current_orders,
    customer_changes,
    full_refresh,
    history_upkeep,
    order_summary,
    time_travel,
)
from ordermill.schemas import (
    CUSTOMER,
    CUSTOMER_DROP,
    ORDER,
    ORDER_DROP,
    ORDER_SUMMARY,
    SUMMARY_KEY,
)
from ordermill.sources.commits import CommitLog
from ordermill.sources.files import Input, read_rows
from ordermill.sources.folders import unique_name
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.quarantine import Quarantine
from tests.support import (
    customer,
    drop,
    get_file_mtimes,
    get_executed_plan,
    make_df,
    sort_rows,
    sum_plan_metric,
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
WHISK = order("O2", "C1", item="Whisk")
EASEL = order("O3", "C2")


class SimulatedCrash(Exception):
    pass


def crash(*_arguments, **_options):
    raise SimulatedCrash


@pytest.fixture
def history(spark, tmp_path):
    return HistoryTable(spark, str(tmp_path / "history"), SUMMARY_KEY)


@pytest.fixture
def deliver(tmp_path):
    def write_inputs(customers, orders, feeds=(CUSTOMER, ORDER)) -> dict[str, Input]:
        return {
            name: Input(
                write_parquet(tmp_path / "in" / unique_name(), rows, feed.schema),
                "parquet",
                timestamped="loaded_at" in feed.columns,
            )
            for name, rows, feed in zip(
                ("customers", "orders"), (customers, orders), feeds
            )
        }

    return write_inputs


@pytest.fixture
def merge(spark, tmp_path, database, history, deliver):
    def run_merge(day_offset, customers, orders, /, **overrides):
        settings = order_summary.Settings(
            **deliver(customers, orders),
            history_path=history.log.path,
            quarantine_path=str(tmp_path / "rejects"),
            database=database.name,
            run_time=nightly_timestamp(day_offset),
        )
        return order_summary.run(spark, replace(settings, **overrides))

    return run_merge


def test_merge_versions_only_new_and_changed_records(merge, database):
    unchanged = order("O4", "C2")
    absent = order("O5", "C2")
    added = order("O6", "C2")
    repriced = order("O3", "C2", "12.00")
    first_report = merge(
        0, [ANA, BO], [KETTLE, WHISK, EASEL, unchanged, absent, order("O7", "unknown")]
    )
    second_report = merge(
        1, [ANA_MOVED, BO], [KETTLE, WHISK, repriced, unchanged, added]
    )

    assert first_report == order_summary.Report(new=5)
    assert second_report == order_summary.Report(
        new=1, changed=3, unchanged=1, closed=3
    )
    assert collect_sorted_rows(database.table("order_summary")) == sort_rows(
        [
            *(version(ANA, order_row, 0, 1) for order_row in (KETTLE, WHISK)),
            *(version(ANA_MOVED, order_row, 1) for order_row in (KETTLE, WHISK)),
            *(version(BO, EASEL, 0, 1), version(BO, repriced, 1)),
            *(version(BO, unchanged, 0), version(BO, absent, 0), version(BO, added, 1)),
        ]
    )


def test_merge_is_idempotent_and_rejects_earlier_run_time(merge, history):
    merge(1, [ANA], [KETTLE])
    commit = history.log.latest()
    assert merge(1, [ANA], [KETTLE]) == order_summary.Report(unchanged=1)
    with pytest.raises(HistoryError, match="at or after"):
        merge(0, [ANA_MOVED], [KETTLE])
    assert history.log.latest() == commit


def test_merge_quarantines_duplicate_keys(spark, tmp_path, merge, history):
    assert (
        merge(0, [ANA], [order("O1", "C1", item="Whisk"), KETTLE, KETTLE]).quarantined
        == 1
    )
    assert collect_sorted_rows(history.read()) == [version(ANA, KETTLE, 0)]
    rejected_df = read_rows(spark, str(tmp_path / "rejects/order"), "csv")
    assert collect_sorted_rows(rejected_df, "item_name", "reason") == [
        ("Whisk", "duplicate_key")
    ]


def test_extended_merge_key_preserves_all_order_lines(merge):
    report = merge(
        0,
        [ANA],
        [order("O1", "C1", item="Whisk"), KETTLE],
        key=[*SUMMARY_KEY, "item_name"],
    )
    assert report == order_summary.Report(new=2)
    with pytest.raises(HistoryError, match="has the key cust_id,order_id,item_name"):
        merge(1, [ANA], [KETTLE])


def test_merge_is_atomic_and_retry_applies_exactly_once(merge, history, monkeypatch):
    merge(0, [ANA], [KETTLE])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "publish", crash)
        merge(1, [ANA_MOVED], [KETTLE])
    assert history.log.unused_folders()
    assert collect_sorted_rows(history.read()) == [version(ANA, KETTLE, 0)]

    merge(1, [ANA_MOVED], [KETTLE])
    assert collect_sorted_rows(history.read()) == [
        version(ANA, KETTLE, 0, 1),
        version(ANA_MOVED, KETTLE, 1),
    ]


def test_merge_reports_existing_history_violations(tmp_path, merge, history, caplog):
    duplicate_active_rows = [version(BO, EASEL, 0), version(BO, EASEL, 1)]
    history.adopt(
        write_parquet(tmp_path / "old", duplicate_active_rows, ORDER_SUMMARY),
        ORDER_SUMMARY,
    )
    assert merge(2, [ANA], [KETTLE]).breaches == {"several_active": 2, "overlap": 1}
    assert "breaks history rules" in caplog.text


def test_merge_fails_on_corrupt_history_files(tmp_path, merge):
    merge(0, [ANA], [KETTLE])
    for path in (tmp_path / "history").rglob("*.parquet"):
        path.write_text("made-up damage")
    with pytest.raises(SourceError, match="unreadable"):
        merge(1, [ANA], [KETTLE])


def test_merge_fails_on_join_key_type_mismatch(spark, tmp_path, merge, history):
    int_key_df = make_df(spark, [ANA], CUSTOMER.schema).withColumn("cust_id", F.lit(1))
    int_key_df.write.parquet(path := str(tmp_path / "numbered"))
    settings = {"customers": Input(path, "parquet")}
    with pytest.raises(SchemaMismatch, match="cust_id"):
        merge(0, [], [KETTLE], **settings)
    assert not history.log.latest().version


def test_repair_fails_on_missing_history(spark, history):
    settings = history_upkeep.RepairSettings(
        history_path=history.log.path, run_time=nightly_timestamp(0)
    )
    with pytest.raises(SourceError, match="not found"):
        history_upkeep.repair(spark, settings)


def test_verify_history_detects_missing_version(spark, merge, history):
    merge(0, [ANA], [KETTLE])
    base_commit = history.log.latest()
    replacement_df = make_df(spark, [version(ANA, WHISK, 0)], ORDER_SUMMARY)
    history.log.publish(
        base_commit, base_commit.schema, history.draft(replacement_df).parts
    )
    with pytest.raises(HistoryError, match="lost"):
        order_summary.verify_history(history)


def test_customer_changes_update_only_affected_orders_and_recover_from_crash(
    spark, tmp_path, history, deliver, monkeypatch
):
    def run_job(day_offset, customers, orders):
        settings = customer_changes.Settings(
            **deliver(customers, orders),
            snapshot_path=snapshot.log.path,
            history_path=history.log.path,
            run_time=nightly_timestamp(day_offset),
        )
        return customer_changes.run(spark, settings)

    snapshot = customer_changes.snapshot_table(spark, str(tmp_path / "snapshot"))
    assert run_job(0, [ANA, BO], [KETTLE, EASEL]) == customer_changes.Report(2, 2, 2, 0)

    customers = [ANA_MOVED, BO]
    orders = [KETTLE, order("O3", "C2", "99.00")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(customer_changes, "refresh_snapshot", crash)
        run_job(1, customers, orders)
    assert collect_sorted_rows(snapshot.read(), *CUSTOMER.columns) == [ANA, BO]

    assert run_job(2, customers, orders) == customer_changes.Report(1, 1, 0, 0)
    assert collect_sorted_rows(snapshot.read(), *CUSTOMER.columns) == customers
    expected = [
        version(ANA, KETTLE, 0, 1),
        version(ANA_MOVED, KETTLE, 1),
        version(BO, EASEL, 0),
    ]
    assert collect_sorted_rows(history.read()) == expected

    mtimes_before = get_file_mtimes(tmp_path / "history"), get_file_mtimes(
        tmp_path / "snapshot"
    )
    assert run_job(3, customers, orders) == customer_changes.Report()
    assert (
        get_file_mtimes(tmp_path / "history"),
        get_file_mtimes(tmp_path / "snapshot"),
    ) == mtimes_before


def test_extend_history_preserves_reverted_changes_and_is_idempotent(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"), ["cust_id"])
    incremental_batch = drop(1, ANA) + drop(2, ANA_MOVED) + drop(3, ANA)
    for batch in (drop(0, ANA), incremental_batch, incremental_batch):
        batch_df = make_df(spark, batch, CUSTOMER_DROP.schema)
        history_upkeep.extend_history(
            history,
            batch_df,
            Quarantine(str(tmp_path / "rejects")),
            nightly_timestamp(31),
        )
    assert collect_sorted_rows(
        history.read(), "start_date", "end_date", "cust_region"
    ) == [
        (nightly_timestamp(0), nightly_timestamp(2), "North"),
        (nightly_timestamp(2), nightly_timestamp(3), "South"),
        (nightly_timestamp(3), None, "North"),
    ]


def test_backfill_matches_incremental_merges(spark, tmp_path, merge, history, deliver):
    updated_order = order("O1", "C1", qty=2)
    batches = [
        ([BO], [KETTLE, EASEL]),
        ([ANA], [EASEL]),
        ([ANA_MOVED], [updated_order, WHISK]),
    ]
    customers = []
    orders = []
    feeds = (CUSTOMER_DROP, ORDER_DROP)
    for day_offset, (new_customers, new_orders) in enumerate(batches):
        customers += drop(day_offset, *new_customers)
        orders += drop(day_offset, *new_orders)
        merge(day_offset, [], [], **(inputs := deliver(customers, orders, feeds)))

    backfilled_history = HistoryTable(spark, str(tmp_path / "rebuilt"), SUMMARY_KEY)
    settings = history_upkeep.BackfillSettings(
        **inputs,
        history_path=backfilled_history.log.path,
        run_time=nightly_timestamp(9),
    )
    history_upkeep.backfill(spark, settings)
    assert collect_sorted_rows(backfilled_history.read()) == collect_sorted_rows(
        history.read()
    )


def test_backfill_is_not_published_when_audit_fails(
    spark, history, deliver, monkeypatch
):
    monkeypatch.setattr(history_audit, "breach_counts", lambda *_: {"gap": 1})
    settings = history_upkeep.BackfillSettings(
        **deliver([ANA], [KETTLE]),
        history_path=history.log.path,
        run_time=nightly_timestamp(0),
    )
    with pytest.raises(HistoryError, match="not published"):
        history_upkeep.backfill(spark, settings)
    assert not history.log.latest().version


def test_repair_fixes_all_violations_and_is_idempotent(spark, awkward_dir, history):
    history.adopt(f"{awkward_dir}/order_summary.parquet", ORDER_SUMMARY)
    version_keys = collect_sorted_rows(history.read(), *SUMMARY_KEY, "start_date")
    assert len(history_audit.breach_counts(history.read(), SUMMARY_KEY)) == 8

    settings = history_upkeep.RepairSettings(
        history_path=history.log.path, run_time=nightly_timestamp(200)
    )
    history_upkeep.repair(spark, settings)
    assert (
        collect_sorted_rows(history.read(), *SUMMARY_KEY, "start_date") == version_keys
    )
    assert history_audit.breach_counts(history.read(), SUMMARY_KEY) == {}
    assert history_upkeep.repair(spark, settings).filter("repaired").isEmpty()


def test_full_refresh_stops_on_failure_and_resumes_from_failed_job(
    spark, tmp_path, database
):
    def write_customers(file_name, *rows):
        return Input(
            write_lines(
                tmp_path / file_name, CUSTOMER.header_line, *map(",".join, rows)
            )
        )

    orders = [
        "O1,Kettle,10.50,2,2024-01-03,C1",
        "O2,Whisk,31.50,1,2024-01-03,C1",
        "O3,Pan,5,1,x,C2",
    ]
    settings = full_refresh.Settings(
        customers=write_customers("customers.csv", ANA, BO),
        orders=Input(write_lines(tmp_path / "orders.csv", ORDER.header_line, *orders)),
        customer_changes=Input(str(tmp_path / "changes.csv")),
        warehouse_path=str(tmp_path / "warehouse"),
        database=database.name,
        run_time=nightly_timestamp(0),
    )
    with pytest.raises(SettingsError, match="Unknown job"):
        full_refresh.run(spark, replace(settings, stop_after="lunch"))
    with pytest.raises(SourceError, match="changes.csv"):
        full_refresh.run(spark, settings)
    assert not spark.catalog.tableExists(database.full_name("customer_spend"))

    write_customers("changes.csv", customer("C1", "Ana Roo"))
    assert list(full_refresh.run(spark, settings).jobs) == ["customer_changes", "spend"]
    assert not full_refresh.run(spark, settings).jobs
    assert collect_sorted_rows(database.table("customer_spend")) == [
        ("Ana Roo", Decimal("52.50"), "2024-01-03", nightly_timestamp(0)),
        ("Bo Keef", Decimal("5.00"), "x", nightly_timestamp(0)),
    ]
    inactive_df = database.ask(
        "SELECT cust_name FROM order_summary WHERE NOT is_active"
    )
    assert collect_sorted_rows(inactive_df) == [("Ana Vel",)] * 2
    assert [
        database.table(name).count() for name in ("cleaned_customer", "cleaned_order")
    ] == [2, 3]


def test_same_day_merges_accumulate_rejects_without_duplicates_on_retry(
    spark, tmp_path, merge
):
    for day_offset, item in ((0, "Whisk"), (0.01, "Trowel"), (0.01, "Trowel")):
        merge(day_offset, [ANA], [KETTLE, order("O1", "C1", item=item)])
    rejected_df = read_rows(spark, str(tmp_path / "rejects/order"), "csv")
    expected = [(item, date(2024, 1, 1)) for item in ("Trowel", "Whisk")]
    assert collect_sorted_rows(rejected_df, "item_name", "run_date") == expected


def test_merge_reads_history_once_to_compare_and_once_to_verify(merge, monkeypatch):
    merge(0, [ANA], [KETTLE])
    read_calls = []
    original_read = HistoryTable._not_superseded
    monkeypatch.setattr(
        HistoryTable,
        "_not_superseded",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    monkeypatch.setattr("ordermill.operators.timeline.roughly_distinct", crash)
    # Stub out view registration: it plans a read to compare schemas but never executes it.
    monkeypatch.setattr(
        "ordermill.sources.catalog.Database.register_view", lambda *_: None
    )
    assert merge(1, [ANA_MOVED], [KETTLE]).changed == 1
    assert len(read_calls) == 2


def test_merge_tracks_only_change_columns_and_supports_time_travel(
    spark, merge, history
):
    renamed = customer("C1", "Ana Roo")
    with pytest.raises(SourceError, match="History .* not found"):
        time_travel.as_of(spark, history.log.path, [nightly_timestamp(0)])
    for day_offset, customer_row in enumerate([ANA, renamed, ANA_MOVED]):
        merge(day_offset, [customer_row], [KETTLE], change_columns=["cust_region"])
    as_of_df = time_travel.as_of(
        spark,
        history.log.path,
        [
            nightly_timestamp(-1),
            nightly_timestamp(1),
            nightly_timestamp(2),
            nightly_timestamp(2),
        ],
    )
    assert collect_sorted_rows(
        as_of_df, "as_of", "cust_name", "cust_region", "start_date"
    ) == [
        (nightly_timestamp(1), "Ana Vel", "North", nightly_timestamp(0)),
        (nightly_timestamp(2), "Ana Vel", "South", nightly_timestamp(2)),
    ]
    with pytest.raises(SettingsError, match="colour"):
        merge(3, [ANA], [KETTLE], change_columns=["colour"])


def test_rollback_is_atomic_and_lossless_and_allows_later_merges(
    spark, merge, history, monkeypatch
):
    merge(0, [ANA], [KETTLE])
    merge(2, [ANA_MOVED], [KETTLE, WHISK])
    settings = history_upkeep.RollbackSettings(
        history_path=history.log.path,
        restore_point=nightly_timestamp(0),
        run_time=nightly_timestamp(3),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "publish", crash)
        history_upkeep.roll_back(spark, settings)
    assert (history.read().count(), history.withdrawn().count()) == (3, 0)

    for _ in range(2):
        history_upkeep.roll_back(spark, settings)
        assert collect_sorted_rows(history.read()) == [
            (*version(ANA, KETTLE, 0)[:-1], nightly_timestamp(3))
        ]
    assert merge(1, [ANA_MOVED], [KETTLE]) == order_summary.Report(changed=1, closed=1)
    assert collect_sorted_rows(history.read()) == [
        version(ANA, KETTLE, 0, 1),
        version(ANA_MOVED, KETTLE, 1),
    ]
    assert collect_sorted_rows(history.withdrawn()) == [
        version(ANA_MOVED, order_row, 2) for order_row in (KETTLE, WHISK)
    ]


def test_date_correction_moves_order_to_new_partition_in_both_tables(
    spark, tmp_path, database
):
    paths = {
        "table_path": str(tmp_path / "orders"),
        "history_path": str(tmp_path / "history"),
    }
    corrected_order = order("O1", "C1", day="2024-01-02")
    invalid_date_order = order("O2", "C1", day="soon")
    for day_offset, orders in (
        (0, [KETTLE, invalid_date_order]),
        (1, [corrected_order]),
        (1, [corrected_order]),
    ):
        settings = current_orders.TableSettings(
            **paths,
            run_time=nightly_timestamp(day_offset),
            partition_column="order_day",
        )
        current_orders.load(
            make_df(spark, drop(day_offset, *orders), ORDER_DROP.schema), settings
        )

    current_rows = collect_sorted_rows(
        settings.table(spark).read(), "order_id", "order_day"
    )
    assert current_rows == [("O1", date(2024, 1, 2)), ("O2", None)]
    history = settings.history(spark)
    database.register_view("versions", history)
    for versions_df in (history.read(), database.table("versions")):
        assert versions_df.count() == 3
        first_day_df, second_day_df = (
            versions_df.filter(F.col("order_day") == date(2024, 1, day))
            for day in (1, 2)
        )
        assert collect_sorted_rows(first_day_df, "order_id", "end_date") == [
            ("O1", nightly_timestamp(1))
        ]
        assert sum_plan_metric(second_day_df, "numFiles") == 1
        assert collect_sorted_rows(
            versions_df.filter("order_day IS NULL"), "order_id"
        ) == [("O2",)]


def test_join_histories_scales_linearly_with_output_size(spark, scratch):
    def make_history_df(column_name: str, offset: int):
        start = 2 * F.col("id") + offset
        validity_cols = validity_columns(
            F.timestamp_seconds(start),
            F.timestamp_seconds(F.when(start < 9998, start + 2)),
        )
        return spark.range(5000).select(
            F.lit("C1").alias("cust_id"), F.col("id").alias(column_name), *validity_cols
        )

    timeline = Timeline(["cust_id"], "at")
    joined_df = join_histories(
        make_history_df("of_order", 0),
        make_history_df("of_customer", 1),
        timeline,
        scratch,
    )
    assert collect_sorted_rows(joined_df, "of_order", "of_customer") == [
        ((n + 1) // 2, n // 2) for n in range(9999)
    ]
    assert sum_plan_metric(joined_df, "numOutputRows") < 30 * 9999
    assert not re.search(
        "Join .*(parent_start|start_date#[0-9]+ <)", get_executed_plan(joined_df)
    )
