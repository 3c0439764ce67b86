"""Tests for atomic commits, keyed tables, the history table and the catalog."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.errors import (
    CatalogError,
    CommitConflict,
    HistoryError,
    SchemaMismatch,
    SinkError,
    SourceError,
)
from ordermill.plans import export, registration
from ordermill.schemas import ORDER_SUMMARY, SUMMARY_KEY
from ordermill.sources import commits
from ordermill.sources.catalog import Database
from ordermill.sources.commits import CommitLog
from ordermill.sources.files import write_rows
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.keyed_table import TotalsTable, UpsertTable
from ordermill.sources.stored import open_table
from tests.support import (
    customer,
    get_file_mtimes,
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

RECORD_SCHEMA = "key string, text string, at timestamp"


@pytest.mark.parametrize("max_parts", [1, 2])
def test_upsert_keeps_latest_record_regardless_of_arrival_order(
    spark, tmp_path, database, max_parts
):
    table = UpsertTable(spark, str(tmp_path), ["key"], "at", max_parts)
    for batch in (
        [
            ("a", "newest", nightly_timestamp(2)),
            ("b", "a stored tie", nightly_timestamp(1)),
            (None, "no key", nightly_timestamp(0)),
        ],
        [
            ("a", "late", nightly_timestamp(1)),
            ("b", "z loses", nightly_timestamp(1)),
            ("b", "y wins", nightly_timestamp(1)),
        ],
        [],
        [("c", "added", nightly_timestamp(0)), (None, "again", nightly_timestamp(1))],
    ):
        table.update(make_df(spark, batch, RECORD_SCHEMA))
        database.register_view("records", table)
        assert collect_sorted_rows(database.table("records")) == collect_sorted_rows(
            table.read()
        )
    expected = [(None, "again"), ("a", "newest"), ("b", "y wins"), ("c", "added")]
    assert collect_sorted_rows(table.read(), "key", "text") == expected
    keys_df = make_df(spark, [(None,), ("a",)], "key string")
    assert collect_sorted_rows(table.read(keys=keys_df), "key", "text") == expected[:2]


@pytest.mark.parametrize("max_parts", [1, 4])
def test_totals_table_keeps_zero_totals_and_drops_empty_groups(
    spark, tmp_path, database, max_parts
):
    table = TotalsTable(spark, str(tmp_path), ["key"], "n", {"sum": "sum"}, max_parts)
    for deltas in ([("a", 1, 5), ("b", 1, 5)], [("a", -1, -5), ("b", 1, -5)]):
        table.update(make_df(spark, deltas, "key string, n int, sum decimal(31,2)"))
    database.register_view("totals", table)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(database.table("totals"))
        == [("b", 2, Decimal(0))]
    )


def test_failed_write_is_not_visible_and_needs_no_cleanup(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], "at", max_parts=1)
    table.update(make_df(spark, [("a", "first", nightly_timestamp(0))], RECORD_SCHEMA))
    snapshot_df = table.read()
    updates_df = make_df(spark, [("a", "second", nightly_timestamp(1))], RECORD_SCHEMA)
    with pytest.raises(SinkError, match="lost"):
        table.update(
            updates_df.withColumn("text", F.raise_error(F.lit("lost")).cast("string"))
        )
    assert collect_sorted_rows(table.read(), "text") == [("first",)]

    table.update(updates_df)
    assert collect_sorted_rows(table.read(), "text") == [("second",)]
    assert collect_sorted_rows(snapshot_df, "text") == [("first",)]
    active_files = table.read().inputFiles()
    assert not any(
        unused in file for unused in table.log.unused_folders() for file in active_files
    )
    assert any(
        unused in snapshot_df.inputFiles()[0] for unused in table.log.unused_folders()
    )


def test_publish_rejects_conflicting_commit_and_schema_mismatch(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    df = spark.range(1)
    base = log.latest()
    log.publish(base, df.schema, log.write(df, "rows"))
    with pytest.raises(CommitConflict):
        log.publish(base, df.schema, {})
    with pytest.raises(SchemaMismatch):
        log.publish(log.latest(), df.toDF("other").schema, {})
    assert collect_sorted_rows(log.scan(log.latest(), "rows")) == [(0,)]


@pytest.mark.parametrize("damaged_file", ["part-0.parquet", "_commits/0000000001.json"])
def test_unreadable_table_is_not_treated_as_missing(spark, tmp_path, damaged_file):
    write_lines(tmp_path / damaged_file, "made-up damage")
    with pytest.raises(SourceError, match="unreadable"):
        CommitLog(spark, str(tmp_path)).latest()


def make_address_change_versions(night: int) -> list[tuple]:
    """Return the versions closed and opened by a customer's region change on the given night."""
    before, after = (
        customer("C1", region=f"R{number}") for number in (night - 1, night)
    )
    return [
        version(before, order("O1", "C1"), night - 1, night),
        version(after, order("O1", "C1"), night),
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_just_closed_bytes": 0}, {"max_appends": 2}],
    ids=["never", "by size", "by count"],
)
def test_history_table_and_catalog_view_match_for_each_compaction_policy(
    spark, tmp_path, database, limits
):
    unchanged_version = version(customer("C2"), order("O2", "C2"), 0)
    source = write_parquet(
        tmp_path / "old/part.parquet",
        [make_address_change_versions(0)[1], unchanged_version],
        ORDER_SUMMARY,
    )
    source_mtimes = get_file_mtimes(tmp_path / "old")
    history = HistoryTable(spark, str(tmp_path / "a history"), SUMMARY_KEY, **limits)
    history.adopt(source, ORDER_SUMMARY)
    for night in (1, 2, 3):
        history.apply(
            history.log.latest(),
            make_df(spark, make_address_change_versions(night), ORDER_SUMMARY),
        )
        database.register_view("summary", history)

    expected = sort_rows(
        [
            unchanged_version,
            make_address_change_versions(1)[0],
            make_address_change_versions(2)[0],
            *make_address_change_versions(3),
        ]
    )
    assert (
        collect_sorted_rows(history.read())
        == collect_sorted_rows(database.table("summary"))
        == expected
    )
    assert collect_sorted_rows(history.active()) == [
        make_address_change_versions(3)[1],
        unchanged_version,
    ]
    assert get_file_mtimes(tmp_path / "old") == source_mtimes


def test_adopt_rejects_schema_mismatch_and_existing_table(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"), SUMMARY_KEY)
    write_rows(spark.range(1), str(tmp_path / "other"))
    with pytest.raises(SchemaMismatch, match="start_date"):
        history.adopt(str(tmp_path / "other"), ORDER_SUMMARY)
    source = write_parquet(tmp_path / "old.parquet", [], ORDER_SUMMARY)
    history.adopt(source, ORDER_SUMMARY)
    with pytest.raises(HistoryError, match="already exists"):
        history.adopt(source, ORDER_SUMMARY)


def test_register_refreshes_data_schema_and_partitions(spark, tmp_path, database):
    path = str(tmp_path / "it's data")
    for df, partition_by in (
        (spark.range(2), []),
        (spark.range(5), []),
        (spark.range(2).selectExpr("id", "int(id) AS day"), ["day"]),
        (spark.range(1, 4).selectExpr("id", "int(id) AS day"), ["day"]),
    ):
        write_rows(df, path, partition_by=partition_by)
        mtimes_before = get_file_mtimes(tmp_path)
        for _ in range(2):
            database.register("numbers", path)
        assert collect_sorted_rows(
            database.ask("SELECT * FROM numbers")
        ) == collect_sorted_rows(df)
        assert get_file_mtimes(tmp_path) == mtimes_before
    assert spark.catalog.currentDatabase() == "default"


def test_register_updates_partitioned_table_location(spark, tmp_path, database):
    for row_count in (1, 2):
        path = str(tmp_path / f"copy{row_count}")
        spark.range(row_count).selectExpr("id", "1 AS day").write.parquet(
            path, partitionBy="day"
        )
        database.register("numbers", path)
        assert database.table("numbers").count() == row_count


def test_register_raises_on_missing_database_missing_data_or_invalid_name(
    spark, tmp_path, database
):
    with pytest.raises(CatalogError, match="Database absent not found"):
        Database(spark, "absent").register("numbers", str(tmp_path))
    with pytest.raises(CatalogError, match="numbers not found at .*absent"):
        database.register("numbers", str(tmp_path / "absent"))
    with pytest.raises(CatalogError, match="summary not found at"):
        database.register_view(
            "summary", HistoryTable(spark, str(tmp_path), SUMMARY_KEY)
        )
    with pytest.raises(CatalogError, match="not a valid"):
        database.register("two words", str(tmp_path))


def test_register_does_not_replace_managed_table(spark, tmp_path, database):
    spark.range(1).write.saveAsTable(database.full_name("owned"))
    write_rows(spark.range(9).toDF("other"), str(tmp_path))
    with pytest.raises(CatalogError, match="managed table"):
        database.register("owned", str(tmp_path))
    assert collect_sorted_rows(database.table("owned")) == [(0,)]


def test_small_upsert_does_not_scan_existing_rows_or_shuffle_them_on_read(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), ["key"], "at")
    scan_calls = []
    table.update(
        spark.range(50_000).selectExpr(
            "string(id) key", "md5(string(id)) text", "timestamp(0) at"
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / "data")
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "scan_parts", lambda *args: scan_calls.append(args))
        table.update(
            make_df(
                spark,
                [
                    ("7", "changed", nightly_timestamp(0)),
                    (None, "added", nightly_timestamp(0)),
                ],
                RECORD_SCHEMA,
            )
        )
    assert (
        not scan_calls
        and get_file_mtimes(tmp_path / "data").items() > mtimes_before.items()
    )

    assert sum_plan_metric(table.read(), "shuffleRecordsWritten") == 3
    assert (
        sum_plan_metric(
            table.read(keys=make_df(spark, [("7",)], "key string")), "numOutputRows"
        )
        < 50_000
    )
    assert table.read().count() == 50_001
    assert collect_sorted_rows(table.read().filter("key = '7'"), "text") == [
        ("changed",)
    ]


def test_partition_value_change_rewrites_only_old_and_new_partitions(
    spark, tmp_path, database
):
    table = UpsertTable(spark, str(tmp_path), ["key"], "at", partition_column="day")
    schema = "key string, day date, at timestamp"
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    initial_rows = [
        ("a", days[0], nightly_timestamp(1)),
        ("b", days[1], nightly_timestamp(1)),
        ("c", None, nightly_timestamp(1)),
        ("d", None, nightly_timestamp(1)),
    ]
    table.update(make_df(spark, initial_rows, schema))
    unchanged_parts = table.log.latest().in_partitions([days[1]]).parts
    updates = [
        ("a", days[2], nightly_timestamp(2)),
        ("b", days[0], nightly_timestamp(0)),
        ("c", days[2], nightly_timestamp(1)),
    ]
    commit = table.update(make_df(spark, updates, schema))
    assert commit.in_partitions([days[1]]).parts == unchanged_parts
    assert table.update(make_df(spark, updates, schema)).parts == commit.parts

    database.register_view("records", table)
    expected = [updates[0], initial_rows[1], updates[2], initial_rows[3]]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(database.table("records"))
        == expected
    )
    for df in (table.read(), database.table("records")):
        assert sum_plan_metric(df.filter(F.col("day") == days[1]), "numFiles") == 1
    with pytest.raises(SchemaMismatch, match="was created as"):
        UpsertTable(spark, str(tmp_path), ["key"], "at").update(
            make_df(spark, updates, schema)
        )


def test_repeated_upsert_preserves_part_order_regardless_of_names(
    spark, tmp_path, monkeypatch
):
    descending_names = map(str, range(999, 99, -1))
    monkeypatch.setattr(
        "ordermill.sources.folders.unique_name", lambda: next(descending_names)
    )
    table = UpsertTable(spark, str(tmp_path), ["key"], "at", partition_column="day")
    for key, day in (("a", 1), ("b", 2)):
        df = make_df(
            spark,
            [(key, day, nightly_timestamp(1))],
            "key string, day int, at timestamp",
        )
        commit = table.update(df)
    assert table.update(df).parts == commit.parts


def test_new_session_registers_queries_and_exports_all_table_types(
    spark, tmp_path, database
):
    paths = {name: str(tmp_path / name) for name in ("history", "records", "totals")}
    history = HistoryTable(spark, paths["history"], SUMMARY_KEY)
    records = UpsertTable(spark, paths["records"], ["key"], "at")
    totals = TotalsTable(spark, paths["totals"], ["key"], "n", {"top": "max"})
    for night in (1, 2):
        history.apply(
            history.latest(),
            make_df(spark, make_address_change_versions(night), ORDER_SUMMARY),
        )
        records.update(
            make_df(
                spark,
                [("a", f' "é",\\\n{night} ', nightly_timestamp(night))],
                RECORD_SCHEMA,
            )
        )
        totals.update(make_df(spark, [("a", 1, night)], "key string, n int, top int"))

    new_session = spark.newSession()
    report = registration.run(
        new_session, registration.Settings(database=database.name, tables=paths)
    )
    assert report.rows == {"history": 3, "records": 1, "totals": 1}
    properties = dict(
        new_session.sql(f"SHOW TBLPROPERTIES {database.name}.records").collect()
    )
    assert (properties["ordermill.key"], properties["ordermill.ordering"]) == (
        "key",
        "at",
    )
    for table, file_format in ((history, "orc"), (records, "csv"), (totals, "json")):
        target = str(tmp_path / file_format)
        settings = export.Settings(
            source_path=table.log.path, target_path=target, target_format=file_format
        )
        assert collect_sorted_rows(
            export.run(new_session, settings)
        ) == collect_sorted_rows(table.read())
    with pytest.raises(SourceError, match="absent not found"):
        open_table(new_session, str(tmp_path / "absent"))


def test_commit_log_compacts_small_parts_and_finds_latest_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    schema = spark.range(0).schema
    for number in range(7):
        base = log.latest()
        assert base.version == number and len(base.parts_of("rows")) <= 3
        new_parts = log.write(spark.range(number, number + 1, numPartitions=1), "rows")
        log.publish(
            base,
            schema,
            commits.merge_parts(
                log.with_small_parts_merged(base, "rows", 2), new_parts
            ),
        )
    assert collect_sorted_rows(log.scan(log.latest(), "rows")) == collect_sorted_rows(
        spark.range(7)
    )
