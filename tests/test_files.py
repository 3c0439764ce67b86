"""Tests for readers, writers, quarantine and scratch storage. All malformed input is synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from ordermill.errors import SchemaMismatch, SettingsError, SinkError, SourceError
from ordermill.plans import export
from ordermill.schemas import CUSTOMER_MASTER, ORDER, ORDER_DROP
from ordermill.session import overridden, run_concurrently, tuned
from ordermill.sources import folders
from ordermill.sources.files import (
    Input,
    failing_as,
    read_rows,
    write_day_partition,
    write_rows,
)
from ordermill.sources.quarantine import Quarantine
from tests.awkward import LINE_BREAKS, EDGE_CASE_STRINGS
from tests.support import (
    get_file_mtimes,
    make_df,
    sort_rows,
    nightly_timestamp,
    order,
    collect_sorted_rows,
    write_lines,
)

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)


def test_csv_is_read_with_declared_schema(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", "CID,FName,LNAME", '1,"Ana, \\"Li\\"",Vel', "x,Bo,Keef"
    )
    write_lines(tmp_path / "b.csv", "cid,fname,lname", "5000000000,Éli")
    df = Input(str(tmp_path)).read(spark, CUSTOMER_MASTER)
    assert df.schema == CUSTOMER_MASTER.schema
    assert collect_sorted_rows(df) == [
        (None, "Bo", "Keef"),
        (1, 'Ana, "Li"', "Vel"),
        (5_000_000_000, "Éli", None),
    ]


def test_csv_options_are_passed_to_reader(spark, tmp_path):
    source = Input(
        write_lines(tmp_path / "a.csv", "1;Ana;Vel"),
        options={"header": False, "sep": ";"},
    )
    assert collect_sorted_rows(source.read(spark, CUSTOMER_MASTER)) == [
        (1, "Ana", "Vel")
    ]


def test_reordered_header_raises_instead_of_misaligning_columns(spark, tmp_path):
    source = Input(write_lines(tmp_path / "a.csv", "cid,lname,fname", "1,Vel,Ana"))
    with pytest.raises(SourceError, match="header does not conform"), failing_as(
        SourceError, "Read"
    ):
        source.read(spark, CUSTOMER_MASTER).collect()


def test_read_without_schema_infers_types_and_lowercases_column_names(spark, tmp_path):
    path = write_lines(
        tmp_path / "a.csv", "OrderId,Qty,Price,Date", "O1,2,1.5,2024-01-01"
    )
    expected = [
        ("orderid", "string"),
        ("qty", "int"),
        ("price", "double"),
        ("date", "date"),
    ]
    assert read_rows(spark, path, "csv").dtypes == expected


def test_non_csv_formats_resolve_columns_by_name(spark, tmp_path):
    line = '{"CustId":"C1","Date":"d","Qty":2,"PricePerUnit":1.5,"item_name":"Kettle","ORDERID":"O1"}'
    source = Input(write_lines(tmp_path / "a.json", line), "json")
    assert collect_sorted_rows(source.read(spark, ORDER)) == [
        ("O1", "Kettle", Decimal("1.50"), 2, "d", "C1")
    ]
    with pytest.raises(
        SchemaMismatch, match="lacks the customers columns cid, fname, lname"
    ):
        source.read(spark, CUSTOMER_MASTER)


def test_io_errors_include_path_and_preserve_cause(spark, tmp_path):
    with pytest.raises(SourceError, match="absent") as exc_info:
        read_rows(spark, str(tmp_path / "absent"))
    assert "PATH_NOT_FOUND" in str(exc_info.value.__cause__)
    with pytest.raises(SinkError, match="already exists"):
        write_rows(spark.range(1), str(tmp_path), mode="errorifexists")
    with pytest.raises(SinkError, match="papyrus"):
        write_rows(spark.range(1), str(tmp_path / "out"), "papyrus")


@pytest.mark.parametrize("file_format", export.FORMATS)
def test_export_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        *EDGE_CASE_STRINGS,
        *LINE_BREAKS,
        None,
        "Null",
        '"',
        '\\"',
        "\\\\",
        '""',
        "#x",
        "﻿x",
        "a\0b",
    ]
    loaded_at = nightly_timestamp(0) + timedelta(microseconds=1)
    rows = [(*order(text, text, "-0.50", item=text), loaded_at) for text in texts] + [
        (*[None] * 6, loaded_at)
    ] * 2
    exported_df = export.export(
        make_df(spark, rows, ORDER_DROP.schema), str(tmp_path), file_format
    )
    assert collect_sorted_rows(exported_df) == sort_rows(rows)


def test_export_supports_append_and_refuses_to_overwrite_source(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    write_rows(spark.range(3), source)
    settings = {"source_path": source, "target_format": "json"}
    for _ in range(2):
        export.run(
            spark, export.Settings(target_path=target, write_mode="append", **settings)
        )
    assert read_rows(spark, target, "json").count() == 6
    with pytest.raises(SettingsError, match="separate folders"):
        export.run(spark, export.Settings(target_path=str(tmp_path), **settings))


def test_write_refuses_to_overwrite_directory_containing_other_tables(spark, tmp_path):
    write_lines(tmp_path / "orders/rows.csv", "oid")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(SinkError, match="holds other folders"):
        write_rows(spark.range(1), str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_write_day_partition_overwrites_only_target_partition(spark, tmp_path):
    def write_partition(df, day):
        return write_day_partition(df, str(tmp_path), "day", day)

    assert write_partition(spark.range(2), MONDAY) == 2
    monday_mtimes = get_file_mtimes(tmp_path / f"day={MONDAY}")
    write_partition(spark.range(5), TUESDAY)
    write_partition(spark.range(7, 8), TUESDAY)
    with pytest.raises(SinkError):
        write_partition(
            spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id"),
            TUESDAY,
        )
    assert collect_sorted_rows(read_rows(spark, str(tmp_path))) == [
        (0, MONDAY),
        (1, MONDAY),
        (7, TUESDAY),
    ]

    assert write_partition(spark.range(0), TUESDAY) == 0
    assert collect_sorted_rows(read_rows(spark, str(tmp_path))) == [
        (0, MONDAY),
        (1, MONDAY),
    ]
    assert get_file_mtimes(tmp_path / f"day={MONDAY}") == monday_mtimes


def test_quarantine_skips_empty_writes_and_is_idempotent(spark, tmp_path):
    quarantine = Quarantine(str(tmp_path))
    rejected_df = make_df(
        spark, [(" two\nlines ", "why")], "text string, reason string"
    )
    quarantine.store(rejected_df.limit(0), MONDAY)
    assert not get_file_mtimes(tmp_path)

    for day in (MONDAY, TUESDAY, TUESDAY):
        quarantine.store(rejected_df, day)
    quarantined_df = quarantine.read(spark, rejected_df.schema)
    assert collect_sorted_rows(quarantined_df) == [
        (" two\nlines ", "why", day) for day in (MONDAY, TUESDAY)
    ]
    assert next(tmp_path.rglob("*.csv")).read_text().startswith('"text","reason"\n')


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    unrelated_file = Path(write_lines(tmp_path / "neighbour.txt", "not ours"))
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with overridden(spark, allow_core_confs), overridden(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with folders.temporary_scratch(spark) as scratch:
            assert scratch.keep_and_count(spark.range(3))[1] == 3
            assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [unrelated_file]


def test_temp_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        folders.new_temp_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "scratch"
        )


def test_tuned_preserves_explicit_conf_and_restores_session(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    original_value = spark.conf.get(explicit_key)
    with tuned(spark, {explicit_key: "77", unset_key: "77"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_completes_remaining_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
