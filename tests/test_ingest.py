"""Tests for ingesting upload directories. All personal data and malformed files are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pytest

from ordermill.errors import CatalogError, SchemaMismatch, SourceError
from ordermill.operators.cleaning import CleaningCounts
from ordermill.plans import ingest
from ordermill.schemas import CUSTOMER, ORDER
from ordermill.session import overridden
from ordermill.sources.files import read_rows
from tests.support import nightly_timestamp, collect_sorted_rows, write_lines

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def settings(tmp_path, inbox, database):
    return ingest.UploadSettings(
        feed="order",
        source_path=str(inbox),
        target_path=str(tmp_path / "cleaned"),
        file_report_path=str(tmp_path / "report"),
        database=database.name,
        run_time=nightly_timestamp(0),
    )


def test_ingest_validates_each_file_header_independently(
    spark, inbox, settings, database, caplog
):
    valid_line = 'O1,"Whisk, 14\\"",1.005,2,soon,C1'
    skipped_line = "O9,Pan,1,1,2024-01-01,C1"
    invalid_lines = ["O2,Pan,ten,1,d,C1", "O3,Pan,1,1,d", "O4,Pan,1,1,d,C1,"]
    invalid_lines += ["O5,,1,1,d,C1", "O6,Null,1,1,d,C1"]
    write_lines(inbox / "a 100%.csv", ORDER.header_line, valid_line, "", *invalid_lines)
    (inbox / "windows.csv").write_bytes(
        f"﻿{ORDER.header_line.upper()}\r\n{valid_line}\r\n".encode()
    )
    write_lines(inbox / "reordered.csv", ",".join(reversed(ORDER.header)), skipped_line)
    write_lines(inbox / "late_header.csv", "", ORDER.header_line, skipped_line)
    write_lines(inbox / "header_only.csv", ORDER.header_line)
    write_lines(inbox / "empty.csv")
    write_lines(inbox / "stray.tmp", ORDER.header_line, skipped_line)

    report = ingest.ingest_uploads(spark, settings)
    assert collect_sorted_rows(database.table("cleaned_order")) == [
        ("O1", 'Whisk, 14"', Decimal("1.01"), 2, "soon", "C1", nightly_timestamp(0))
    ]
    assert report == ingest.Report(
        CleaningCounts(7, 3, 1, 1, 1, 1), ingest.FileCounts(2, 4)
    )
    file_report_df = read_rows(spark, settings.file_report_path)
    assert collect_sorted_rows(
        file_report_df, "file_name", "status", "record_count", "wrong_width_records"
    ) == [
        ("a 100%.csv", "ok", 6, 2),
        ("empty.csv", "empty", 0, None),
        ("header_only.csv", "no_records", 0, None),
        ("late_header.csv", "bad_header", 2, None),
        ("reordered.csv", "bad_header", 1, None),
        ("windows.csv", "ok", 1, 0),
    ]
    assert (
        f"reordered.csv: CSV schema mismatch - expected columns: {ORDER.header_line}"
        in caplog.text
    )


def test_only_first_line_is_header_when_file_has_multiple_splits(
    spark, inbox, settings, database
):
    records = [f"C{i},Ana,a@example.test,North" for i in range(400)]
    write_lines(
        inbox / "good.csv", CUSTOMER.header_line, *records, CUSTOMER.header_line
    )
    write_lines(inbox / "bad.csv", "a,b,c,d", *[CUSTOMER.header_line.lower()] * 400)
    with overridden(spark, SMALL_SPLIT_CONF):
        report = ingest.ingest_uploads(spark, replace(settings, feed="customer"))
    assert report == ingest.Report(
        CleaningCounts(401, kept_rows=401), ingest.FileCounts(1, 1)
    )
    assert database.table("cleaned_customer").count() == 401


def test_ingest_fails_on_missing_database_path_files_or_records(spark, inbox, settings):
    with pytest.raises(CatalogError, match="Database absent not found"):
        ingest.ingest_uploads(spark, replace(settings, database="absent"))
    with pytest.raises(SourceError, match="Source path .*inbox not found"):
        ingest.ingest_uploads(spark, settings)
    write_lines(inbox / "notes.txt", "not an upload")
    with pytest.raises(SourceError, match="No CSV files found"):
        ingest.ingest_uploads(spark, settings)
    write_lines(inbox / "a.csv", ORDER.header_line)
    with pytest.raises(SourceError, match="No records found"):
        ingest.ingest_uploads(spark, settings)


def test_strict_mode_fails_on_invalid_file_before_loading(
    spark, tmp_path, inbox, settings
):
    write_lines(inbox / "a.csv", ORDER.header_line, "O1,Pan,1,1,d,C1")
    write_lines(inbox / "b.csv", "OrderId;ItemName", "O1;Pan")
    assert ingest.check_uploads(spark, settings) == ingest.FileCounts(1, 1)
    with pytest.raises(SchemaMismatch, match=f"b.csv: .*{ORDER.header_line}"):
        ingest.ingest_uploads(spark, replace(settings, strict=True))
    assert not (tmp_path / "cleaned").exists()


def test_ingest_with_no_valid_rows_warns_and_empties_table(
    spark, inbox, settings, database, caplog
):
    for item in ("Pan", "NULL"):
        write_lines(inbox / "a.csv", ORDER.header_line, f"O1,{item},1,1,d,C1")
        ingest.ingest_uploads(spark, settings)
    assert database.table("cleaned_order").count() == 0
    assert "No rows of cleaned_order remain" in caplog.text


def test_validation_and_ingest_report_same_file_and_record_counts(
    spark, inbox, settings, database
):
    write_lines(inbox / "a.csv", ORDER.header_line, "   ", 'O1,"two\rparts",1,1,d,C1')
    write_lines(inbox / "marked.csv", f"\ufeff{ORDER.header_line}", "O2,Pan,1,1,d,C1")
    write_lines(inbox / "_north.csv", ORDER.header_line, "O3,Pan,1,1,d,C1")
    report = ingest.ingest_uploads(spark, settings)

    assert report == ingest.Report(
        CleaningCounts(3, malformed_rows=1, kept_rows=2), ingest.FileCounts(2, 1)
    )
    assert collect_sorted_rows(database.table("cleaned_order"), "item_name") == [
        ("Pan",),
        ("two\rparts",),
    ]
    assert ingest.check_uploads(spark, settings) == report.files
    file_report_rows = collect_sorted_rows(
        read_rows(spark, settings.file_report_path),
        "file_name",
        "status",
        "record_count",
    )
    assert file_report_rows == [
        ("_north.csv", "hidden", 0),
        ("a.csv", "ok", 2),
        ("marked.csv", "ok", 1),
    ]
