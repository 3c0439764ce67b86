"""Tests for the full customer spend load and its incremental refresh."""

from dataclasses import replace
from decimal import Decimal

import pytest

from ordermill.errors import SettingsError, SourceError
from ordermill.plans import customer_spend
from ordermill.queries.common_sql import AMOUNT, is_effective_at, total
from ordermill.schemas import ORDER_SUMMARY
from ordermill.sources.tables import read_table
from tests.awkward import VERSION_TIMES
from tests.support import (
    assert_matches_sql,
    customer,
    nightly_timestamp,
    order,
    collect_sorted_rows,
    version,
    write_parquet,
)

ANA = customer("C1")
NAMESAKE = customer("C2")
BO = customer("C3", "Bo Keef")
VERSIONS = [
    version(ANA, order("O1", "C1", "99.00"), 0, 1),
    version(ANA, order("O1", "C1", "10.00", 2), 1),
    version(NAMESAKE, order("O2", "C2", "1.50"), 0),
    version(NAMESAKE, order("O3", "C2", "4.00", -1, day="2024-01-02"), 0),
    version(BO, order("O4", "C3", price=None), 0),
]


@pytest.fixture
def settings(tmp_path, database):
    database.register(
        "order_summary", write_parquet(tmp_path / "history", VERSIONS, ORDER_SUMMARY)
    )
    return customer_spend.Settings(
        database=database.name,
        target_path=str(tmp_path / "spend"),
        findings_path=str(tmp_path / "findings"),
        run_time=nightly_timestamp(2),
    )


def test_spend_sums_active_versions_and_reports_data_quality_findings(
    spark, database, settings, caplog
):
    report = customer_spend.run(spark, settings)
    assert collect_sorted_rows(database.table("customer_spend")) == [
        ("Ana Vel", Decimal("-4.00"), "2024-01-02", nightly_timestamp(2)),
        ("Ana Vel", Decimal("21.50"), "2024-01-01", nightly_timestamp(2)),
    ]
    findings = {"negative_total": 1, "missing_group": 1, "missing_customer": 1}
    assert report == customer_spend.Report(
        spend_rows=2, null_amounts=1, findings=findings
    )
    assert "Left out 1 active rows without an amount" in caplog.text


def test_spend_aggregates_by_month_and_customer_id(spark, database, settings):
    customer_spend.run(spark, replace(settings, level="monthly", by_customer_id=True))
    assert collect_sorted_rows(
        database.table("customer_spend"), "cust_id", "order_date", "total_amount"
    ) == [
        ("C1", "2024-01", Decimal("20.00")),
        ("C2", "2024-01", Decimal("-2.50")),
    ]


def test_spend_job_raises_on_missing_source_or_invalid_level(spark, settings):
    with pytest.raises(SourceError, match="absent for spend not found"):
        customer_spend.run(spark, replace(settings, source_table="absent"))
    with pytest.raises(SettingsError, match="weekly"):
        customer_spend.run(spark, replace(settings, level="weekly"))


def test_incremental_refresh_matches_full_recompute(spark, tmp_path, awkward_dir):
    history_df = read_table(spark, awkward_dir, "order_summary")
    spend_table = customer_spend.running_spend(spark, str(tmp_path))
    for as_of in VERSION_TIMES:
        customer_spend.refresh_spend(spend_table, history_df, as_of)
        as_of_literal = f"TIMESTAMPTZ '{as_of}'"
        expected_sql = f"""
            SELECT cust_name, order_date, {total(AMOUNT)} AS total_amount FROM order_summary
            WHERE {is_effective_at(as_of_literal)} AND {AMOUNT} IS NOT NULL GROUP BY ALL"""
        assert_matches_sql(
            spend_table.read().drop("version_count"), expected_sql, awkward_dir
        )

    commit = spend_table.log.latest()
    assert customer_spend.refresh_spend(
        spend_table, history_df, VERSION_TIMES[-1]
    ).isEmpty()
    with pytest.raises(SettingsError, match="cannot go back"):
        customer_spend.refresh_spend(spend_table, history_df, VERSION_TIMES[0])
    assert spend_table.log.latest() == commit
