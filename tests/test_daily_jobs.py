"""Test the customer-orders job, the delivery gate, the cleaning job and the orders-by-day table.

All customer data and malformed records in the input files are synthetic.
"""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from ordermill.errors import ErrorRateExceeded, SettingsError, SinkError, SourceError
from ordermill.operators.cleaning import CleaningCounts
from ordermill.operators.validation import ValidationCounts
from ordermill.plans import (
    clean_and_upsert,
    customer_orders,
    delivery_gate,
    orders_by_day,
)
from ordermill.schemas import (
    CUSTOMER,
    CUSTOMER_MASTER,
    ORDER,
    ORDER_DROP,
    ORDER_ENTRIES,
    TEXT,
    extend_schema,
)
from ordermill.sources.files import Input, read_rows
from tests.support import (
    drop,
    get_file_mtimes,
    make_df,
    nightly_timestamp,
    order,
    collect_sorted_rows,
    write_lines,
    write_parquet,
)

MONDAY = date(2024, 6, 3)
TUESDAY = date(2024, 6, 4)


@pytest.fixture
def daily(tmp_path):
    customers = ["1,ana,vel", "2,BO,KEEF", "2,BO,KEEF", "3,  Cy  ,  Roo"]
    customers += ["x,No,Id", "4,,Lee", "5,Di,Orr"]
    orders = ["11,1,Kettle", "12,1,Whisk", "13,2,Easel", "14,3,Lamp"]
    orders += ["14,3,Rake", "15,4,Pot", "16,0,Pan"]
    return customer_orders.Settings(
        customers=Input(
            write_lines(tmp_path / "customers.csv", "CID,FNAME,LNAME", *customers)
        ),
        orders=Input(write_lines(tmp_path / "orders.csv", "OID,CID,ONAME", *orders)),
        target_path=str(tmp_path / "table"),
        quarantine_path=str(tmp_path / "rejects"),
        run_date=MONDAY,
    )


def read_rejected_orders(spark, settings):
    rejected_df = settings.quarantine(ORDER_ENTRIES).read(
        spark, extend_schema(ORDER_ENTRIES.schema, reason=TEXT)
    )
    return collect_sorted_rows(rejected_df, "oname", "reason", "run_date")


def test_daily_job_loads_valid_orders_with_names_and_counts(spark, tmp_path, daily):
    report = customer_orders.run(spark, daily)
    assert collect_sorted_rows(customer_orders.read_table(spark, daily)) == [
        (1, "ana", "vel", "Ana Vel", 11, "Kettle", 2, MONDAY),
        (1, "ana", "vel", "Ana Vel", 12, "Whisk", 2, MONDAY),
        (2, "BO", "KEEF", "Bo Keef", 13, "Easel", 1, MONDAY),
        (3, "  Cy  ", "  Roo", "Cy Roo", 14, "Lamp", 1, MONDAY),
    ]
    assert read_rejected_orders(spark, daily) == [
        ("Pan", "cid_not_positive", MONDAY),
        ("Rake", "duplicate_key", MONDAY),
    ]
    validation_counts = ValidationCounts(7, 2, 1, 4), ValidationCounts(7, 1, 1, 5)
    assert report == customer_orders.Report(
        *validation_counts, joined_rows=4, loaded_rows=4
    )
    assert list(tmp_path.glob(f"table/processed_date={MONDAY}/*.snappy.parquet"))
    assert list(tmp_path.glob(f"rejects/customers/run_date={MONDAY}/*.csv"))


def test_rerun_overwrites_its_table_and_quarantine_partitions_even_with_empty_output(
    spark, tmp_path, daily
):
    customer_orders.run(spark, daily)
    monday_mtimes = get_file_mtimes(tmp_path)
    customer_orders.run(spark, replace(daily, run_date=TUESDAY))

    unmatched_orders = Input(
        write_lines(tmp_path / "corrected.csv", "oid,cid,oname", "11,99,Kettle")
    )
    report = customer_orders.run(
        spark, replace(daily, run_date=TUESDAY, orders=unmatched_orders)
    )
    assert report.loaded_rows == 0
    assert (
        collect_sorted_rows(customer_orders.read_table(spark, daily), "processed_date")
        == [(MONDAY,)] * 4
    )
    assert {row[2] for row in read_rejected_orders(spark, daily)} == {MONDAY}
    assert monday_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_run_exceeding_error_threshold_writes_quarantine_but_skips_load(
    spark, tmp_path, daily
):
    with pytest.raises(ErrorRateExceeded, match="3 of 7 customers"):
        customer_orders.run(spark, replace(daily, max_error_percentage=40))
    assert len(read_rejected_orders(spark, daily)) == 2
    assert not (tmp_path / "table").exists()


def test_validation_deduplication_and_output_format_are_configurable(spark, daily):
    settings = replace(
        daily, validate=False, remove_duplicates=False, target_format="json"
    )
    customer_orders.run(spark, settings)
    loaded_rows = collect_sorted_rows(
        customer_orders.read_table(spark, settings), "oid"
    )
    assert loaded_rows == [(oid,) for oid in (11, 12, 13, 13, 14, 14, 15)]


def test_daily_job_reports_cause_of_source_and_sink_errors(spark, tmp_path, daily):
    with pytest.raises(SourceError, match="absent.csv"):
        customer_orders.run(
            spark, replace(daily, orders=Input(str(tmp_path / "absent.csv")))
        )
    with pytest.raises(SourceError, match="Cannot read orders.*header"):
        customer_orders.run(spark, replace(daily, orders=daily.customers))
    conflicting_file = write_lines(tmp_path / "a file", "")
    with pytest.raises(SinkError, match="a file"):
        customer_orders.run(
            spark, replace(daily, target_path=f"{conflicting_file}/table")
        )


def test_delivery_gate_releases_only_valid_rows_of_passing_deliveries(
    spark, tmp_path, caplog
):
    orders_at_threshold = [(oid, 1, "Kettle", MONDAY) for oid in range(10)]
    orders_over_threshold = [(oid, 1, "Kettle", TUESDAY) for oid in (21, 22, 23, 23)]
    orders = orders_at_threshold + orders_over_threshold
    customers = [(1, "Ana", "Vel", TUESDAY)]
    settings = delivery_gate.Settings(
        customers_path=write_parquet(
            tmp_path / "c", customers, CUSTOMER_MASTER.dated().schema
        ),
        orders_path=write_parquet(tmp_path / "o", orders, ORDER_ENTRIES.dated().schema),
        target_path=str(tmp_path / "released"),
        verdicts_path=str(tmp_path / "verdicts"),
    )
    assert delivery_gate.run(spark, settings) == delivery_gate.Report(1, 1, 9)
    assert (
        collect_sorted_rows(read_rows(spark, f"{settings.target_path}/orders"))
        == orders_at_threshold[1:]
    )
    assert f"orders of {TUESDAY}: 25.00% errors" in caplog.text
    assert (
        delivery_gate.run(
            spark, replace(settings, max_error_percentage=25)
        ).released_orders
        == 13
    )


def test_cleaning_job_keeps_one_row_per_key_across_reruns(spark, tmp_path):
    customers = ["C1,Ana,a@example.test,North"] * 2 + [
        "C2,,b@example.test,East",
        "C3,Cy,Null,West",
    ]
    orders = [
        "O1,Whisk,50.00,1,2024-01-01,C1",
        "O1,Kettle,100.00,2,2024-01-01,C1",
        "O2,Pan,,1,x,C1",
    ]
    settings = clean_and_upsert.Settings(
        job_name="nightly",
        customers=Input(
            write_lines(tmp_path / "c.csv", CUSTOMER.header_line, *customers)
        ),
        orders=Input(write_lines(tmp_path / "o.csv", ORDER.header_line, *orders)),
        customer_table_path=str(tmp_path / "customer"),
        order_table_path=str(tmp_path / "order"),
        order_totals_path=str(tmp_path / "totals"),
        run_time=nightly_timestamp(0),
    )
    report = clean_and_upsert.run(spark, settings)
    assert report.customers == CleaningCounts(4, 0, 1, 1, 1, 1)
    assert (report.orders.kept_rows, report.aggregate_rows) == (2, 1)

    write_lines(tmp_path / "c.csv", CUSTOMER.header_line, "C1,Ana,a@example.test,South")
    clean_and_upsert.run(spark, replace(settings, run_time=nightly_timestamp(1)))
    stored_df = clean_and_upsert.keyed_table(
        spark, settings.customer_table_path, CUSTOMER
    ).read()
    assert collect_sorted_rows(stored_df) == [
        (
            "C1",
            "Ana",
            "a@example.test",
            "South",
            True,
            nightly_timestamp(1),
            None,
            nightly_timestamp(1),
        )
    ]
    stored_df = clean_and_upsert.keyed_table(
        spark, settings.order_table_path, ORDER
    ).read()
    assert collect_sorted_rows(stored_df, "item_name", "op_ts") == [
        ("Kettle", nightly_timestamp(1))
    ]
    totals_df = read_rows(spark, settings.order_totals_path)
    assert collect_sorted_rows(totals_df) == [
        ("O1", Decimal(250), 2, Decimal(75), 2, 1)
    ]

    with pytest.raises(SettingsError, match="separate folders"):
        clean_and_upsert.run(spark, replace(settings, order_totals_path=str(tmp_path)))


def test_cleaning_job_accepts_orders_without_cust_id_column(spark, tmp_path, database):
    orders = "OrderId,ItemName,PricePerUnit,Qty,Date", "O1,Whisk,2.50,2,2024-01-01"
    settings = clean_and_upsert.Settings(
        job_name="nightly",
        customers=Input(write_lines(tmp_path / "c.csv", CUSTOMER.header_line)),
        orders=Input(write_lines(tmp_path / "o.csv", *orders)),
        customer_table_path=str(tmp_path / "customer"),
        order_table_path=str(tmp_path / "order"),
        order_totals_path=str(tmp_path / "totals"),
        run_time=nightly_timestamp(0),
        orders_have_cust_id=False,
        database=database.name,
    )
    clean_and_upsert.run(spark, settings)
    assert collect_sorted_rows(
        read_rows(spark, settings.order_totals_path), "total_order_spend"
    ) == [(5,)]
    assert collect_sorted_rows(
        database.table("current_order"), "order_id", "is_active"
    ) == [("O1", True)]
    assert database.table("current_customer").isEmpty()


def test_late_arriving_orders_only_add_files_to_their_date_partitions(spark, tmp_path):
    def append_orders(rows):
        return orders_by_day.add(
            make_df(spark, rows, ORDER_DROP.schema), str(tmp_path / "table")
        )

    initial_orders = [
        order("O1", "C1", day=str(MONDAY)),
        order("O2", "C1", day=str(TUESDAY)),
    ]
    undated_order = order("O3", "C1", day="soon")
    late_order = order("O4", "C1", day=str(MONDAY))
    assert append_orders(drop(0, *initial_orders, undated_order, undated_order)) == 3
    initial_mtimes = get_file_mtimes(tmp_path)

    assert append_orders(drop(1, *initial_orders, undated_order, late_order)) == 1
    assert append_orders(drop(1, *initial_orders, undated_order, late_order)) == 0
    new_files = {
        path
        for path in get_file_mtimes(tmp_path).keys() - initial_mtimes
        if path.suffix == ".parquet"
    }
    assert {path.parent.name for path in new_files} == {f"order_day={MONDAY}"}
    stored_df = orders_by_day.read_table(spark, str(tmp_path / "table"))
    expected = [("O1", MONDAY), ("O2", TUESDAY), ("O3", None), ("O4", MONDAY)]
    assert collect_sorted_rows(stored_df, "order_id", "order_day") == expected
