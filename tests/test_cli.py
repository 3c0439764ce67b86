"""Test the CLI and settings parsing using the example configs."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from ordermill import cli
from ordermill.errors import SettingsError
from ordermill.plans import customer_orders, order_summary
from ordermill.schemas import CUSTOMER, CUSTOMER_DROP, ORDER, ORDER_SUMMARY
from ordermill.settings import build_settings, read_config
from ordermill.sources.files import Input, read_rows
from ordermill.sources.folders import unique_name
from tests.support import (
    customer,
    drop,
    order,
    collect_sorted_rows,
    get_sample_dir,
    version,
    write_lines,
    write_parquet,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
DAILY_SETTINGS = {
    "customers": "c",
    "orders": "o",
    "target_path": "t",
    "quarantine_path": "q",
}


@pytest.fixture
def run_job(spark, capsys):
    """Run a job with its settings passed as CLI flags and return its report."""

    def run(job: str, **settings) -> dict | None:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in settings.items()
        ]
        assert cli.main([job, *flags]) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run


@pytest.fixture
def run_example(spark, tmp_path, capsys):
    """Run a job from its example config, with paths redirected to a temporary directory of synthetic inputs."""
    input_files = {
        "customers": ["CID,FNAME,LNAME", "1,ana,VEL"],
        "orders": ["oid,cid,oname", "7,1,Kettle", "8,1,Easel"],
        "customer": [CUSTOMER.header_line, "C1,Ana Vel,a@example.test,North"],
        "customer_changes": [CUSTOMER.header_line, "C1,Ana Roo,a@example.test,North"],
        "customer_drops": [
            CUSTOMER_DROP.header_line,
            "C1,Ana Roo,a@example.test,West,2024-08-01 23:00",
        ],
        "order": [
            ORDER.header_line,
            "O1,Kettle,2.50,2,2024-01-01,C1",
            "O2,Null,1.00,1,2024-01-01,C1",
        ],
    }
    for name, lines in input_files.items():
        write_lines(tmp_path / "incoming" / name / "rows.csv", *lines)

    def run(job: str, *flags: str) -> dict | None:
        config_text = (EXAMPLES_DIR / f"{job.replace('-', '_')}.toml").read_text()
        for directory in ("incoming", "warehouse"):
            config_text = config_text.replace(
                f'"{directory}', f'"{tmp_path / directory}'
            )
        assert (
            cli.main(
                [
                    job,
                    "--config",
                    write_lines(tmp_path / "job.toml", config_text),
                    *flags,
                ]
            )
            == 0
        )
        return json.loads(capsys.readouterr().out or "null")

    return run


def test_daily_job_runs_from_example_config(spark, tmp_path, run_example):
    assert (
        run_example("customer-orders", "--run-date", "2024-06-30")["loaded_rows"] == 2
    )
    target_df = read_rows(spark, str(tmp_path / "warehouse/customer_orders"))
    loaded_rows = collect_sorted_rows(
        target_df, "full_name", "order_count", "processed_date"
    )
    assert loaded_rows == [("Ana Vel", 2, date(2024, 6, 30))] * 2


def test_cleaning_job_runs_from_example_config(run_example):
    report = run_example("clean-and-upsert")
    assert (report["orders"]["marker_rows"], report["aggregate_rows"]) == (1, 1)


def test_refresh_stream_and_sql_jobs_run_with_empty_catalog(
    spark, tmp_path, run_example
):
    def make_new_database_flags() -> list[str]:
        name = f"sales_{unique_name()}"
        return ["--database", name, "--create-database", str(tmp_path / name)]

    refresh_args = "full-refresh", "--run-time", "2024-07-01T00:00"
    report = run_example(
        *refresh_args, "--stop-after", "customer_changes", *make_new_database_flags()
    )
    assert report["jobs"]["customer_changes"]["closed_versions"] == 1
    assert list(run_example(*refresh_args, *make_new_database_flags())["jobs"]) == [
        "spend"
    ]
    run_example("stream-customer-changes", *make_new_database_flags())

    output_path = str(tmp_path / "answer")
    flags = [
        "--register",
        f"history={tmp_path}/warehouse/order_summary",
        "--target-path",
        output_path,
    ]
    query = "SELECT cust_name, cust_region, is_active, price_per_unit * qty AS amount FROM history"
    assert cli.main(["sql", *make_new_database_flags(), *flags, "--text", query]) == 0
    assert collect_sorted_rows(read_rows(spark, output_path)) == [
        ("Ana Roo", "North", False, Decimal(5)),
        ("Ana Roo", "West", True, Decimal(5)),
        ("Ana Vel", "North", False, Decimal(5)),
    ]


def test_register_tables_is_idempotent(spark, tmp_path, database, run_job):
    spark.range(3).write.parquet(path := str(tmp_path / "numbers"))
    for _ in range(2):
        report = run_job(
            "register-tables", database=database.name, tables=json.dumps({"n": path})
        )
        assert report == {"rows": {"n": 3}}


def test_upsert_reads_key_and_ordering_from_flags(tmp_path, database, run_job):
    table_settings = {
        "table_path": tmp_path / "table",
        "database": database.name,
        "table": "customers",
    }
    latest_rows = drop(2, customer("C1"))
    late_arrivals = drop(1, customer("C1", "Late"), customer("C2"))
    for batch_id, rows in enumerate(
        [latest_rows, late_arrivals + drop(3, customer("C1", "Null"))]
    ):
        source_path = write_parquet(
            tmp_path / f"drop{batch_id}", rows, CUSTOMER_DROP.schema
        )
        report = run_job(
            "upsert",
            source_path=source_path,
            key="cust_id",
            ordering="loaded_at",
            **table_settings,
        )
        assert report == {"table_rows": batch_id + 1}
    assert (
        collect_sorted_rows(database.table("customers"))
        == latest_rows + late_arrivals[1:]
    )


def test_imported_history_is_repaired_compacted_and_aggregated(
    tmp_path, database, run_job
):
    customer_row = customer("C1")
    order_rows = [order("O1", "C1", qty=qty) for qty in (1, 2)]
    active_versions = [
        version(customer_row, order_rows[0], 0),
        version(customer_row, order_rows[1], 1),
    ]
    history_settings = {"history_path": tmp_path / "history", "database": database.name}
    source_path = write_parquet(tmp_path / "legacy", active_versions, ORDER_SUMMARY)
    run_job("adopt-history", source_path=source_path, **history_settings)
    assert collect_sorted_rows(database.table("order_summary")) == active_versions

    run_job("repair-history", **history_settings)
    (superseded_dir,) = run_job("compact-history", **history_settings)["unused_folders"]
    assert Path(superseded_dir).is_dir()
    assert collect_sorted_rows(database.table("order_summary"), "qty", "is_active") == [
        (1, False),
        (2, True),
    ]
    run_job("refresh-spend", database=database.name, target_path=tmp_path / "spend")
    assert collect_sorted_rows(
        database.table("running_spend"), "cust_name", "total_amount"
    ) == [("Ana Vel", 20)]


def test_delivery_is_validated_versioned_and_partitioned_by_day(
    tmp_path, database, run_job
):
    customers_path = write_lines(
        tmp_path / "c.csv", CUSTOMER.header_line, ",".join(customer("C1"))
    )
    orders_path = write_lines(
        tmp_path / "in/o.csv", ORDER.header_line, "O1,Kettle,2.50,2,2024-01-01,C1"
    )
    upload_settings = {
        "feed": "order",
        "source_path": tmp_path / "in",
        "file_report_path": tmp_path / "report",
    }
    assert run_job("check-uploads", **upload_settings) == {
        "accepted_files": 1,
        "refused_files": 0,
    }
    assert run_job(
        "orders-by-day", orders=orders_path, target_path=tmp_path / "days"
    ) == {"added_rows": 1}

    tables = {
        name: str(tmp_path / name) for name in ("customer_history", "order_history")
    }
    paths = {f"{name}_path": path for name, path in tables.items()} | {
        "quarantine_path": tmp_path / "q"
    }
    run_job("entity-histories", customers=customers_path, orders=orders_path, **paths)
    report = run_job(
        "register-tables", database=database.name, tables=json.dumps(tables)
    )
    assert report == {"rows": dict.fromkeys(tables, 1)}


def test_named_query_prints_results(spark, capsys):
    assert (
        cli.main(
            [
                "query",
                "--name",
                "run_row_counts",
                "--data-dir",
                get_sample_dir("sf0.001"),
            ]
        )
        == 0
    )
    assert "unmatched_rows" in capsys.readouterr().out


def test_failed_job_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    flags = [
        f"--{name.replace('_', '-')}={tmp_path / directory}"
        for name, directory in DAILY_SETTINGS.items()
    ]
    assert cli.main(["customer-orders", *flags]) == 1
    assert f"Cannot read csv source {tmp_path / 'c'}" in caplog.text


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "required" in capsys.readouterr().out


def test_string_settings_are_parsed_to_declared_types():
    raw_settings = {
        "customers": "c",
        "orders": '{"path": "o", "file_format": "orc", "timestamped": true}',
        "history_path": "h",
        "quarantine_path": "q",
        "database": "d",
        "run_time": "2024-07-01T02:00+02:00",
        "key": "cust_id,order_id,item_name",
    }
    settings = build_settings(order_summary.Settings, raw_settings)
    assert (settings.customers, settings.orders) == (
        Input("c"),
        Input("o", "orc", timestamped=True),
    )
    assert settings.run_time == datetime(2024, 7, 1, tzinfo=UTC)
    assert settings.key == ("cust_id", "order_id", "item_name")


@pytest.mark.parametrize(
    ("values", "message"),
    [
        ({}, "Missing settings: run_date"),
        ({"run_dat": "2024-06-30"}, "Unknown settings: run_dat"),
        ({"run_date": "2024-06-31"}, "not a valid value for run_date"),
        (
            {"run_date": "2024-06-30", "validate": "maybe"},
            "not a valid value for validate",
        ),
    ],
)
def test_error_message_identifies_invalid_setting(values, message):
    with pytest.raises(SettingsError, match=message):
        build_settings(customer_orders.Settings, DAILY_SETTINGS | values)


@pytest.mark.parametrize(
    ("name", "text"), [("a.ini", ""), ("a.toml", "= 1"), ("a.json", "[1]")]
)
def test_rejects_invalid_config_file(tmp_path, name, text):
    with pytest.raises(SettingsError, match=name):
        read_config(write_lines(tmp_path / name, text))
