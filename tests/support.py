"""Shared test helpers for building small tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.sources.folders import unique_name
from ordermill.sources.tables import TABLE_SCHEMAS, table_path


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def nightly_timestamp(day_offset: float) -> datetime:
    """Return the timestamp of the nightly batch `day_offset` days after 2024-01-01."""
    return datetime(2024, 1, 1, 23, tzinfo=UTC) + timedelta(days=day_offset)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pyarrow.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under a directory to its modification time, to detect which files a run changed."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def customer(
    cust_id: str, name: str | None = "Ana Vel", region: str = "North"
) -> tuple:
    """Build a customer row with a synthetic name and email address."""
    return cust_id, name, f"{cust_id}@example.test", region


def order(
    order_id: str,
    cust_id: str,
    price: str | None = "10.00",
    qty: int | None = 1,
    day: str | None = "2024-01-01",
    item: str = "Kettle",
) -> tuple:
    return order_id, item, price and Decimal(price), qty, day, cust_id


def drop(day_offset: float, *rows: tuple) -> list[tuple]:
    """Build a nightly batch by appending the load timestamp to each row."""
    return [(*row, nightly_timestamp(day_offset)) for row in rows]


def version(
    customer_row: tuple, order_row: tuple, start: float, end: float | None = None
) -> tuple:
    """Build a valid SCD Type 2 order summary row, effective between the `start` and `end` day offsets."""
    end_ts = None if end is None else nightly_timestamp(end)
    return (
        *customer_row,
        *order_row[:-1],
        end is None,
        nightly_timestamp(start),
        end_ts,
        end_ts or nightly_timestamp(start),
    )


def write_data_dir(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a data directory with the given rows. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(table_path(output_dir, name)), tables.get(name, []), schema)
    return str(output_dir)


def write_variant(output_dir: Path, data_dir: str, table_name: str, sql: str) -> str:
    """Write a data directory whose only populated table is the result of running `sql` on `data_dir`."""
    write_data_dir(output_dir, {})
    pyarrow.parquet.write_table(
        run_sql(sql, data_dir), table_path(output_dir, table_name)
    )
    return str(output_dir)


def _to_tuples(table: pyarrow.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    return sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    # By default DuckDB would spill into the working directory.
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return sort_rows(_to_tuples(run_sql(sql, data_dir)))


def _to_row_multiset(table: pyarrow.Table) -> Counter:
    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.10g}"
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize_value, row)) for row in _to_tuples(table))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` and the DuckDB result have the same columns, types and rows, including duplicates."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    ), f"{actual.schema}\nis not\n{expected.schema}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_plan_metric(df: DataFrame, metric_name: str) -> int:
    """Run the query and sum a Spark metric across all nodes of its physical plan."""

    def sum_subtree(node) -> int:
        node_metric = node.metrics().get(metric_name)
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        return (node_metric.get().value() if node_metric.isDefined() else 0) + sum(
            map(sum_subtree, children)
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and count the rows read from files across all of its Spark jobs."""
    sc, job_tag = spark.sparkContext, unique_name()
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In a long-running session, Spark evicts skipped stages from the status store first.
    retained_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )
