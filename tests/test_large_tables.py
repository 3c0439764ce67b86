"""Tests for tables too large for one task or a broadcast: results, partition sizes and shuffle volume."""

import pytest
from pyspark.sql import functions as F

from ordermill.errors import HistoryError
from ordermill.operators import enrichment, picking, ranges, versioning
from ordermill.operators.timeline import Timeline
from ordermill.plans import customer_changes, order_summary, time_travel
from ordermill.queries import history, history_sql, tables, tables_sql
from ordermill.schemas import CUSTOMER_DROP, ORDER_DROP, ORDER_SUMMARY, SUMMARY_KEY
from ordermill.session import overridden
from ordermill.sources.files import Input
from ordermill.sources.history_table import HistoryTable
from ordermill.sources.tables import table_path
from ordermill.streaming import distinct_orders, runtime
from tests.support import (
    assert_matches_sql,
    customer,
    drop,
    get_executed_plan,
    make_df,
    sort_rows,
    sum_plan_metric,
    nightly_timestamp,
    order,
    collect_sorted_rows,
    count_input_rows,
    version,
    write_parquet,
)

NUM_ROWS = 20_000
SHUFFLE_RECORDS_METRIC = "shuffleRecordsWritten"


@pytest.fixture(autouse=True)
def like_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(ranges, "STORED_BYTES_PER_TASK", 16 << 10)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def all_large(like_a_cluster, monkeypatch):
    monkeypatch.setattr(ranges, "STORED_BYTES_PER_TASK", 2 << 10)
    monkeypatch.setattr(picking, "MIN_HOT_ROWS", 4)


@pytest.fixture
def orders(spark, scratch):
    """Materialized order drops with one row per order, skewed so that customer C1 has a third."""
    return scratch.keep(
        spark.range(NUM_ROWS, numPartitions=2)
        .selectExpr(
            "concat('O', id) AS order_id",
            "'Kettle' AS item_name",
            "CAST(id AS DECIMAL(10, 2)) AS price_per_unit",
            "1 AS qty",
            "'2024-01-01' AS order_date",
            "concat('C', if(id % 3 = 0, 1, id % 500)) AS cust_id",
        )
        .withColumn("loaded_at", F.lit(nightly_timestamp(0)))
    )


@pytest.fixture
def customers(spark):
    # Names and email addresses are synthetic.
    return spark.range(500).selectExpr(
        "concat('C', id) AS cust_id",
        "md5(string(id)) AS cust_name",
        "concat(sha(string(id)), '@example.test') AS email_id",
        "'North' AS cust_region",
    )


def test_large_deduplication_uses_many_tasks_without_reshuffling_ties(orders, scratch):
    conflicting_df = orders.filter("price_per_unit < 100").withColumn("qty", F.lit(2))
    result = picking.deduplicate_latest(
        orders.union(conflicting_df), SUMMARY_KEY, scratch
    )
    rows_per_file_df = result.winners.groupBy(F.input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < NUM_ROWS / 8
    assert collect_sorted_rows(result.winners) == collect_sorted_rows(orders)
    assert collect_sorted_rows(result.tie_losers.drop("reason")) == collect_sorted_rows(
        conflicting_df
    )
    assert sum_plan_metric(result.tie_losers, SHUFFLE_RECORDS_METRIC) == 0


def test_large_deduplication_matches_small_path_for_hot_and_null_keys(
    spark, scratch, all_large
):
    drops_df = spark.range(3_000).select(
        F.expr("CASE WHEN id > 2 THEN if(id % 2 = 0, 0, id % 999) END").alias("id"),
        F.expr("nullif(id % 7, 0)").alias("value"),
        F.when(F.col("id") % 5 > 0, F.lit(nightly_timestamp(0))).alias("loaded_at"),
    )
    small, large = (
        picking.deduplicate_latest(df, ["id"], scratch)
        for df in (drops_df, scratch.keep(drops_df))
    )
    assert collect_sorted_rows(large.winners) == collect_sorted_rows(small.winners)
    assert collect_sorted_rows(large.tie_losers) == collect_sorted_rows(
        small.tie_losers
    )


def get_max_partition_rows(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_salting_spreads_hot_customer_before_spark_detects_skew(customers, orders):
    partitioner = ranges.SaltedPartitioner.of(orders, SUMMARY_KEY)
    assert (
        get_max_partition_rows(
            enrichment.build_order_summary(
                customers, partitioner.dealt(orders), partitioner
            )
        )
        < NUM_ROWS / 4
    )


@pytest.fixture
def active(customers, orders, scratch):
    return scratch.keep(
        versioning.open_versions(
            enrichment.build_order_summary(customers, orders), nightly_timestamp(0)
        )
    )


@pytest.fixture
def updated(spark, active, tmp_path):
    """A history table with 100 superseded versions, treated as too many to broadcast."""
    table = HistoryTable(
        spark, str(tmp_path / "history"), SUMMARY_KEY, None, 0, max_superseded_share=9
    )
    base = table.publish(table.latest(), ORDER_SUMMARY, table.draft(active))
    closing_columns = {
        "is_active": F.lit(False),
        "end_date": F.lit(nightly_timestamp(1)),
    }
    table.apply(
        base, active.filter("price_per_unit < 100").withColumns(closing_columns)
    )
    return table


def test_parent_changes_shuffle_only_versions_of_incoming_customers(customers, active):
    updates = {"cust_region": F.lit("South"), "loaded_at": F.lit(nightly_timestamp(2))}
    changed_customer_df = customers.filter("cust_id = 'C2'").withColumns(updates)
    duplicate_active_df = active.filter("order_id = 'O2'").withColumn(
        "start_date", F.lit(nightly_timestamp(1))
    )
    changes_df = versioning.propagate_parent_changes(
        active.union(duplicate_active_df),
        changed_customer_df,
        SUMMARY_KEY,
        ["cust_id"],
        F.lit(nightly_timestamp(1)),
    )
    assert sum_plan_metric(changes_df, SHUFFLE_RECORDS_METRIC) < NUM_ROWS / 10
    assert len(changes_df.collect()) == 2 * active.filter("cust_id = 'C2'").count()
    assert collect_sorted_rows(changes_df.filter("order_id = 'O2'"), "start_date") == [
        (nightly_timestamp(1),),
        (nightly_timestamp(2),),
    ]


def test_read_shuffles_only_potentially_superseded_versions(updated):
    versions_df = updated.read().select("is_active")
    assert sum_plan_metric(versions_df, SHUFFLE_RECORDS_METRIC) < NUM_ROWS / 10
    assert collect_sorted_rows(versions_df.groupBy("is_active").count()) == [
        (False, 100),
        (True, NUM_ROWS - 100),
    ]


def test_deduplication_and_join_share_one_shuffle_and_spread_hot_customer(
    customers, orders
):
    partitioner = enrichment.plan_order_lanes(orders)
    summary_df = enrichment.build_order_summary(
        customers, enrichment.current_orders(orders, partitioner), partitioner
    )
    assert sum_plan_metric(summary_df, SHUFFLE_RECORDS_METRIC) < 1.2 * NUM_ROWS
    assert get_max_partition_rows(summary_df) < NUM_ROWS / 4
    assert collect_sorted_rows(summary_df) == collect_sorted_rows(
        enrichment.build_order_summary(customers, orders)
    )


def test_merge_colocates_customer_orders_in_bounded_partitions(active):
    incoming_df = active.select(*versioning.business_columns(active)).withColumn(
        "qty", F.lit(None).cast("int")
    )
    outcomes_df = versioning.compute_merge_outcomes(
        active, incoming_df, Timeline(SUMMARY_KEY, "start_date"), nightly_timestamp(1)
    )
    assert collect_sorted_rows(outcomes_df.groupBy("outcome").count()) == [
        ("changed", NUM_ROWS),
        ("closed", NUM_ROWS),
    ]
    assert get_max_partition_rows(outcomes_df) < NUM_ROWS / 4
    assert (
        outcomes_df.select("cust_id", F.spark_partition_id()).distinct().count() < 600
    )


def test_state_partitions_scale_with_input_while_split_size_stays_fixed(
    spark, orders, tmp_path, monkeypatch
):
    assert (
        runtime.estimate_state_partitions(spark, 1_000 * ranges.STORED_BYTES_PER_TASK)
        == 1_000
    )
    split_sizes = []
    original_append = runtime.MicroBatch.append

    def spy_append(batch, df, path):
        split_sizes.append(
            df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )
        original_append(batch, df, path)

    monkeypatch.setattr(runtime.MicroBatch, "append", spy_append)
    paths = {"inbox": str(tmp_path / "inbox"), "target_path": str(tmp_path / "target")}
    settings = runtime.StreamSettings(**paths, state_partitions=2)
    orders.write.parquet(settings.inbox)
    distinct_orders.run(spark, settings)
    assert split_sizes == [str(2 * ranges.STORED_BYTES_PER_TASK)]
    assert distinct_orders.read_cleaned_orders(spark, settings).count() == NUM_ROWS


def test_large_merge_matches_reference_sql(spark, awkward_dir, all_large):
    result_df = history.order_summary_merge_job(spark, awkward_dir)
    assert_matches_sql(result_df, history_sql.ORDER_SUMMARY_MERGE_JOB, awkward_dir)


def test_catalog_view_shuffles_only_potentially_superseded_versions(
    spark, updated, database
):
    database.register_view("versions", updated)
    assert (
        sum_plan_metric(
            database.table("versions").select("is_active"), SHUFFLE_RECORDS_METRIC
        )
        < NUM_ROWS / 10
    )
    assert collect_sorted_rows(database.table("versions")) == collect_sorted_rows(
        updated.read()
    )


def test_large_history_is_filtered_to_changed_customers_without_shuffle_join(
    spark, awkward_dir, all_large, monkeypatch
):
    plans, original_merge = [], order_summary.merge

    def spy_merge(*args):
        plans.append(get_executed_plan(args[-1]))
        return original_merge(*args)

    monkeypatch.setattr(order_summary, "merge", spy_merge)
    result_df = history.customer_change_job(spark, awkward_dir)
    assert_matches_sql(result_df, history_sql.CUSTOMER_CHANGE_JOB, awkward_dir)
    assert "SortMergeJoin" not in plans[0] and "ShuffledHashJoin" not in plans[0]


def test_large_table_export_matches_reference_sql(spark, awkward_dir, all_large):
    result_df = tables.stored_table_export(spark, awkward_dir)
    assert_matches_sql(result_df, tables_sql.STORED_TABLE_EXPORT, awkward_dir)


def test_large_merge_detects_changes_only_in_tracked_columns(
    spark, awkward_dir, all_large
):
    result_df = history.live_history_time_travel(spark, awkward_dir)
    assert_matches_sql(result_df, history_sql.LIVE_HISTORY_TIME_TRAVEL, awkward_dir)


def test_large_initial_load_matches_reference_sql(spark, awkward_dir, all_large):
    result_df = history.order_summary_initial_load(spark, awkward_dir)
    assert_matches_sql(result_df, history_sql.ORDER_SUMMARY_INITIAL_LOAD, awkward_dir)


def test_merge_preview_uses_bounded_partitions(active):
    incoming_df = active.select(*versioning.business_columns(active))
    preview_df = versioning.preview_merge(
        active, incoming_df, SUMMARY_KEY, {"qty_changed": ["qty"]}
    )
    assert get_max_partition_rows(preview_df) < NUM_ROWS / 8


def test_large_merge_preview_matches_reference_sql(spark, awkward_dir, all_large):
    result_df = history.order_change_classification(spark, awkward_dir)
    assert_matches_sql(result_df, history_sql.ORDER_CHANGE_CLASSIFICATION, awkward_dir)


def test_per_drop_deduplication_and_versioning_share_one_shuffle(orders):
    deduplicated_df = picking.first_per_drop(orders, SUMMARY_KEY)
    versions_df = versioning.build_versions_from_drops(
        deduplicated_df, Timeline(SUMMARY_KEY, "loaded_at")
    )
    assert sum_plan_metric(versions_df, SHUFFLE_RECORDS_METRIC) == NUM_ROWS


def test_large_backfill_matches_reference_sql(spark, awkward_dir, all_large):
    result_df = history.order_summary_backfill(spark, awkward_dir)
    assert_matches_sql(result_df, history_sql.ORDER_SUMMARY_BACKFILL, awkward_dir)


@pytest.fixture
def merged_into(spark, database, tmp_path, monkeypatch):
    """A loader that merges drops into a seeded history and returns (report, shuffled rows, max partition rows)."""
    metrics = []
    original_draft_changes = HistoryTable.draft_changes

    def spy_draft_changes(table, changes_df, **options):
        metrics.append(
            (
                sum_plan_metric(changes_df.select("*"), SHUFFLE_RECORDS_METRIC),
                get_max_partition_rows(changes_df),
            )
        )
        return original_draft_changes(table, changes_df, **options)

    def load(versions_df, customers, orders, key=SUMMARY_KEY):
        table = HistoryTable(spark, str(tmp_path / "history"), key)
        table.publish(table.latest(), ORDER_SUMMARY, table.draft(versions_df))
        settings = order_summary.MergeSettings(
            history_path=table.log.path,
            quarantine_path=str(tmp_path / "quarantine"),
            database=database.name,
            run_time=nightly_timestamp(1),
            key=key,
        )
        report = order_summary.load(
            customers.withColumn("loaded_at", F.lit(nightly_timestamp(0))),
            orders,
            settings,
        )
        return report, *metrics[0]

    monkeypatch.setattr(HistoryTable, "draft_changes", spy_draft_changes)
    return load


@pytest.mark.parametrize("partitions", ["4", "90"])
def test_customer_join_and_history_merge_share_one_shuffle(
    spark, merged_into, active, customers, orders, partitions
):
    changed_customers_df = customers.withColumn("cust_region", F.lit("South"))
    with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
        report, shuffled_rows, max_partition_rows = merged_into(
            active, changed_customers_df, orders
        )
    assert report == order_summary.Report(changed=NUM_ROWS, closed=NUM_ROWS)
    assert shuffled_rows < 2.1 * NUM_ROWS
    assert max_partition_rows < NUM_ROWS / 4


def test_reassigned_order_matches_its_version_when_merge_key_excludes_customer(
    merged_into, active, customers, orders
):
    reassigned_df = orders.replace("C1", "C2", "cust_id")
    report, _, _ = merged_into(active, customers, reassigned_df, ["order_id"])
    num_reassigned = orders.filter("cust_id = 'C1'").count()
    assert report == order_summary.Report(
        changed=num_reassigned,
        closed=num_reassigned,
        unchanged=NUM_ROWS - num_reassigned,
    )


def test_large_merge_preserves_all_versions_and_needs_no_join_on_read(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "STORED_BYTES_PER_TASK", 1 << 10)
    customer_row = customer("C1")
    original_order = order("O1", "C1")
    corrected_order = order("O1", "C1", "12.00")
    unchanged_versions = [
        version(customer_row, order("O2", "C1"), 0),
        version(customer_row, order("O3", "C1"), 0, 1),
        version(customer_row, order(None, "C1"), 0),
        (
            *customer_row,
            *order("O4", "C1")[:-1],
            True,
            nightly_timestamp(0),
            nightly_timestamp(9),
            None,
        ),
        (
            *customer_row,
            *order("O5", "C1")[:-1],
            None,
            nightly_timestamp(0),
            None,
            nightly_timestamp(1),
        ),
    ]
    stored_path = write_parquet(
        tmp_path / "stored",
        [version(customer_row, original_order, 0), *unchanged_versions],
        ORDER_SUMMARY,
    )
    table = HistoryTable(spark, str(tmp_path / "history"), SUMMARY_KEY).adopt(
        stored_path, ORDER_SUMMARY
    )
    customers = make_df(spark, drop(2, customer_row), CUSTOMER_DROP.schema)
    orders = make_df(
        spark, drop(2, corrected_order, order("O2", "C1")), ORDER_DROP.schema
    )
    paths = {
        "history_path": table.log.path,
        "quarantine_path": str(tmp_path / "quarantine"),
    }

    for night in (2, 3):
        settings = order_summary.MergeSettings(
            **paths, database=database.name, run_time=nightly_timestamp(night)
        )
        order_summary.load(customers, orders, settings)
        assert table.latest().version == 2

    expected = sort_rows(
        [
            version(customer_row, original_order, 0, 2),
            version(customer_row, corrected_order, 2),
            *unchanged_versions,
        ]
    )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(database.table("order_summary"))
        == expected
    )
    plan = get_executed_plan(
        time_travel.as_of(
            spark, table.log.path, [nightly_timestamp(1), nightly_timestamp(2)]
        )
    )
    assert "Join" not in plan and "Exchange" not in plan


def test_deduplication_sort_buffers_each_row_once(orders, scratch, monkeypatch):
    row_width = 5_000
    peak_memory = []
    original_keep = scratch.keep

    def spy_keep(df):
        peak_memory.append(
            sum_plan_metric(df.select(F.xxhash64(*df.columns)), "peakMemory")
        )
        return original_keep(df)

    monkeypatch.setattr(scratch, "keep", spy_keep)
    picking.deduplicate_latest(
        orders.withColumn("item_name", F.rpad("order_id", row_width, "x")),
        SUMMARY_KEY,
        scratch,
    )
    assert NUM_ROWS * row_width < sum(peak_memory) < 1.6 * NUM_ROWS * row_width


def test_initial_load_computes_order_statistics_once(
    spark, customers, orders, database, tmp_path
):
    paths = {
        "history_path": str(tmp_path / "history"),
        "quarantine_path": str(tmp_path / "quarantine"),
    }
    settings = order_summary.MergeSettings(
        **paths, database=database.name, run_time=nightly_timestamp(1)
    )
    customer_drop_df = customers.withColumn("loaded_at", F.lit(nightly_timestamp(0)))
    # One scan each to compute statistics, deduplicate, join, quarantine and verify.
    assert (
        4 * NUM_ROWS
        < count_input_rows(
            spark, lambda: order_summary.load(customer_drop_df, orders, settings)
        )
        < 5.5 * NUM_ROWS
    )
    assert database.table("order_summary").count() == NUM_ROWS


def test_customer_changes_compute_order_statistics_once(
    spark, customers, orders, tmp_path
):
    settings = customer_changes.Settings(
        customers=Input(str(tmp_path / "customers"), "parquet"),
        orders=Input(str(tmp_path / "orders"), "parquet", timestamped=True),
        snapshot_path=str(tmp_path / "snapshot"),
        history_path=str(tmp_path / "history"),
        run_time=nightly_timestamp(1),
    )
    customers.write.parquet(settings.customers.path)
    orders.write.parquet(settings.orders.path)
    # One scan each to compute statistics, build versions and verify.
    assert (
        3 * NUM_ROWS
        <= count_input_rows(spark, lambda: customer_changes.run(spark, settings))
        < 3.5 * NUM_ROWS
    )


def test_salted_deduplication_matches_small_path_for_hot_null_and_duplicate_keys(
    spark, scratch, all_large
):
    drops_df = spark.range(3_000).select(
        F.expr("CASE WHEN id % 100 > 0 THEN if(id % 2 = 0, 0, id % 499) END").alias(
            "parent"
        ),
        F.expr("CASE WHEN id % 70 > 0 THEN if(id % 4 = 0, 0, id % 998) END").alias(
            "child"
        ),
        F.expr("nullif(id % 3, 0)").alias("value"),
        F.when(F.col("id") % 5 > 0, F.lit(nightly_timestamp(0))).alias("loaded_at"),
    )
    key = ["parent", "child"]
    stored_df = scratch.keep(drops_df)
    partitioner = ranges.SaltedPartitioner.of(stored_df, key, for_picking=True)
    assert partitioner.sizes == ranges.SaltedPartitioner.of(stored_df, key).sizes
    small = picking.deduplicate_latest(drops_df, key, scratch)
    large = picking.deduplicate_latest(stored_df, key, scratch, partitioner)
    assert collect_sorted_rows(large.winners) == collect_sorted_rows(small.winners)
    assert collect_sorted_rows(large.tie_losers) == collect_sorted_rows(
        small.tie_losers
    )
    assert collect_sorted_rows(
        picking.latest_in_drops(stored_df, key, partitioner), *drops_df.columns
    ) == collect_sorted_rows(small.winners)


def test_salted_deduplication_of_empty_input_returns_no_rows(orders, scratch):
    empty_df = orders.filter("qty IS NULL")
    partitioner = ranges.SaltedPartitioner.of(empty_df, SUMMARY_KEY, for_picking=True)
    result = picking.deduplicate_latest(empty_df, SUMMARY_KEY, scratch, partitioner)
    assert (
        collect_sorted_rows(result.winners)
        == collect_sorted_rows(result.tie_losers)
        == []
    )


def test_reused_partitioner_scales_with_table_size(orders, active):
    partitioner = ranges.SaltedPartitioner.of(orders, SUMMARY_KEY)
    resized = partitioner.sized_for(orders, active)
    assert resized.tasks > partitioner.tasks
    assert max(resized.widths.values()) > max(partitioner.widths.values())


def test_reload_scans_each_side_once_and_is_idempotent(
    spark, active, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "STORED_BYTES_PER_TASK", 256 << 10)
    table = HistoryTable(spark, str(tmp_path / "history"), SUMMARY_KEY)
    table.publish(table.latest(), ORDER_SUMMARY, table.draft(active))
    unchanged_df = active.select(*versioning.business_columns(active))
    corrected_df = unchanged_df.withColumn(
        "qty", F.expr("if(price_per_unit < 100, NULL, qty)")
    )
    base_partitioner = ranges.SaltedPartitioner.of(corrected_df, SUMMARY_KEY)

    def reload(df):
        partitioner = order_summary.plan_reload_partitioning(
            table, table.latest(), base_partitioner, df
        )
        return order_summary.merge(
            table,
            table.latest(),
            partitioner.dealt(df),
            nightly_timestamp(1),
            lanes=partitioner,
        )

    assert count_input_rows(spark, lambda: reload(corrected_df)) == 2 * NUM_ROWS
    files = set(tmp_path.rglob("*.parquet"))
    assert reload(corrected_df) == order_summary.Report(unchanged=NUM_ROWS)
    assert set(tmp_path.rglob("*.parquet")) == files
    with pytest.raises(HistoryError, match="already has versions"):
        reload(unchanged_df)
    assert collect_sorted_rows(table.read().groupBy("is_active").count()) == [
        (False, 100),
        (True, NUM_ROWS),
    ]


@pytest.mark.parametrize("resends", [0, NUM_ROWS // 4])
def test_exported_history_is_reloaded_in_one_shuffle(
    spark, customers, orders, tmp_path, monkeypatch, resends
):
    corrections = {"qty": F.lit(2), "loaded_at": F.lit(nightly_timestamp(100))}
    corrected_df = orders.filter("price_per_unit < 100").withColumns(corrections)
    duplicates_df = (
        orders.filter("order_id = 'O300'").crossJoin(spark.range(resends)).drop("id")
    )
    null_key_df = corrected_df.withColumn("cust_id", F.lit(None).cast("string"))
    orders.union(corrected_df).union(duplicates_df).union(null_key_df).write.parquet(
        table_path(tmp_path, "order_drops")
    )
    customers.withColumn("loaded_at", F.lit(nightly_timestamp(0))).write.parquet(
        table_path(tmp_path, "customer_drops")
    )
    shuffled_rows = []
    original_draft_changes = HistoryTable.draft_changes

    def spy_draft_changes(table, changes_df, **options):
        if table.latest().version:
            shuffled_rows.append(
                sum_plan_metric(changes_df.select("*"), SHUFFLE_RECORDS_METRIC)
            )
        return original_draft_changes(table, changes_df, **options)

    monkeypatch.setattr(ranges, "STORED_BYTES_PER_TASK", 128 << 10)
    monkeypatch.setattr(HistoryTable, "draft_changes", spy_draft_changes)
    exported_df = tables.stored_table_export(spark, str(tmp_path))
    assert collect_sorted_rows(exported_df.groupBy("is_active").count()) == [
        (None, 500),
        (False, 100),
        (True, NUM_ROWS),
    ]
    assert shuffled_rows[0] < 2.1 * NUM_ROWS
