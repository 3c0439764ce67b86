"""Compare every exact-result query with its reference SQL on sample, edge-case and empty tables."""

from importlib import import_module

import pytest

from ordermill.errors import SourceError
from ordermill.operators import picking, timeline
from ordermill.queries import estimates
from ordermill.queries.runner import discover_queries
from ordermill.session import overridden
from tests.support import assert_matches_sql

EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if not hasattr(estimates, name)
}


def get_reference_sql(name: str) -> str:
    return getattr(import_module(f"{EXACT_QUERIES[name].__module__}_sql"), name.upper())


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, empty_dir, name):
    if data_dir == empty_dir and name.endswith("_ingest_job"):
        with pytest.raises(SourceError, match="No CSV files found"):
            EXACT_QUERIES[name](spark, data_dir)
    else:
        assert_matches_sql(
            EXACT_QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )


@pytest.mark.parametrize(
    "name",
    [
        "month_end_positions",
        "order_format_exchange",
        "order_summary_as_of",
        "orders_with_customer_at_order_date",
        "spend_restatement",
    ],
)
def test_result_is_independent_of_session_config(spark, awkward_dir, name):
    conf_overrides = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf_overrides):
        assert_matches_sql(
            EXACT_QUERIES[name](spark, awkward_dir),
            get_reference_sql(name),
            awkward_dir,
        )


@pytest.mark.parametrize(
    "name",
    [
        "history_redundant_versions",
        "order_history",
        "order_summary_backfill",
        "order_summary_merge_job",
        "order_upsert_counts",
        "orders_with_customer_at_order_date",
    ],
)
def test_hot_key_paths_match_reference_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(timeline, "MAX_STEPS", 1)
    monkeypatch.setattr(picking, "MIN_HOT_ROWS", 2)
    assert_matches_sql(
        EXACT_QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )
