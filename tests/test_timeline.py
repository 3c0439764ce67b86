"""Tests that timeline operations return the same results with and without time slicing."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ordermill.operators.timeline import MAX_STEPS, Timeline, as_of_join
from tests.support import make_df, sort_rows, nightly_timestamp, collect_sorted_rows

SCHEMA = "key string, at timestamp, value int"


@pytest.fixture(params=[(), (5, 6, 20, 21, 35)], ids=["whole", "sliced"])
def timeline(request):
    return Timeline(
        ["key"],
        "at",
        [int(nightly_timestamp(n).timestamp()) * 10**6 for n in request.param],
    )


def steps(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (key, nightly_timestamp(night), rng.choice([None, None, night]))
        for key, count in (("hot", 40), ("sparse", 4), ("single", 1))
        for night in sorted(rng.sample(range(40), count))
    ]


def test_look_returns_previous_and_next_non_null_values(spark, timeline):
    rows, value_col = steps(seed=0), F.col("value")
    expected = []
    for key, current_ts, current_value in rows:
        non_null_events = [(ts, v) for k, ts, v in rows if k == key and v is not None]
        previous_value = [None, *(v for ts, v in non_null_events if ts < current_ts)][
            -1
        ]
        next_value = [*(v for ts, v in non_null_events if ts > current_ts), None][0]
        expected.append((key, current_ts, current_value, previous_value, next_value))
    result_df = timeline.look(
        make_df(spark, rows, SCHEMA),
        back={"before": value_col},
        ahead={"after": value_col},
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)


def test_as_of_join_returns_effective_and_next_versions(spark, timeline):
    versions = [row for row in steps(seed=1) if row[2] is not None]
    keys = ("hot", "hot", "sparse", "unknown")
    facts = [(key, nightly_timestamp(n / 2)) for key in keys for n in range(-1, 82, 3)]
    expected = []
    for key, as_of in facts:
        key_versions = [(ts, value) for k, ts, value in versions if k == key]
        effective_value = [None, *(value for ts, value in key_versions if ts <= as_of)][
            -1
        ]
        next_value = [*(value for ts, value in key_versions if ts > as_of), None][0]
        expected.append((key, as_of, effective_value, next_value))

    facts_df = make_df(spark, facts, "key string, asked_at timestamp")
    joined_df = as_of_join(
        facts_df, make_df(spark, versions, SCHEMA), "asked_at", timeline
    )
    assert collect_sorted_rows(
        joined_df, "key", "asked_at", "in_effect.value", "upcoming.value"
    ) == sort_rows(expected)


def test_running_total_accumulates_across_slices(spark, timeline):
    df = make_df(
        spark,
        [(nightly_timestamp(n), n) for n in range(40)],
        "at timestamp, value long",
    )
    totals = collect_sorted_rows(timeline.running_total(df, "value", "so_far"))
    assert [row[2] for row in totals] == list(accumulate(range(40)))


def test_timeline_is_sliced_only_when_key_can_have_many_timestamps(spark):
    def build_timeline(num_timestamps: int) -> Timeline:
        df = spark.range(num_timestamps).selectExpr(
            "'hot' AS key", "timestamp_seconds(id) AS at"
        )
        return Timeline.of(df, ["key"], "at")

    assert not build_timeline(400).cuts
    boundaries = [
        0,
        *(boundary // 10**6 for boundary in build_timeline(5 * MAX_STEPS).cuts),
        5 * MAX_STEPS,
    ]
    assert (
        max(end - start for start, end in zip(boundaries, boundaries[1:]))
        < MAX_STEPS / 100
    )
