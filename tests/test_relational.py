"""Tests for the relational operators against plain Python references, with and without hot keys."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.exports import select_sorted
from tests.support import ago
from tidemark.operators.relational.chains import resolve_chain_ends, throttle
from tidemark.operators.relational.moving_percentiles import compute_rolling_percentiles
from tidemark.operators.relational.percentiles import compute_percentiles
from tidemark.operators.relational.skew import split_hot_keys
from tidemark.operators.relational.summary import combine_single_row_frames
from tidemark.operators.relational.timeline import (
    Timeline,
    compute_rolling_sums,
    with_rank,
    sessionize,
)
from tidemark.operators.relational.top import latest_per_key, top_n_overall
from tidemark.operators.relational.upsert import upsert
from tidemark.session import materialize


@pytest.fixture(scope="module")
def series():
    """Return time-ordered points per key, including duplicate values, nulls, an all-null key and a hot key."""
    rng = random.Random(3)

    def generate_points(count: int, null_fraction: float) -> list[tuple]:
        minutes = sorted(rng.sample(range(900), count), reverse=True)
        return [
            (
                ago(minutes=m),
                None if rng.random() < null_fraction else rng.randint(-20, 150),
            )
            for m in minutes
        ]

    return {
        "hot": generate_points(400, 0.1),
        "warm": generate_points(30, 0.3),
        "few": generate_points(4, 0),
        "one": generate_points(1, 0),
        "void": generate_points(9, 1),
    }


@pytest.fixture(scope="module")
def frame(spark, series):
    rows = [(key, ts, value) for key, points in series.items() for ts, value in points]
    random.Random(4).shuffle(rows)
    return materialize(
        spark.createDataFrame(rows, "key string, ts timestamp, amount bigint")
    )


def test_hot_keys_are_detected_and_split_into_blocks(frame, key_size):
    regular_df, hot_df = split_hot_keys(frame, ["key"])
    if key_size == "ordinary":
        assert hot_df is None
        return
    assert set(select_sorted(regular_df, "key")) == {"few", "one"}
    block_counts_df = (
        Timeline.of(frame, ["key"], ["ts"])
        .blocks.filter("key = 'hot'")
        .groupBy("_block")
        .count()
    )
    assert max(select_sorted(block_counts_df, "count")) < 200


def test_running_sums_and_maxima(frame, series, key_size):
    timeline = Timeline.of(frame, ["key"], ["ts"]).running(sums={"total": "amount"})
    actual_df = timeline.running(maxima={"earlier_peak": "total"}, own_row=False).rows
    expected = []
    for key, points in series.items():
        totals = list(accumulate(value or 0 for _, value in points))
        expected += [
            (key, ts, totals[i], max(totals[:i], default=None))
            for i, (ts, _) in enumerate(points)
        ]
    assert select_sorted(actual_df, "key", "ts", "total", "earlier_peak") == sorted(
        expected
    )


def test_global_rank(frame, series):
    ranked_df = with_rank(frame, [], [F.desc("key"), "ts"], "place")
    expected_order = [
        (key, ts) for key in sorted(series, reverse=True) for ts, _ in series[key]
    ]
    assert select_sorted(ranked_df, "place", "key", "ts") == [
        (rank, *row) for rank, row in enumerate(expected_order, 1)
    ]


def test_sessionize_gap_threshold_is_inclusive(frame, series, key_size):
    gap = timedelta(minutes=3)
    expected = []
    for key, points in series.items():
        start_flags = [
            i == 0 or ts - points[i - 1][0] > gap for i, (ts, _) in enumerate(points)
        ]
        expected += [
            (key, ts, session_id)
            for (ts, _), session_id in zip(points, accumulate(start_flags))
        ]
    assert select_sorted(
        sessionize(frame, ["key"], ["ts"], "ts", gap, "number"), "key", "ts", "number"
    ) == sorted(expected)


def test_sessionize_merges_nested_intervals(spark):
    intervals = [(50, 10), (40, 39), (20, 19), (5, 5)]
    df = spark.createDataFrame(
        [("a", ago(minutes=start), ago(minutes=end)) for start, end in intervals],
        "key string, a timestamp, b timestamp",
    )
    assert select_sorted(
        sessionize(df, ["key"], ["a"], "b", timedelta(minutes=1), "number"), "number"
    ) == [1, 1, 1, 2]


def values_in_age_range(
    points, as_of, max_age: timedelta, min_age: timedelta = timedelta(0)
) -> list[int]:
    return [
        value
        for ts, value in points
        if value is not None and min_age <= as_of - ts <= max_age
    ]


def test_rolling_sums(frame, series, key_size):
    windows = {"short": timedelta(minutes=5), "long": timedelta(hours=6)}
    expected = [
        (
            key,
            ts,
            *(
                agg(values_in_age_range(points, ts, duration))
                for duration in windows.values()
                for agg in (sum, len)
            ),
        )
        for key, points in series.items()
        for ts, _ in points
    ]
    actual_df = compute_rolling_sums(frame, ["key"], "ts", "amount", windows)
    assert select_sorted(
        actual_df, "key", "ts", "short_sum", "short_count", "long_sum", "long_count"
    ) == sorted(expected)


def approx_percentile(values: list[int], fraction: float):
    return pytest.approx(np.quantile(values, fraction)) if values else None


def test_percentiles(frame, series, key_size):
    fractions = {"low": 0.0, "middle": 0.5, "high": 0.95, "top": 1.0}
    actual_df = compute_percentiles(
        frame, ["key"], "amount", fractions, also=[F.count("*").alias("points")]
    )
    expected = [
        (
            key,
            len(points),
            *(
                approx_percentile([v for _, v in points if v is not None], f)
                for f in fractions.values()
            ),
        )
        for key, points in sorted(series.items())
    ]
    assert select_sorted(actual_df, "key", "points", *fractions) == expected


@pytest.mark.parametrize("fraction", [0.5, 0.95])
def test_rolling_percentiles(frame, series, key_size, fraction):
    windows = {
        "recent": (timedelta(minutes=20), timedelta(0)),
        "earlier": (timedelta(hours=9), timedelta(minutes=21)),
    }
    expected = [
        (
            key,
            ts,
            *(
                approx_percentile(values_in_age_range(points, ts, *bounds), fraction)
                for bounds in windows.values()
            ),
        )
        for key, points in sorted(series.items())
        for ts, _ in points
    ]
    assert (
        select_sorted(
            compute_rolling_percentiles(
                frame, "key", "ts", "amount", fraction, windows
            ),
            "key",
            "ts",
            *windows,
        )
        == expected
    )


def test_throttle(frame, series, key_size):
    cooldown = timedelta(minutes=45)
    expected = []
    for key, points in series.items():
        last_emitted = accumulate(
            (ts for ts, _ in points),
            lambda last, ts: ts if ts - last >= cooldown else last,
        )
        expected += [
            (key, ts, len(list(group)) - 1) for ts, group in groupby(last_emitted)
        ]
    assert select_sorted(
        throttle(frame, ["key"], "ts", cooldown), "key", "ts", "suppressed"
    ) == sorted(expected)


def test_throttle_emits_thousands_of_events_for_one_key(spark):
    events_df = spark.range(6000).selectExpr(
        "'a' AS key", "timestamp_seconds(id) AS ts"
    )
    emitted_df = throttle(events_df, ["key"], "ts", timedelta(seconds=2)).selectExpr(
        "unix_seconds(ts) AS at", "suppressed"
    )
    assert select_sorted(emitted_df, "at", "suppressed") == [
        (ts, 1) for ts in range(0, 6000, 2)
    ]


def test_resolve_chain_ends_handles_terminal_nodes_dangling_edges_and_cycles(spark):
    edges = {f"n{i}": f"n{i + 1}" for i in range(40)} | {
        "n40": None,
        "lost": "nowhere",
        "to_lost": "lost",
    }
    edges |= {"self": "self", "a": "b", "b": "c", "c": "a", "into": "a"}
    ends_df = resolve_chain_ends(
        spark.createDataFrame(list(edges.items()), "node string, target string")
    )
    ends_by_node = {
        node: rest
        for node, *rest in select_sorted(ends_df, "node", "ending", "last", "hops")
    }
    assert all(ends_by_node[f"n{i}"] == ["stop", "n40", 40 - i] for i in range(41))
    assert ends_by_node["to_lost"] == ["unknown", "lost", 1]
    assert {node for node in edges if ends_by_node[node][0] == "loop"} == {
        "self",
        "a",
        "b",
        "c",
        "into",
    }


def test_upsert_updates_only_listed_columns_even_with_nulls(spark):
    schema = "id int, measured int, kept int"
    target_df = spark.createDataFrame([(1, 10, None), (2, 20, 200)], schema)
    updates_df = spark.createDataFrame([(1, None, 111), (3, 30, 300)], schema)
    merged_df = upsert(target_df, updates_df, ["id"], ["measured"])
    assert select_sorted(merged_df, *target_df.columns) == [
        (1, None, None),
        (2, 20, 200),
        (3, 30, 300),
    ]
    assert select_sorted(
        upsert(target_df, updates_df, ["id"], []), "id", "measured"
    ) == [(1, 10), (2, 20), (3, 30)]


def test_latest_per_key_preserves_nulls(frame, series):
    latest_df = latest_per_key(frame, ["key"], ["ts"])
    assert select_sorted(latest_df, "key", "ts", "amount") == [
        (key, *points[-1]) for key, points in sorted(series.items())
    ]


def test_global_top_n_and_combined_aggregates(frame):
    assert select_sorted(
        top_n_overall(frame.select("key").distinct(), ["key"], 2), "rank_no", "key"
    ) == [(1, "few"), (2, "hot")]
    totals_df = combine_single_row_frames(
        frame.selectExpr("count(*) AS points"),
        frame.filter("false").selectExpr("max(ts) AS last"),
    )
    assert select_sorted(totals_df, "points", "last") == [(444, None)]
