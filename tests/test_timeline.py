"""Test running aggregates over sliced timelines against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import timeline
from ledgerloom.operators.timeline import (
    Timeline,
    as_of_join,
    as_of_lookup,
    with_dense_rank,
)
from ledgerloom.session import TASK_ROWS_SETTING
from ledgerloom.tables import AMOUNT
from tests.builders import make_df, collect_mapping, get_physical_plan, collect_tuples

SCHEMA = f"id int, key string, at int, x bigint, amount {AMOUNT}"

pytestmark = pytest.mark.usefixtures("tiny_tasks")


def generate_skewed_rows(num_rows):
    """Generate rows with two hot keys (one of them null), where most rows share the same timestamp."""
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", None, f"k{rng.randrange(40)}"]),
            "at": rng.choice([5, 5, 5, None, rng.randrange(10)]),
            "x": rng.randrange(-50, 50) if rng.random() < 0.1 else None,
            "amount": Decimal(rng.randrange(-(10**35), 10**35)).scaleb(-18),
        }
        for row_id in range(num_rows)
    ]


def place_in_time(row):
    return -1 if row["at"] is None else row["at"], row["id"]


@pytest.mark.parametrize("before", [False, True])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates(before, backwards):
    rows = generate_skewed_rows(900)
    aggregates = {
        "total": timeline.total("amount"),
        "tally": timeline.tally(),
        "lowest": timeline.lowest("x"),
        "highest": timeline.highest("x"),
        "toggled": timeline.toggled("x"),
        "last_seen": timeline.last_seen("x"),
    }
    input_timeline = Timeline(make_df(SCHEMA, rows), ["key"], ["at", "id"])
    result = input_timeline.running(before=before, backwards=backwards, **aggregates)

    rows.sort(key=place_in_time, reverse=backwards)
    expected = {}
    for index, row in enumerate(rows):
        window_rows = [
            other
            for other in rows[: index + (not before)]
            if other["key"] == row["key"]
        ]
        xs = [other["x"] for other in window_rows if other["x"] is not None]
        sum_and_count = (
            (sum(other["amount"] for other in window_rows), len(window_rows))
            if window_rows
            else (None, None)
        )
        expected[row["id"]] = sum_and_count + (
            (min(xs), max(xs), reduce(xor, xs), xs[-1]) if xs else (None,) * 4
        )
    assert result.is_sliced
    assert collect_mapping(result.rows, "id", *aggregates) == expected


@pytest.mark.parametrize("change", ["amount", "x"])
def test_running_and_minimum_balances_carry_across_slices(change):
    rows = generate_skewed_rows(900)
    skewed_df = make_df(SCHEMA, rows)
    result = Timeline(skewed_df, ["key"], ["at", "id"], like=skewed_df).balances(
        "low", balance=change, n=F.lit(1)
    )

    expected = {}
    state_by_key = defaultdict(lambda: (None, None, 0))
    for row in sorted(rows, key=place_in_time):
        balance, min_balance, count = state_by_key[row["key"]]
        min_balance = balance if min_balance is None else min(min_balance, balance)
        balance = balance if row[change] is None else (balance or 0) + row[change]
        expected[row["id"]] = state_by_key[row["key"]] = balance, min_balance, count + 1
    assert result.is_sliced
    assert collect_mapping(result.rows, "id", "balance", "low", "n") == expected


def test_recent_values_lookback_spans_multiple_slices():
    rows = generate_skewed_rows(900)
    result = Timeline(make_df(SCHEMA, rows), ["key"], ["at", "id"]).recent(
        "recent", F.col("x"), 4
    )

    expected, history_by_key = {}, defaultdict(list)
    for row in sorted(rows, key=place_in_time):
        expected[row["id"]] = history_by_key[row["key"]][:4]
        if row["x"] is not None:
            history_by_key[row["key"]].insert(0, row["x"])
    assert result.is_sliced
    assert collect_mapping(result.rows, "id", "recent") == expected


def test_hot_key_is_split_across_partitions(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts_df = (
        Timeline(make_df(SCHEMA, generate_skewed_rows(6000)), ["key"], ["at", "id"])
        .running(n=timeline.tally())
        .rows
    )
    partitioned_rows = collect_tuples(
        counts_df.withColumn("task", F.spark_partition_id()), "key", "task", "n"
    )
    rows_per_partition = Counter(
        partition_id for key, partition_id, _ in partitioned_rows if key == "hot"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


def test_slice_boundaries_over_limit_are_not_broadcast(setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(timeline, "MAX_BROADCAST_CUTS", 3)
    rows = generate_skewed_rows(900)
    counts_df = (
        Timeline(make_df(SCHEMA, rows), ["key"], ["id"])
        .running(n=timeline.tally())
        .rows
    )
    assert "Broadcast" not in get_physical_plan(counts_df)
    keys = [row["key"] for row in rows]
    assert collect_mapping(counts_df, "id", "n") == {
        row_id: keys[: row_id + 1].count(key) for row_id, key in enumerate(keys)
    }


def test_dense_rank_handles_ties_across_slices():
    values = {
        row_id: 0 if row_id % 3 == 0 else row_id % 70 - 30 for row_id in range(600)
    }
    ranked_df = with_dense_rank(
        make_df("id int, v int", list(values.items())), "v", "id"
    )
    expected = {
        row_id: 1 + len({other for other in values.values() if other > v})
        for row_id, v in values.items()
    }
    assert collect_mapping(ranked_df, "id", "rank") == expected


def test_grouped_dense_rank_distinguishes_decimals_beyond_double_precision():
    rows = [
        (row_id, "ab"[row_id % 2], 10**19 + Decimal(row_id % 90).scaleb(-18))
        for row_id in range(600)
    ]
    ranked_df = with_dense_rank(
        make_df(f"id int, board string, v {AMOUNT}", rows), "v", "id", within=["board"]
    )
    assert collect_mapping(ranked_df, "id", "rank") == {
        row_id: 45 - row_id % 90 // 2 for row_id in range(600)
    }


@pytest.mark.parametrize("join", [as_of_join, as_of_lookup])
def test_as_of_joins_include_equal_timestamps_and_never_look_ahead(join):
    events = [(event_id, "ab"[event_id % 2], event_id % 30) for event_id in range(200)]
    series_df = make_df(
        "key string, since int, level int", [("a", 10, 1), ("a", 20, 2), ("c", 0, 3)]
    )
    joined_df = join(
        make_df("id int, key string, at int", events),
        series_df,
        ["key"],
        "at",
        "since",
        "id",
    )
    assert collect_mapping(joined_df, "id", "level") == {
        n: ts // 10 if key == "a" and ts >= 10 else None for n, key, ts in events
    }


@pytest.mark.parametrize(
    ("length", "is_sorted"), [(0, False), (63, False), (64, False), (65, True)]
)
def test_as_of_lookup_broadcasts_only_series_within_row_limit(length, is_sorted):
    events = [(ts, "a", ts) for ts in range(-1, 140)] + [
        (500, None, 5),
        (501, "a", None),
    ]
    series_df = make_df(
        "key string, since int, level int",
        [("a", 2 * level, level) for level in range(length)],
    )
    joined_df = as_of_lookup(
        make_df("id int, key string, at int", events),
        series_df,
        ["key"],
        "at",
        "since",
        "id",
    )
    assert ("Window" in get_physical_plan(joined_df)) == is_sorted
    expected_levels = {ts: min(ts // 2, length - 1) for ts in range(140) if length}
    assert collect_mapping(joined_df, "id", "level") == {
        event_id: expected_levels.get(event_id) for event_id, _, _ in events
    }


def test_filter_on_lookup_column_keeps_plan_size_bounded(spark, setting):
    setting(TASK_ROWS_SETTING, "250000")
    series_df = spark.range(2**20).selectExpr(
        "id % 64 as key", "id as since", "id as level"
    )
    events_df = spark.range(200).selectExpr("id", "0L as key", "id as at")
    joined_df = as_of_lookup(events_df, series_df, ["key"], "at", "since", "id").filter(
        "level > 128"
    )
    assert len(get_physical_plan(joined_df)) < 20_000
    assert collect_mapping(joined_df, "id", "level") == dict.fromkeys(
        range(192, 200), 192
    )
