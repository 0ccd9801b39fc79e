"""Tests for the generic operators, checked against brute-force results."""

import random
import statistics
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ledgersift.operators.joins import BROADCAST_ROWS, broadcast_if_small, skew_join
from ledgersift.operators.lanes import (
    HotKeyStrategy,
    RegularKeyStrategy,
    find_hot_keys,
    apply_per_key,
)
from ledgersift.operators.lineage import IterationCheckpointer, keep_and_measure
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.operators.timeline import (
    Days,
    filter_time_range,
    compute_time_boundaries,
    add_rolling_sum,
)
from ledgersift.session import run_concurrently, get_checkpoint_dir
from tests.helpers import at, row_multiset, make_df

SCHEMA = "id bigint, key string, ts timestamp_ntz, value bigint"
parametrize_key_strategies = pytest.mark.parametrize(
    "lane", [RegularKeyStrategy(), HotKeyStrategy()], ids=["whole", "split"]
)

_rng = random.Random(1)
ROWS = [
    (
        n,
        _rng.choice(["busy"] * 6 + ["a", "b", "", None]),
        at(seconds=20 * _rng.randrange(40)),
        _rng.choice([None, *range(-3, 9)]),
    )
    for n in range(300)
]


def filter_values_for_key(key, predicate=lambda row: True):
    return [
        row[3]
        for row in ROWS
        if row[1] == key and row[3] is not None and predicate(row)
    ]


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, SCHEMA)


@parametrize_key_strategies
def test_running_aggregates_include_tied_rows(rows, lane):
    result = lane.running(
        rows, ["key"], ["ts"], total=("sum", "value"), low=("min", "value")
    )
    assert result.count() == len(ROWS)
    for row in result.collect():
        values = filter_values_for_key(row.key, lambda other: other[2] <= row.ts)
        assert (row.total, row.low) == (
            (sum(values), min(values)) if values else (None, None)
        )


@parametrize_key_strategies
def test_running_aggregates_support_multiple_order_columns(rows, lane):
    result = lane.running(
        rows, ["key"], ["ts", "id"], few_ties=True, total=("sum", "value")
    )
    assert {row.id: row.total or 0 for row in result.collect()} == {
        n: sum(
            filter_values_for_key(key, lambda other: (other[2], other[0]) <= (ts, n))
        )
        for n, key, ts, _ in ROWS
    }


@parametrize_key_strategies
def test_rolling_sum_excludes_window_start(rows, lane):
    result = add_rolling_sum(
        rows,
        lane,
        ["key"],
        at="ts",
        value="value",
        span="INTERVAL 100 SECONDS",
        name="total",
    )
    assert {row.id: row.total or 0 for row in result.collect()} == {
        n: sum(
            filter_values_for_key(
                key, lambda other: 0 <= (ts - other[2]).total_seconds() < 100
            )
        )
        for n, key, ts, _ in ROWS
    }


@parametrize_key_strategies
def test_medians_are_exact(rows, lane):
    result = lane.twice_median(
        rows.where("value IS NOT NULL"), ["key"], "value", "twice"
    )
    assert row_multiset(result, "key", "twice") == Counter(
        (key, 2 * statistics.median(filter_values_for_key(key)))
        for _, key, _, v in ROWS
        if v is not None
    )


@pytest.mark.usefixtures("split_busy_keys")
def test_apply_per_key_routes_each_row_to_exactly_one_strategy(rows):
    result = apply_per_key(
        rows,
        "key",
        lambda df, strategy: df.selectExpr("id", f"{strategy.splits_keys} s"),
    )
    assert row_multiset(result) == Counter((n, key == "busy") for n, key, _, _ in ROWS)


def test_small_inputs_have_no_hot_keys(spark):
    assert find_hot_keys(spark.range(200_000).selectExpr("id % 2 AS key"), "key") == []
    assert find_hot_keys(
        spark.range(2_000_000).selectExpr("id * (id % 2) AS key"), "key"
    ) == [0]


def test_skew_join_matches_null_keys_and_applies_condition(spark):
    left = make_df(
        spark, [("a", 1), ("a", 5), (None, 1), ("b", 1)], "key string, x int"
    )
    right = make_df(spark, [("a", 3), (None, 3)], "key string, y int")
    joined = skew_join(left, right, ["key"], condition="x < y")
    assert row_multiset(joined) == {("a", 1, 3): 1, (None, 1, 3): 1}


def test_broadcast_if_small_respects_row_threshold(rows):
    assert broadcast_if_small(rows, BROADCAST_ROWS + 1) is rows
    assert broadcast_if_small(rows, BROADCAST_ROWS) is not rows


def test_top_n_per_group_ranks_rows_within_each_group(rows):
    expected_ids = sorted((n for n, key, _, _ in ROWS if key == "a"), reverse=True)[:2]
    top_df = top_n_per_group(rows, ["key"], "id DESC", 2).where("key = 'a'")
    assert row_multiset(top_df, "place", "id") == Counter(enumerate(expected_ids, 1))


@pytest.mark.parametrize("where", ["true", "ts = TIMESTAMP_NTZ '2026-03-02'", "false"])
def test_time_boundaries_strictly_increase_and_cover_all_rows(rows, where):
    filtered_df = rows.where(where)
    bounds = compute_time_boundaries(filtered_df, "ts", 3)
    assert len(bounds) == 3 and bounds == sorted(set(bounds))
    batches = [
        filter_time_range(filtered_df, "ts", start, end)
        for start, end in zip([None, *bounds], bounds)
    ]
    assert sum(batch.count() for batch in batches) == filtered_df.count()


def test_days_around_extends_beyond_min_and_max_dates(spark):
    edge_dates = spark.sql(
        "SELECT explode(array('0001-01-01', '9999-12-31', NULL)) AS text"
    )
    days = Days.around(
        edge_dates.selectExpr("CAST(text AS TIMESTAMP_NTZ) AS ts"), before=1, after=1
    )
    candidates = edge_dates.selectExpr(
        "explode(sequence(date(text) - 2, date(text) + 2)) AS day"
    )
    assert candidates.where(days.include("day")).count() == 6


def test_checkpointer_retains_only_latest_iteration_in_checkpoint_dir(spark, rows):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer(rows)
    first_path = Path(urlparse(first_df.inputFiles()[0]).path)
    assert first_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    second_df, row_count = keep_and_measure(
        first_df.where("id < 10"), keep=checkpointer
    )
    assert not first_path.exists()
    assert row_count == second_df.count() == 10


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
