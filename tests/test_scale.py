"""Tests for the query plan and data skew properties the jobs need to scale on a large cluster."""

import pytest

from ledgersift import screen
from ledgersift.graph.scatter_gather import scatter_gather_flows
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lanes import (
    DEFAULT_HOT_KEY_ROWS,
    HotKeyStrategy,
    find_hot_keys,
    salted_join,
)
from ledgersift.rules import catalog, features, queries
from tests.helpers import at, deposit, ledger, settings, withdrawal

NO_COALESCING_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def make_skewed_ledger(spark, n_rows, interval_ms):
    """Return $10 withdrawals, a third of which belong to a single account."""
    return spark.range(n_rows, numPartitions=16).selectExpr(
        "id AS tx_id",
        "IF(id % 3 = 0, 'OMNIBUS', string(id % 9000)) AS user_id",
        "'withdrawal' AS direction",
        "CAST(10 AS DECIMAL(18, 2)) AS amount_usd",
        f"timestampadd(MILLISECOND, id * {interval_ms}, TIMESTAMP_NTZ '2026-03-02') AS ts",
    )


def max_partition_share(df, column):
    """Return the largest fraction of non-null ``column`` values in any one partition."""
    by_partition = df.selectExpr("spark_partition_id() AS task", column).groupBy("task")
    sizes = [size for _, size in by_partition.agg({column: "count"}).collect()]
    return max(sizes) / sum(sizes)


def test_screening_avoids_costly_operators_prunes_columns_and_pushes_down_filters(
    spark, sample_dir, plan_of
):
    plan = plan_of(queries.all_flags(spark, sample_dir))
    for forbidden in (
        "Python",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "user_name",
        "asset",
    ):
        assert forbidden not in plan
    assert "EqualTo(direction,withdrawal)" in plan
    assert "GreaterThanOrEqual(amount_usd,100000.00)" in plan


def test_window_rules_share_one_shuffle(spark, plan_of):
    rules = [catalog.HIGH_VELOCITY, catalog.PASS_THROUGH]
    assert (
        plan_of(screen(make_skewed_ledger(spark, 100, 1), rules=rules)).count(
            ") Exchange"
        )
        == 1
    )


def test_risk_score_plan_skips_alert_message_formatting(spark, sample_dir, plan_of):
    plan = plan_of(queries.risk_scores(spark, sample_dir))
    assert "format_number" not in plan and "collect_list" not in plan


def test_velocity_rule_handles_high_volume_day_without_quadratic_blowup(spark):
    (alert,) = screen(
        make_skewed_ledger(spark, 600_000, 100), rules=[catalog.HIGH_VELOCITY]
    ).collect()
    assert alert.detail == "24h outflow reached $2,000,000 (>= $1,000,000)"


@pytest.mark.usefixtures("split_busy_keys")
def test_deposits_with_same_timestamp_share_one_window_lookup(spark, plan_of):
    rows = [deposit("OMNIBUS", 50_000 + 10 * n, at(0)) for n in range(300)]
    transfers = ledger(spark, [*rows, withdrawal("OMNIBUS", 51_004, at(1))])
    alerts = screen(transfers, rules=[catalog.PASS_THROUGH])
    assert "Join" in plan_of(alerts)
    assert (
        alerts.first().detail
        == "$51,000 deposit forwarded out within 24h ($51,004, 100%)"
    )


@pytest.mark.usefixtures("split_busy_keys")
def test_scatter_gather_counts_each_hop_once_for_hot_intermediary(spark):
    intermediary_expr = "IF(id < 2, 'QUIET', 'BUSY')"
    hops = spark.range(2000).selectExpr(
        "id AS hop_id",
        f"IF(id % 2 = 0, 'SOURCE', {intermediary_expr}) AS from_address",
        f"IF(id % 2 = 0, {intermediary_expr}, 'COLLECTOR') AS to_address",
        "CAST(10 - id % 2 AS DECIMAL(18, 2)) AS amount_usd",
        "timestampadd(SECOND, 7 * id, TIMESTAMP_NTZ '2026-03-02') AS ts",
    )
    (flow,) = scatter_gather_flows(hops).collect()
    assert tuple(flow) == (
        "SOURCE",
        "COLLECTOR",
        2,
        10_000,
        9_000,
        at(0),
        at(seconds=7 * 1999),
    )


def test_hot_key_is_detected_in_highly_compressed_file(spark, tmp_path):
    hot_key_df = spark.range(2 * DEFAULT_HOT_KEY_ROWS).selectExpr(
        "'OMNIBUS' AS user_id"
    )
    hot_key_df.write.parquet(f"{tmp_path}/with space")
    assert find_hot_keys(spark.read.parquet(f"{tmp_path}/with space"), "user_id") == [
        "OMNIBUS"
    ]


def test_rolling_outflow_distributes_hot_key_across_partitions(spark):
    with settings(spark, NO_COALESCING_CONF):
        outflow = features.compute_rolling_outflow(
            make_skewed_ledger(spark, 4 * DEFAULT_HOT_KEY_ROWS, 1000)
        )
        nonzero_outflow = outflow.selectExpr("nullif(outflow_usd, 0) AS outflow_usd")
        assert max_partition_share(nonzero_outflow, "outflow_usd") < 0.2


@pytest.mark.parametrize(
    "order", [["ts"], ["ts", "tx_id"]], ids=["by minute", "by range"]
)
def test_running_sum_distributes_single_key_across_partitions(spark, order):
    rows = make_skewed_ledger(spark, 60_000, 1000)
    with settings(spark, NO_COALESCING_CONF):
        running_totals = HotKeyStrategy().running(
            rows, ["direction"], order, True, total=("sum", "amount_usd")
        )
        assert max_partition_share(running_totals, "total") < 0.2


def test_salted_join_distributes_hot_key_without_duplicating_rows(spark):
    rows = make_skewed_ledger(spark, 4 * DEFAULT_HOT_KEY_ROWS, 1)
    accounts = (
        rows.select("user_id").distinct().selectExpr("*", "length(user_id) AS size")
    )
    with settings(spark, NO_COALESCING_CONF):
        joined = salted_join(rows, accounts, "user_id")
        assert joined.count() == rows.count()
        assert max_partition_share(joined, "size") < 0.25


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, plan_of):
    rows = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS tag"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, NO_COALESCING_CONF | low_skew_threshold_conf):
        joined = skew_join(rows, rows.groupBy("key").count(), ["key"])
        joined.toArrow()
        assert "skew=true" in plan_of(joined)
