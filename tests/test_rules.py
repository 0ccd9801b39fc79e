"""Tests for the six screening rules, their features and risk scoring."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgersift import RULES, Rule, Thresholds, read_transactions, risk_scores, screen
from ledgersift.functions.text import render_template
from ledgersift.rules import catalog, queries, sql
from ledgersift.rules.scoring import sort_by_risk_score
from ledgersift.rules.screening import ALERT_SCHEMA
from ledgersift.rules.thresholds import report_invalid_threshold_sets
from ledgersift.sources.tables import read_table, read_transfers
from tests.helpers import (
    assert_matches_sql,
    at,
    row_multiset,
    deposit,
    make_df,
    job_name,
    ledger,
    withdrawal,
)

# Synthetic transactions at and around every threshold, with hand-computed expected alerts and scores.
BOUNDARY_CASES_DIR = Path(__file__).with_name("boundaries")


def expected(filename):
    lines = (BOUNDARY_CASES_DIR / filename).read_text(encoding="utf-8").splitlines()
    return [tuple(line.split("|")) for line in lines[1:]]


@pytest.fixture
def boundaries(spark):
    return read_transactions(spark, str(BOUNDARY_CASES_DIR / "transactions.csv"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.large_transactions, sql.LARGE_TRANSACTIONS),
        (queries.structuring, sql.STRUCTURING),
        (queries.rapid_fire, sql.RAPID_FIRE),
        (queries.high_velocity, sql.HIGH_VELOCITY),
        (queries.shared_addresses, sql.SHARED_ADDRESSES),
        (queries.pass_through, sql.PASS_THROUGH),
        (queries.all_flags, sql.ALL_FLAGS),
        (queries.risk_scores, sql.RISK_SCORES),
        (queries.score_flag_table, sql.SCORE_FLAG_TABLE),
        (queries.custom_rule_screening, sql.CUSTOM_RULE_SCREENING),
        (queries.account_threshold_screening, sql.ACCOUNT_THRESHOLD_SCREENING),
        (queries.chain_address_screening, sql.CHAIN_ADDRESS_SCREENING),
        (queries.daily_withdrawal_counts, sql.DAILY_WITHDRAWAL_COUNTS),
        (queries.rolling_outflow, sql.ROLLING_OUTFLOW),
        (queries.address_fan_in, sql.ADDRESS_FAN_IN),
        (queries.deposit_forwarding, sql.DEPOSIT_FORWARDING),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_alerts_at_threshold_boundaries(boundaries):
    assert row_multiset(screen(boundaries)) == Counter(expected("alerts.txt"))


def test_scores_at_threshold_boundaries(boundaries):
    scores = sort_by_risk_score(risk_scores(screen(boundaries))).collect()
    assert [tuple(map(str, row)) for row in scores] == expected("scores.txt")


def test_reordering_and_whole_day_shift_change_only_alert_dates(boundaries):
    shifted_df = boundaries.withColumn("ts", F.expr("ts + INTERVAL 30 DAYS"))
    expected_alerts = [
        (*row[:4], row[4].replace("2026-06", "2026-07"))
        for row in expected("alerts.txt")
    ]
    assert row_multiset(
        screen(shifted_df.orderBy(F.hash("tx_id")).repartition(5))
    ) == Counter(expected_alerts)


def test_custom_thresholds_change_alerts_and_messages(spark):
    thresholds = Thresholds(
        large_amount=1000,
        band_low=500,
        band_high=700,
        band_min_count=1,
        daily_withdrawal_limit=1,
        velocity_amount=600,
        velocity_hours=2,
        shared_min_users=1,
        forward_hours=1,
        forward_min_deposit=900,
        forward_ratio_low=0.4,
        forward_ratio_high=0.5,
    )
    rows = [
        deposit("A", 1000, at(0)),
        withdrawal("A", 500, at(1), "X"),
        withdrawal("A", 100, at(2)),
    ]
    assert {
        row.detail for row in screen(ledger(spark, rows), thresholds).collect()
    } == {
        "1 transaction(s) >= $1,000",
        "1 transactions in the $500-$700 band (just below threshold)",
        "up to 2 withdrawals in a single day (> 1)",
        "2h outflow reached $600 (>= $600)",
        "withdrew to address used by 1 distinct users (possible mixer/P2P exchanger)",
        "$1,000 deposit forwarded out within 1h ($500, 50%)",
    }


def test_later_reversal_does_not_suppress_velocity_alert(spark):
    rows = [withdrawal("A", 1_000_000, at(0)), withdrawal("A", -1_001_200, at(1))]
    alerts = screen(ledger(spark, rows), rules=[catalog.HIGH_VELOCITY])
    assert [row.evidence for row in alerts.collect()] == [
        "total period outflow $-1,200"
    ]


def test_raising_thresholds_never_adds_alerts(spark, odd_dir):
    transfers = read_transfers(spark, odd_dir)
    raised_thresholds = Thresholds(
        large_amount=450_000,
        daily_withdrawal_limit=7,
        velocity_amount=2e6,
        shared_min_users=14,
    )
    baseline_alerts = row_multiset(screen(transfers), "user_id", "rule")
    assert (
        row_multiset(screen(transfers, raised_thresholds), "user_id", "rule")
        < baseline_alerts
    )


def test_custom_rule_is_rendered_and_scored_like_builtin_rules(spark):
    custom_rule = Rule(
        code="NIGHT_OWL",
        label="Night owl",
        severity="MEDIUM",
        find=lambda rows, by: rows.where("hour(ts) < 5")
        .groupBy("user_id", *by)
        .count(),
        fires="count >= 2",
        detail="{count} transfers before five o'clock",
        evidence="see the ledger",
    )
    rules = [*RULES, custom_rule]
    rows = [
        deposit("A", 100_000, at(1)),
        deposit("A", 1, at(2)),
        deposit("B", 1, at(3)),
    ]
    alerts = screen(ledger(spark, rows), rules=rules)
    assert ("2 transfers before five o'clock",) in row_multiset(alerts, "detail")
    assert row_multiset(risk_scores(alerts, rules)) == {("A", 4, 2, "NIGHT_OWL"): 1}


def test_unknown_severity_is_counted_with_zero_weight(spark):
    severities = ["LOW", "MEDIUM", "CRITICAL", "HIGH", "URGENT", None]
    alerts = make_df(
        spark,
        [("A", f"R{n}", severity) for n, severity in enumerate(severities)],
        ALERT_SCHEMA,
    )
    assert row_multiset(risk_scores(alerts)) == {("A", 15, 6, "R2"): 1}


def test_invalid_threshold_sets_are_reported(spark, odd_dir, tmp_path):
    threshold_sets = read_table(spark, odd_dir, "threshold_sets")
    assert dict(
        report_invalid_threshold_sets(threshold_sets, f"{tmp_path}/report").collect()
    ) == {
        "draft": ["band_low", "velocity_hours"],
        "endless": ["forward_ratio_high"],
        "undefined": ["forward_ratio_low"],
    }


@pytest.mark.parametrize(
    "value", [0, -1, None, True, "5", 1.5, float("nan"), float("inf")]
)
def test_invalid_threshold_is_rejected(value):
    with pytest.raises(ValueError, match="velocity_hours"):
        Thresholds(velocity_hours=value)


def test_invalid_rules_are_rejected(boundaries):
    with pytest.raises(ValueError, match="unknown severity"):
        replace(catalog.RAPID_FIRE, severity="URGENT")
    with pytest.raises(ValueError, match="one word"):
        replace(catalog.RAPID_FIRE, code="RAPID' FIRE")
    with pytest.raises(ValueError, match="distinct codes"):
        screen(boundaries, rules=[*RULES, catalog.RAPID_FIRE])
    with pytest.raises(ValueError, match="unknown style"):
        render_template("{amount_usd:euro}")
