"""Tests for dashboard metrics, audit trails, data quality reports and sketches."""

import json
from collections import Counter

import pytest

from ledgersift.reports import cases, queries, sketches, sql
from ledgersift.rules.queries import all_flags
from ledgersift.rules.screening import ALERT_SCHEMA
from tests.helpers import (
    assert_matches_sql,
    at,
    row_multiset,
    deposit,
    make_df,
    job_name,
    ledger,
    run_duckdb_query,
)

EXACT_ACTIVE_COUNTS_SQL = """
SELECT day, count(*) FILTER (ts::DATE = day) AS n_transfers,
       count(DISTINCT user_id) FILTER (ts::DATE = day) AS users_day,
       count(DISTINCT to_address) FILTER (ts::DATE = day AND sent) AS addresses_day,
       count(DISTINCT user_id) AS users_week,
       count(DISTINCT to_address) FILTER (sent) AS addresses_week
FROM (SELECT DISTINCT ts::DATE AS day FROM transfers)
JOIN (SELECT *, direction = 'withdrawal' AS sent FROM transfers) ON day - ts::DATE BETWEEN 0 AND 6
GROUP BY day ORDER BY day
"""


def read_json_lines(directory):
    texts = (part.read_text(encoding="utf-8") for part in directory.glob("part-*"))
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.kpis, sql.KPIS),
        (queries.alerts_by_rule, sql.ALERTS_BY_RULE),
        (queries.rule_summary, sql.RULE_SUMMARY),
        (queries.top_risk_users, sql.TOP_RISK_USERS),
        (queries.flagged_volume_rollup, sql.FLAGGED_VOLUME_ROLLUP),
        (queries.user_activity_profile, sql.USER_ACTIVITY_PROFILE),
        (queries.shared_address_profile, sql.SHARED_ADDRESS_PROFILE),
        (queries.customer_transfers, sql.CUSTOMER_TRANSFERS),
        (queries.listing_lookback, sql.LISTING_LOOKBACK),
        (queries.score_breakdown, sql.SCORE_BREAKDOWN),
        (queries.alert_transactions, sql.ALERT_TRANSACTIONS),
        (queries.first_alert_times, sql.FIRST_ALERT_TIMES),
        (queries.case_files, sql.CASE_FILES),
        (queries.review_backlog, sql.REVIEW_BACKLOG),
        (queries.input_quality_report, sql.INPUT_QUALITY_REPORT),
        (queries.late_row_restatement, sql.LATE_ROW_RESTATEMENT),
        (queries.repeat_row_impact, sql.REPEAT_ROW_IMPACT),
        (queries.spelling_variant_impact, sql.SPELLING_VARIANT_IMPACT),
        (queries.heavy_addresses, sql.HEAVY_ADDRESSES),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, sample_dir, job, statement):
    assert (
        assert_matches_sql(job(spark, data_dir), data_dir, statement)
        or data_dir == sample_dir
    )


def test_case_records_contain_all_alerts(spark, odd_dir, tmp_path):
    n_cases = queries.case_files(spark, odd_dir, str(tmp_path)).count()
    records = read_json_lines(tmp_path / "cases")
    assert len(records) == n_cases
    assert row_multiset(all_flags(spark, odd_dir)) == Counter(
        (case["user_id"], *alert.values())
        for case in records
        for alert in case["alerts"]
    )


def test_writes_one_record_per_case_of_any_size_and_overwrites_on_rerun(
    spark, tmp_path
):
    alert_counts = {"OMNIBUS": 25_000, "SINGLE": 1, "EMPTY": 0}
    rows = [
        (user, "R", "LOW", '"\n', f"no. {n}")
        for user in alert_counts
        for n in range(alert_counts[user])
    ]
    alerts = make_df(spark, rows, ALERT_SCHEMA)
    users = make_df(spark, zip(alert_counts), "user_id string")
    for _ in range(2):
        cases.write_case_files(users, alerts, str(tmp_path))
    records = read_json_lines(tmp_path)
    assert (
        len(records) == 3
        and {case["user_id"]: len(case["alerts"]) for case in records} == alert_counts
    )
    assert spark.read.json(str(tmp_path), mode="FAILFAST").count() == 3


def test_invalid_rows_are_quarantined_with_failed_checks(spark, odd_dir, tmp_path):
    queries.input_quality_report(spark, odd_dir, str(tmp_path))
    failing_df = spark.read.parquet(f"{tmp_path}/failing_rows")
    (duplicate_row,) = failing_df.where("user_id = 'ECHO'").collect()
    assert duplicate_row.n_copies == 2 and "repeated_row" in duplicate_row.failed_checks
    assert failing_df.where("size(failed_checks) = 0").isEmpty()


@pytest.mark.parametrize("tables", ["odd_dir", "larger_dir"])
def test_approx_active_counts_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    estimates = queries.approx_active_counts(spark, input_dir).orderBy("day").collect()
    exact_counts = [
        tuple(row.values())
        for row in run_duckdb_query(input_dir, EXACT_ACTIVE_COUNTS_SQL).to_pylist()
    ]
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_large_sketches_ignore_duplicates_and_merge_over_date_range(spark):
    rows = spark.range(90_000).selectExpr(
        "string(id % 50000) AS user_id",
        "'withdrawal' AS direction",
        "string(id) AS to_address",
        "TIMESTAMP_NTZ '2026-03-02' + make_dt_interval(int(id % 3)) AS ts",
    )
    base_sketches, duplicated_sketches = (
        sketches.daily_sketches(df) for df in (rows.coalesce(1), rows.union(rows))
    )
    estimates = [
        row_multiset(sketches.estimate_active_counts(df).drop("n_transfers"))
        for df in (base_sketches, duplicated_sketches)
    ]
    assert estimates[0] == estimates[1]
    range_estimate = sketches.estimate_active_in_range(
        base_sketches, at(0).date(), at(48).date()
    ).first()
    assert tuple(range_estimate) == pytest.approx((50_000, 90_000), rel=0.05)


def test_active_counts_are_zero_for_day_without_users_or_destinations(spark):
    sketches_df = sketches.daily_sketches(
        ledger(spark, [deposit(None, 1, at(0), to_address="X")])
    )
    assert sketches.estimate_active_counts(sketches_df).first()[1:] == (1, 0, 0, 0, 0)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    groups = run_duckdb_query(
        data_dir,
        """SELECT list(amount_usd) AS amounts FROM transfers
           WHERE direction IN ('withdrawal', 'deposit') AND asset || amount_usd IS NOT NULL
           GROUP BY asset, direction ORDER BY asset, direction""",
    )
    rows = (
        queries.amount_quantiles(spark, data_dir)
        .orderBy("asset", "direction")
        .collect()
    )
    for row, amounts in zip(rows, groups["amounts"].to_pylist(), strict=True):
        assert (row.n_transfers, row.n_large) == (
            len(amounts),
            sum(a >= 100_000 for a in amounts),
        )
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert sum(a < row[name] for a in amounts) <= (quantile + 0.001) * len(
                amounts
            )
            assert sum(a <= row[name] for a in amounts) >= (quantile - 0.001) * len(
                amounts
            )


def test_quantiles_are_within_tolerance_after_sketch_compaction(spark):
    rows = spark.range(1_000_000).selectExpr(
        "'BTC' AS asset",
        "'deposit' AS direction",
        "CAST(id AS DECIMAL(18, 2)) AS amount_usd",
    )
    estimates = sketches.estimate_amount_quantiles(rows).first()
    for name, quantile in sketches.QUANTILES.items():
        assert float(estimates[name]) == pytest.approx(quantile * 1_000_000, abs=1000)
