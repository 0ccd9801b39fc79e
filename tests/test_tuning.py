"""Tests for the threshold tuning and rule evaluation jobs."""

import pytest

from ledgersift.sources.tables import read_table, read_transfers
from ledgersift.tuning import queries, sql, sweep
from tests.helpers import assert_matches_sql, job_name


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.threshold_sweep, sql.THRESHOLD_SWEEP),
        (queries.near_miss_users, sql.NEAR_MISS_USERS),
        (queries.threshold_calibration, sql.THRESHOLD_CALIBRATION),
        (queries.unflagged_review_sample, sql.UNFLAGGED_REVIEW_SAMPLE),
        (queries.rule_overlap, sql.RULE_OVERLAP),
        (queries.rule_backtest, sql.RULE_BACKTEST),
        (queries.score_cutoff_curve, sql.SCORE_CUTOFF_CURVE),
        (queries.amount_drift, sql.AMOUNT_DRIFT),
        (queries.service_adjusted_scores, sql.SERVICE_ADJUSTED_SCORES),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_sweep_evaluates_all_threshold_sets_across_multiple_passes(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(sweep, "SETS_PER_PASS", 2)
    threshold_sets = sweep.iter_threshold_sets(
        read_table(spark, odd_dir, "threshold_sets")
    )
    sweep_df = sweep.threshold_sweep(read_transfers(spark, odd_dir), threshold_sets)
    assert assert_matches_sql(sweep_df, odd_dir, sql.THRESHOLD_SWEEP) == 3 * 6


def test_iter_threshold_sets_has_no_size_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(sweep, "SETS_PER_PASS", 999)
    standard_df = read_table(spark, odd_dir, "threshold_sets").where(
        "set_name = 'standard'"
    )
    set_name_expr = "explode(transform(sequence(1, 5000), n -> string(n))) AS set_name"
    threshold_sets = sweep.iter_threshold_sets(
        standard_df.selectExpr("* EXCEPT (set_name)", set_name_expr)
    )
    assert [name for name, _ in threshold_sets] == sorted(map(str, range(1, 5001)))
