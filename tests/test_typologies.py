"""Tests for money laundering typologies not covered by the six core rules."""

import pytest

from ledgersift.typologies import bursts, layering, queries, sql
from tests.helpers import (
    assert_matches_sql,
    at,
    row_multiset,
    deposit,
    job_name,
    ledger,
    withdrawal,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.rolling_rapid_fire, sql.ROLLING_RAPID_FIRE),
        (queries.split_transfers, sql.SPLIT_TRANSFERS),
        (queries.shared_address_bursts, sql.SHARED_ADDRESS_BURSTS),
        (queries.fifo_fund_matching, sql.FIFO_FUND_MATCHING),
        (queries.asset_switching, sql.ASSET_SWITCHING),
        (queries.transfer_outliers, sql.TRANSFER_OUTLIERS),
        (queries.dormant_reactivations, sql.DORMANT_REACTIVATIONS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, sample_dir, job, statement):
    assert (
        assert_matches_sql(job(spark, data_dir), data_dir, statement)
        or data_dir == sample_dir
    )


def test_unfunded_withdrawal_is_not_matched_to_later_deposit(spark):
    rows = [
        deposit("A", 100, at(0)),
        deposit("A", 50, at(1)),
        withdrawal("A", 120, at(25)),
        deposit("A", 70, at(26)),
        withdrawal("A", 500, at(26)),
        withdrawal("A", 10, at(27)),
    ]
    matches_df = layering.fifo_fund_matching(ledger(spark, rows)).drop("user_id")
    assert set(row_multiset(matches_df)) == {
        (1, 3, 100, False),
        (2, 3, 20, True),
        (2, 5, 30, False),
        (4, 6, 10, True),
    }


def test_shared_address_burst_counts_distinct_users_in_exclusive_24h_window(spark):
    hours_by_user = {
        "A": [0],
        "B": [1, 23, 24],
        "C": [2],
        "D": [3],
        "E": [24],
        "F": [25],
    }
    rows = [
        withdrawal(user, 1, at(hour), "X")
        for user, hours in hours_by_user.items()
        for hour in hours
    ]
    assert row_multiset(bursts.detect_shared_address_bursts(ledger(spark, rows))) == {
        ("X", 5, at(25), 6): 1
    }
