"""Tests for the watchlist exposure of customer inflows, checked against a sequential hop replay."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from ledgersift.graph import exposure, queries
from ledgersift.operators.lineage import IterationCheckpointer
from tests.helpers import at, make_df, kept_sizes, run_duckdb_query

ORDERED_HOPS_SQL = """
    SELECT from_address, to_address, amount_usd, EXISTS (
        FROM watched_addresses
        WHERE address = from_address
            AND coalesce(listed_at <= ts, true) AND coalesce(ts < delisted_at, true)) AS is_direct
    FROM (SELECT DISTINCT * FROM chain_hops)
    WHERE ts IS NOT NULL AND from_address != to_address AND amount_usd > 0
    ORDER BY ts, hop_id"""


def compute_reference_exposure(hops):
    """Return the total inflow, direct inflow and watchlist share of each receiving address."""
    balance, watched_balance, inflow, direct_inflow, watched_inflow = (
        Counter() for _ in range(5)
    )
    for payer, payee, amount, is_direct in hops:
        debit = min(amount, balance[payer])
        watched_amount = (
            watched_balance[payer] * (debit / balance[payer]) if debit else 0
        )
        balance[payer] -= debit
        watched_balance[payer] -= watched_amount
        watched_amount = amount if is_direct else watched_amount
        balance[payee] += amount
        watched_balance[payee] += watched_amount
        inflow[payee] += amount
        direct_inflow[payee] += amount * is_direct
        watched_inflow[payee] += watched_amount
    return {
        address: (usd, direct_inflow[address], float(watched_inflow[address] / usd))
        for address, usd in inflow.items()
    }


def run_exposure_job(spark, payments, listings=(("W", None, None),), **options):
    """Run the job on hourly (payer, payee, amount) payments, with one user named after each payee."""
    hops = [
        (n, *endpoints, None, Decimal(usd), at(n))
        for n, (*endpoints, usd) in enumerate(payments)
    ]
    watchlist = [
        (n, address, None, *period) for n, (address, *period) in enumerate(listings)
    ]
    accounts = {(payee, None, None, payee) for _, payee, _ in payments}
    result_df = exposure.watched_funds_share(
        make_df(spark, hops, "chain_hops"),
        make_df(spark, watchlist, "watched_addresses"),
        make_df(spark, accounts, "accounts"),
        **options,
    )
    return {user: tuple(metrics) for user, *metrics in result_df.collect()}


def compute_expected_exposure(payments):
    return compute_reference_exposure(
        (payer, payee, Decimal(usd), payer == "W") for payer, payee, usd in payments
    )


def assert_exposure_close(actual, expected, tolerance=0.0005):
    assert actual.keys() == expected.keys()
    for user, (inflow, direct_inflow, share) in expected.items():
        assert actual[user][:2] == (inflow, direct_inflow)
        assert share - tolerance - 1e-9 <= actual[user][2] <= share * (1 + 1e-9)


def test_exposure_matches_sequential_replay(spark, data_dir):
    by_address = compute_reference_exposure(
        hop.values() for hop in run_duckdb_query(data_dir, ORDERED_HOPS_SQL).to_pylist()
    )
    expected = {
        account["user_id"]: by_address[account["deposit_address"]]
        for account in run_duckdb_query(data_dir, "FROM accounts").to_pylist()
        if account["deposit_address"] in by_address
    }
    rows = queries.watched_funds_share(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    assert_exposure_close({user: tuple(metrics) for user, *metrics in rows}, expected)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.watched_funds_share(spark, empty_dir).isEmpty()


def test_handles_mixed_funds_shortfalls_and_listing_periods(spark):
    payments = [
        ("W", "early", 10),
        ("W", "mixer", 100),
        ("clean", "mixer", 300),
        ("mixer", "quarter", 200),
        ("mixer", "short", 500),
        ("clean", "mixer", 100),
        ("clean", "mixer", 100),
        ("mixer", "afresh", 50),
        ("W", "late", 10),
    ]
    actual = run_exposure_job(
        spark, payments, [("W", at(1), at(8)), ("W", at(1), at(2))]
    )
    assert actual == {
        "early": (10, 0, 0),
        "mixer": (600, 100, pytest.approx(1 / 6)),
        "quarter": (200, 0, pytest.approx(0.25)),
        "short": (500, 0, pytest.approx(0.1)),
        "afresh": (50, 0, 0),
        "late": (10, 0, 0),
    }


def test_long_chain_converges_in_few_iterations(spark):
    payments = [
        ("W", "0", 1000),
        *((str(n), str(n + 1), 1001 + n) for n in range(1000)),
    ]
    with kept_sizes() as checkpoint_sizes:
        actual = run_exposure_job(spark, payments)
    assert actual["1000"] == (2000, 0, pytest.approx(0.5))
    assert len(checkpoint_sizes) < 20


@pytest.mark.usefixtures("split_busy_keys")
def test_exposure_is_exact_for_high_turnover_hub(spark):
    rng, payments = random.Random(0), []
    for n in range(300):
        watched_usd = rng.randint(1, 10**6)
        clean_usd = rng.randint(1, 10**6)
        payments += [("W", "hub", watched_usd), ("clean", "hub", clean_usd)]
        payments.append(("hub", str(n), watched_usd + clean_usd - 1))
    assert_exposure_close(
        run_exposure_job(spark, payments, tolerance=0),
        compute_expected_exposure(payments),
        tolerance=0,
    )


def test_only_watchlist_is_broadcast(spark, sample_dir, monkeypatch, capsys):
    original_call = IterationCheckpointer.__call__
    monkeypatch.setattr(
        IterationCheckpointer,
        "__call__",
        lambda self, df: df.explain() or original_call(self, df),
    )
    queries.watched_funds_share(spark, sample_dir).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert len(joins) > 5
    assert all("listed_at" in join for join in joins if "Broadcast" in join)
