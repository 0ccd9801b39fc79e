"""Small tests with hand-calculated results, to catch bugs that shared SQL could mask.

All test data is synthetic.
"""

import hashlib
import math
from collections import Counter
from decimal import Decimal

import pytest

from ledgersift.cli import jobs
from tests import odd_tables
from tests.helpers import MONDAY, at, deposit, withdrawal

LARGE = "LARGE_TRANSACTION"
SHARED = "SHARED_ADDRESS"
VELOCITY = "HIGH_VELOCITY"


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that collects result rows into a multiset, with doubles rounded."""

    def run_job(name, transfers=(), **tables):
        transfer_rows = [
            {"tx_id": n, "booked_at": MONDAY} | row
            for n, row in enumerate(transfers, 1)
        ]
        input_dir = odd_tables.write(tmp_path, tables | {"transfers": transfer_rows})
        return rows(*jobs()[name](spark, input_dir).collect())

    return run_job


def rows(*records):
    return Counter(
        tuple(round(x, 9) if isinstance(x, float) else x for x in row)
        for row in records
    )


def make_withdrawals_to_address(users, address, start_hour=0):
    return [
        withdrawal(user, 1, at(start_hour + n), address) for n, user in enumerate(users)
    ]


def hops(*hop_specs):
    columns = ("from_address", "to_address", "amount_usd", "ts")
    return [
        dict(zip(columns, (payer, payee, Decimal(usd), at(hour))), hop_id=n)
        for n, (payer, payee, usd, hour) in enumerate(hop_specs)
    ]


def make_reviews(*verdicts):
    return [
        {"review_id": n, "user_id": u, "suspicious": v}
        for n, (u, v) in enumerate(verdicts)
    ]


# A and B trigger LARGE_TRANSACTION, B and C trigger STRUCTURING, D is unflagged: scores 2, 6, 4, 0.
FOUR_USER_TRANSFERS = [
    *(deposit(user, 100_000, at(0)) for user in "AB"),
    *(deposit(user, 95_000, at(1)) for user in "BBCC"),
    deposit("D", 1, at(0)),
]
REVIEW_ROWS = make_reviews(
    ("A", True), ("A", False), ("B", False), ("C", None), ("D", True), ("Z", True)
)


def test_threshold_sweep(run):
    standard_set = odd_tables.generate_tables()["threshold_sets"][0]
    low_set = standard_set | {
        "set_name": "low",
        "large_amount": Decimal(95_000),
        "band_min_count": 3,
    }
    results = run("threshold_sweep", FOUR_USER_TRANSFERS, threshold_sets=[low_set])
    assert results.total() == 6
    assert {row for row in results if any(row[2:])} == {
        ("low", LARGE, 3, 3, 1, 0),
        ("low", "STRUCTURING", 0, 0, 0, 2),
    }


def test_near_miss_users(run):
    transfers = [deposit("IN", 80_000, at(0)), deposit("OUT", "79999.99", at(0))]
    transfers += [withdrawal("FIVE", 160_000, at(hour)) for hour in range(5)]
    transfers += [
        *make_withdrawals_to_address("ABCD", "FOUR"),
        *make_withdrawals_to_address("ABCEF", "FIVE"),
    ]
    assert run("near_miss_users", transfers) == rows(
        ("IN", LARGE, 80_000),
        ("FIVE", "RAPID_FIRE", 5),
        ("FIVE", VELOCITY, 800_000),
        ("D", SHARED, 4),
    )


def test_threshold_calibration(run):
    transfers = [deposit(f"U{usd}", usd, at(0)) for usd in range(1, 26)]
    assert run("threshold_calibration", transfers) == rows(
        (LARGE, 1, 25, 25, 0),
        (LARGE, 2, 25, 25, 0),
        (LARGE, 5, 25, 24, 1),
        (LARGE, 10, 25, 23, 2),
    )


def test_unflagged_review_sample(run):
    user_ids = [f"U{n}" for n in range(51)]
    first, second, *_ = sorted(
        user_ids, key=lambda u: hashlib.sha256(f"review:{u}".encode()).digest()
    )
    transfers = FOUR_USER_TRANSFERS + [deposit(user, 1, at(0)) for user in user_ids]
    accounts = [{"user_id": user, "segment": "trader"} for user in "AD"]
    assert run("unflagged_review_sample", transfers, accounts=accounts) == rows(
        ("D", "trader", 1, 1), (first, "unknown", 51, 1), (second, "unknown", 51, 2)
    )


def test_rule_overlap(run):
    pairs = run("rule_overlap", FOUR_USER_TRANSFERS)
    assert pairs.total() == 15 and pairs >= rows(
        (LARGE, "STRUCTURING", 2, 2, 1, 1 / 3),
        (VELOCITY, LARGE, 0, 2, 0, 0.0),
        (VELOCITY, "RAPID_FIRE", 0, 0, 0, None),
    )


def test_rule_backtest(run):
    results = run("rule_backtest", FOUR_USER_TRANSFERS, case_reviews=REVIEW_ROWS)
    assert results.total() == 6 and results >= rows(
        (LARGE, 2, 2, 1, 1, 0.5, 1 / 3),
        ("STRUCTURING", 2, 1, 0, 0, 0.0, 0.0),
        (SHARED, 0, 0, 0, 0, None, 0.0),
    )


def test_score_cutoff_curve(run):
    assert run(
        "score_cutoff_curve", FOUR_USER_TRANSFERS, case_reviews=REVIEW_ROWS
    ) == rows(
        (6, 1, 1, 0, 0.0, 0.0),
        (4, 2, 1, 0, 0.0, 0.0),
        (2, 3, 2, 1, 0.5, 0.5),
        (0, 4, 3, 2, 2 / 3, 1.0),
    )


def test_amount_drift(run):
    deposit_specs = [("99.99", at(0)), (100, at(days=7)), (100, at(days=21))]
    transfers = [deposit("A", usd, ts, asset="BTC") for usd, ts in deposit_specs]
    # Two bins swap their proportions, 3/8 and 1/8.
    assert run("amount_drift", transfers) == rows(
        ("BTC", at(days=7).date(), 1, 1, math.log(3) / 2)
    )


def test_service_adjusted_scores(run):
    service_users = ["A", "Z", *(f"U{n}" for n in range(23))]
    scores = run(
        "service_adjusted_scores",
        [
            *make_withdrawals_to_address(service_users, "SHOP"),
            *make_withdrawals_to_address("ABCDE", "RING"),
        ],
    )
    assert (
        scores >= rows(("A", 16, 8, 1), ("B", 8, 8, 0), ("Z", 8, 0, 1))
        and scores.total() == 29
    )


def test_alert_transactions(run):
    duplicate = withdrawal("A", 30_000, at(24), tx_id=9)
    outside_window = [
        withdrawal("A", 7, at(0)),
        withdrawal("A", 7, at(24, microseconds=1)),
    ]
    transfers = [
        deposit("A", 60_000, at(0)),
        withdrawal("A", None, at(1)),
        duplicate,
        duplicate,
        *outside_window,
    ]
    assert run("alert_transactions", transfers) == rows(
        ("PASS_THROUGH", 1, "A", 60_000, at(0), 1),
        ("PASS_THROUGH", 2, "A", None, at(1), 1),
        ("PASS_THROUGH", 9, "A", 30_000, at(24), 2),
    )


def test_first_alert_times(run):
    transfers = [
        *make_withdrawals_to_address("ABCDEF", "X"),
        deposit("G", 1_200_000, at(1)),
    ]
    transfers += [withdrawal("G", 200_000, at(hour)) for hour in range(2, 9)]
    transfers += [deposit("H", 90_000, ts) for ts in (None, at(3), at(5), at(9))]
    assert run("first_alert_times", transfers) == rows(
        *((user, SHARED, at(4)) for user in "ABCDE"),
        ("F", SHARED, at(5)),
        ("G", LARGE, at(1)),
        ("G", VELOCITY, at(6)),
        ("G", "RAPID_FIRE", at(7)),
        ("G", "PASS_THROUGH", at(25)),
        ("H", "STRUCTURING", at(5)),
    )


def test_late_row_restatement(run):
    late_booking = {"booked_at": at(days=7)}
    transfers = [
        deposit("MISSED", 100_000, at(0), **late_booking),
        deposit("WRONG", 50_000, at(0)),
    ]
    transfers += [
        withdrawal("WRONG", 50_000, at(1)),
        withdrawal("WRONG", 30_000, at(2), **late_booking),
    ]
    transfers += [
        deposit("REWORDED", 100_000, at(0)),
        deposit("REWORDED", 100_000, at(1), **late_booking),
    ]
    assert run("late_row_restatement", transfers) == rows(
        (MONDAY.date(), "MISSED", LARGE, 0, 1),
        (MONDAY.date(), "WRONG", "PASS_THROUGH", 1, 0),
    )


def test_repeat_row_impact(run):
    duplicates = [
        deposit("A", 95_000, at(0), tx_id=8),
        withdrawal("B", 50_000, at(1), tx_id=9),
    ]
    transfers = [
        deposit("A", 100_000, at(0)),
        deposit("B", 50_000, at(0)),
        *duplicates,
        *duplicates,
    ]
    assert run("repeat_row_impact", transfers) == rows(
        ("A", "STRUCTURING", "spurious", 6, 2), ("B", "PASS_THROUGH", "hidden", 0, 4)
    )


def test_spelling_variant_impact(run):
    transfers = [deposit(user, 95_000, at(0)) for user in ("U1", " u1")]
    transfers += [deposit(user, 100_000, at(0)) for user in ("U2", "u2", "u3")]
    assert run("spelling_variant_impact", transfers) == rows(
        ("U1", "STRUCTURING", 0, 1), ("U2", LARGE, 2, 1)
    )


def test_asset_switching(run):
    transfers = [
        deposit("A", 50_000, at(0), asset="BTC"),
        deposit("A", 60_000, at(5), asset="ETH"),
    ]
    withdrawal_specs = [
        (1, 5, "ETH"),
        (2, 6, "ETH"),
        (4, 7, "BTC"),
        (8, 29, "BTC"),
        (16, 30, "BTC"),
    ]
    transfers += [
        withdrawal("A", usd, at(hour), asset=asset)
        for usd, hour, asset in withdrawal_specs
    ]
    assert run("asset_switching", transfers) == rows(
        (1, "ETH", "A", "BTC", 50_000, 1, 1), (2, "BTC", "A", "ETH", 60_000, 2, 12)
    )


def test_transfer_outliers(run):
    # The median is 5.5 and the median absolute deviation is 2.5, so the outlier threshold is 30.5.
    transfers = [deposit("A", usd, at(0)) for usd in (*range(1, 9), "30.50", 33)]
    assert run("transfer_outliers", transfers) == rows((10, "A", 33, 5.5, 2.5, 11.0))


def test_dormant_reactivations(run):
    transfers = [
        deposit("A", 7, at(0)),
        deposit("B", 7, at(24)),
        deposit("C", 7, at(0)),
    ]
    transfers += [deposit(user, 25_000, at(days=11)) for user in "AABBC"]
    expected_row = ("A", at(days=11).date(), 2, 50_000, 10, 7)
    assert run("dormant_reactivations", transfers) == rows(expected_row)


def test_ring_cores(run):
    # Pruning cascades: G only pays Z, Z has too few users without G, and F only pays X without Z.
    transfers = [
        *make_withdrawals_to_address("ABCDEF", "X"),
        *make_withdrawals_to_address("ABCDE", "Y"),
        *make_withdrawals_to_address("ABCFG", "Z"),
    ]
    assert run("ring_cores", transfers) == rows(
        *((u, address, 2, 5) for u in "ABCDE" for address in "XY")
    )


def test_risk_propagation(run):
    # The score of address X stays at 1, the mean of its users' scores.
    transfers = [
        deposit("A", 100_000, at(0)),
        *make_withdrawals_to_address("AB", "X"),
        *make_withdrawals_to_address("C", "Y"),
    ]
    assert run("risk_propagation", transfers) == rows(("A", 2, 1.5), ("B", 0, 0.5))


def test_customer_transfers(run):
    deposit_addresses = {"A": "HOME", "B": "JOINT", "C": "JOINT", "D": None}
    accounts = [
        {"user_id": user, "deposit_address": address}
        for user, address in deposit_addresses.items()
    ]
    transfers = [
        *make_withdrawals_to_address("DDA", "HOME"),
        *make_withdrawals_to_address("AB", "JOINT"),
        *make_withdrawals_to_address("A", "OUTSIDE"),
    ]
    assert run("customer_transfers", transfers, accounts=accounts) == rows(
        ("D", "HOME", "A", 1, 2, 2, at(0), at(1)),
        ("A", "JOINT", None, 2, 1, 1, at(0), at(0)),
        ("B", "JOINT", None, 2, 1, 1, at(1), at(1)),
    )


def test_listing_lookback(run):
    listings = [{"entry_id": 1, "address": "X", "listed_at": at(days=31)}]
    transfers = [withdrawal("A", 2**day, at(days=day), "X") for day in (0, 1, 3, 31)]
    assert run("listing_lookback", transfers, watched_addresses=listings) == rows(
        ("A", "X", 2, 10, at(days=1), at(days=3))
    )


def test_review_backlog(run):
    transfers = [*FOUR_USER_TRANSFERS, deposit("E", 100_000, None)]
    transfers += [deposit("F", 50_000, at(0)), withdrawal("F", 50_000, at(1))]
    assert run("review_backlog", transfers, case_reviews=REVIEW_ROWS) == rows(
        ("C", 4, "STRUCTURING", at(1), "open"),
        ("E", 2, LARGE, None, "unassigned"),
        ("F", 4, "PASS_THROUGH", at(24), "unassigned"),
    )


def test_risk_scores(run):
    assert run("risk_scores", FOUR_USER_TRANSFERS) == rows(
        ("A", 2, 1, LARGE), ("B", 6, 2, "STRUCTURING"), ("C", 4, 1, "STRUCTURING")
    )


def test_write_results(run):
    assert run("write_results", FOUR_USER_TRANSFERS[:1]) == rows(
        (
            "A",
            LARGE,
            "MEDIUM",
            "1 transaction(s) >= $100,000",
            "max $100,000, total $100,000",
        )
    )


def test_chain_address_screening(run):
    hop_rows = hops(
        ("A", "B", 60_000, 0), ("B", "C", 54_000, 1), ("D", "D", 100_000, 0)
    )
    ((address, rule, _, detail, _),) = run(
        "chain_address_screening", chain_hops=hop_rows + hop_rows
    )
    assert (address, rule) == ("B", "PASS_THROUGH")
    assert detail == "$60,000 deposit forwarded out within 24h ($54,000, 90%)"


def test_relay_chains(run):
    # D forwards only half of the amount it received, so the chain ends at D.
    chain = [
        ("S", "A", 100, 0),
        ("A", "B", 90, 1),
        ("B", "C", 85, 2),
        ("C", "D", 80, 26),
    ]
    hop_rows = hops(*chain, ("A", "PEEL", 10, 1), ("D", "E", 40, 27))
    assert run("relay_chains", chain_hops=hop_rows) == rows(
        ("A", 3, "S", "D", at(0), at(26), 100, 80)
    )


def test_scatter_gather_flows(run):
    # Excluded: the $4 hop arrives too early, and the $80 hop has the same timestamp as its inflow.
    scatter_hops = [
        ("S", "A", 1, 10),
        ("S", "A", 2, 11),
        ("S", "B", 4, 0),
        ("S", "B", 8, 6),
    ]
    gather_hops = [
        ("A", "C", 10, 11),
        ("A", "C", 20, 12),
        ("B", "C", 40, 30),
        ("A", "C", 80, 10),
    ]
    hop_rows = hops(
        *scatter_hops,
        *gather_hops,
        ("A", "S", 1, 12),
        ("B", "S", 1, 12),
        ("A", "D", 1, 12),
    )
    results = run("scatter_gather_flows", chain_hops=hop_rows + hop_rows)
    assert results == rows(("S", "C", 2, 11, 70, at(6), at(30)))


def test_linked_account_screening(run):
    transfers = [
        *make_withdrawals_to_address("AB", "X"),
        *make_withdrawals_to_address("AB", "Y"),
        deposit("C", 100_000, at(0)),
    ]
    transfers += [
        deposit("A", 90_000, at(0)),
        *(deposit("B", usd, at(1)) for usd in (95_000, 100_000)),
    ]
    results = {
        (*row[:2], *row[5:]) for row in run("linked_account_screening", transfers)
    }
    assert results == {("A", "STRUCTURING", 2, 6, True), ("A", LARGE, 2, 6, False)}
