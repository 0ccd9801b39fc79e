"""Counterparty reports on withdrawals to other customers and to subsequently watchlisted addresses."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs, sum_amount
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lanes import salted_join
from ledgersift.rules.features import filter_payments
from ledgersift.rules.watchlist import join_active_listings


def customer_transfers(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate each user's withdrawals to other customers' deposit addresses, per address.

    ``n_owners`` is the number of accounts with that address. ``payee_id`` is its owner, or null if
    it has several.
    """
    address_owners = accounts.groupBy(*named_exprs(to_address="deposit_address")).agg(
        *named_exprs(
            payee_id="IF(count(*) = 1, min(user_id), NULL)", n_owners="count(*)"
        )
    )
    payments = salted_join(filter_payments(transactions), address_owners, "to_address")
    return _aggregate_by_counterparty(
        payments.where("NOT user_id <=> payee_id"), "to_address", "payee_id", "n_owners"
    )


def listing_lookback(
    transactions: DataFrame, watchlist: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Aggregate each user's withdrawals to an address in the ``lookback_days`` before its listing.

    The live watchlist check could not have flagged these. Withdrawals that it did flag, because
    another listing was active at the time, are excluded.
    """
    listings = watchlist.selectExpr("address AS to_address", "listed_at")
    lookback_condition = (
        f"ts < listed_at AND ts >= listed_at - INTERVAL {lookback_days} DAYS"
    )
    payments = skew_join(
        filter_payments(transactions),
        listings,
        ["to_address"],
        "left_semi",
        lookback_condition,
    )
    return _aggregate_by_counterparty(
        join_active_listings(payments, watchlist, "to_address", "left_anti"),
        "to_address",
    )


def _aggregate_by_counterparty(
    payments: DataFrame, *counterparty_cols: str
) -> DataFrame:
    deduplicated = payments.select(
        "user_id", *counterparty_cols, "tx_id", "amount_usd", "ts"
    ).distinct()
    return deduplicated.groupBy("user_id", *counterparty_cols).agg(
        *named_exprs(
            n_withdrawals="count(*)",
            total_usd=sum_amount("amount_usd"),
            first_ts="min(ts)",
            last_ts="max(ts)",
        )
    )
