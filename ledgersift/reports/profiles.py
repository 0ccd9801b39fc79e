"""Profiles with one row per user or shared address, as context for investigations."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import (
    DAY,
    HAS_USER,
    IS_DEPOSIT,
    IS_WITHDRAWAL,
    named_exprs,
    sum_amount,
)
from ledgersift.rules.features import filter_payments
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds


def user_activity_profile(transactions: DataFrame, **extra_sums: str) -> DataFrame:
    """Summarise each user's counts, volumes, destinations and active period.

    ``extra_sums`` maps additional output columns to SQL expressions to sum per user in the same pass.
    """
    # Two distinct counts in one aggregation would make Spark shuffle every row three times.
    daily_stats = (
        transactions.where(HAS_USER)
        .groupBy("user_id", *named_exprs(day=DAY))
        .agg(
            *named_exprs(
                n_transfers="count(*)",
                n_withdrawals=f"count_if({IS_WITHDRAWAL})",
                outflow_usd=f"sum(amount_usd) FILTER (WHERE {IS_WITHDRAWAL})",
                inflow_usd=f"sum(amount_usd) FILTER (WHERE {IS_DEPOSIT})",
                max_amount_usd="max(amount_usd)",
                first_ts="min(ts)",
                last_ts="max(ts)",
                **{name: f"sum({expr})" for name, expr in extra_sums.items()},
            )
        )
    )
    destinations = (
        filter_payments(transactions).select("user_id", "to_address").distinct()
    )
    combined = daily_stats.unionByName(destinations, allowMissingColumns=True)
    return combined.groupBy("user_id").agg(
        *named_exprs(
            n_transfers="sum(n_transfers)",
            n_withdrawals="sum(n_withdrawals)",
            outflow_usd=sum_amount("outflow_usd"),
            inflow_usd=sum_amount("inflow_usd"),
            max_amount_usd="max(max_amount_usd)",
            n_addresses="count(to_address)",
            n_active_days="count(day)",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            **{name: f"sum({name})" for name in extra_sums},
        )
    )


def shared_address_profile(
    transactions: DataFrame,
    watchlist: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarise each shared address: payers, volume, active period, top payer and watchlist status."""
    payer_stats = (
        filter_payments(transactions)
        .groupBy("to_address", "user_id")
        .agg(
            *named_exprs(
                n="count(*)",
                usd=sum_amount("amount_usd"),
                first="min(ts)",
                last="max(ts)",
            )
        )
    )
    address_stats = payer_stats.groupBy("to_address").agg(
        *named_exprs(
            n_users="count(*)",
            n_withdrawals="sum(n)",
            total_usd=sum_amount("usd"),
            first_ts="min(first)",
            last_ts="max(last)",
            top_user_id="min(struct(-usd, user_id)).user_id",
            top_user_usd="max(usd)",
        )
    )
    listed_addresses = watchlist.selectExpr(
        "address AS to_address", "true AS watched"
    ).distinct()
    shared_addresses = address_stats.where(f"n_users >= {thresholds.shared_min_users}")
    return shared_addresses.join(listed_addresses, "to_address", "left").fillna(
        {"watched": False}
    )
