"""Match transfers against an address watchlist. Also serves as an example of a custom rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs, sum_amount
from ledgersift.operators.joins import skew_join
from ledgersift.rules.catalog import Rule
from ledgersift.rules.features import filter_payments

IS_LISTING_ACTIVE = "(listed_at IS NULL OR listed_at <= ts) AND (delisted_at IS NULL OR ts < delisted_at)"


def join_active_listings(
    transfers_df: DataFrame,
    watchlist_df: DataFrame,
    address_col: str,
    how: str = "left_semi",
) -> DataFrame:
    """Join timestamped transfers on ``address_col`` to the listings active at transfer time."""
    joinable_df = transfers_df.where(f"ts IS NOT NULL AND {address_col} IS NOT NULL")
    return skew_join(
        joinable_df,
        watchlist_df.withColumnRenamed("address", address_col),
        [address_col],
        how,
        IS_LISTING_ACTIVE,
    )


def build_watchlist_rule(watchlist_df: DataFrame) -> Rule:
    """Build a rule that raises one alert per user and address paid while it was listed."""

    def aggregate_watchlist_payments(
        df: DataFrame, by: Sequence[str] = ()
    ) -> DataFrame:
        matched_df = join_active_listings(
            filter_payments(df), watchlist_df, "to_address"
        )
        return matched_df.groupBy(*by, "user_id", "to_address").agg(
            *named_exprs(
                n_hits="count(*)", paid_usd=sum_amount("amount_usd"), first_ts="min(ts)"
            )
        )

    return Rule(
        code="WATCHED_ADDRESS",
        label="Watched address",
        severity="CRITICAL",
        find=aggregate_watchlist_payments,
        fires="n_hits > 0",
        detail="{n_hits} withdrawal(s) to an address on the watch list",
        evidence="address {to_address:short} paid {paid_usd:usd}, first at {first_ts:minute}",
        subject="to_address",
    )
