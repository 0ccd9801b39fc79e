"""Detect per-user amount outliers, which fixed thresholds miss on small accounts."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import HAS_USER, named_exprs
from ledgersift.operators.lanes import KeyStrategy, apply_per_key
from ledgersift.operators.lineage import materialize


def transfer_outliers(
    transactions: DataFrame, min_history: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Find amounts more than ``mad_threshold`` median absolute deviations above the user's median.

    Users with fewer than ``min_history`` transactions, or with a median absolute deviation (MAD)
    of zero, have no outliers. Medians are exact: the median is stored in half cents and the MAD
    in quarter cents.
    """
    user_keys = ["user_id"]

    def add_median_and_mad(df: DataFrame, strategy: KeyStrategy) -> DataFrame:
        # Materialize hot keys, whose rows are read again for each statistic.
        deduplicated = (
            materialize(df.distinct()) if strategy.splits_keys else df.distinct()
        )
        eligible = (
            strategy.totals(deduplicated, user_keys, history="count(*)")
            .where(f"history >= {min_history}")
            .select("*", *named_exprs(cents="CAST(amount_usd * 100 AS BIGINT)"))
        )
        deviations = strategy.twice_median(
            eligible, user_keys, "cents", "median_halves"
        ).select("*", *named_exprs(distance="abs(2 * cents - median_halves)"))
        return strategy.twice_median(
            deviations, user_keys, "distance", "spread_quarters"
        )

    valid_df = transactions.where(f"{HAS_USER} AND amount_usd > 0")
    with_stats = apply_per_key(
        valid_df.select("tx_id", "user_id", "amount_usd"), "user_id", add_median_and_mad
    )
    excess_quarters = "(4 * cents - 2 * median_halves)"
    return with_stats.where(
        f"spread_quarters > 0 AND {excess_quarters} > {mad_threshold}BD * spread_quarters"
    ).selectExpr(
        "tx_id",
        "user_id",
        "amount_usd",
        "median_halves / 200 AS median_usd",
        "spread_quarters / 400 AS spread_usd",
        f"{excess_quarters} / spread_quarters AS outlier_score",
    )
