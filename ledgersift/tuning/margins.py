"""Near-miss analysis and calibration of thresholds to target alert rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import HAS_USER, cast_total, named_exprs
from ledgersift.operators.joins import union_all
from ledgersift.operators.lanes import KeyStrategy, HotKeyStrategy, apply_per_key
from ledgersift.rules import catalog, features
from ledgersift.rules.findings import compact_movements
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds, with_limits

TARGET_PERCENTS = (1, 2, 5, 10)

# SQL expression for the minimum ``measure`` that triggers each rule.
TRIGGER_THRESHOLDS = {
    catalog.LARGE_TRANSACTION: "large_amount",
    catalog.RAPID_FIRE: "daily_withdrawal_limit + 1",
    catalog.HIGH_VELOCITY: "velocity_amount",
    catalog.SHARED_ADDRESS: "shared_min_users",
}


def compute_volume_peaks(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each user's maximum amount, daily withdrawal count and rolling outflow.

    Returns one row per user and rule, with the maximum in ``measure``.
    """
    valid_transactions = transactions.where(f"{HAS_USER} AND amount_usd IS NOT NULL")
    daily_counts = features.count_daily_withdrawals(transactions)
    outflows = features.select_movements(with_limits(transactions, thresholds)).where(
        "outgoing"
    )

    def compute_outflow_peaks(movements: DataFrame, strategy: KeyStrategy) -> DataFrame:
        compacted = compact_movements(movements, strategy).withColumn(
            "window_hours", F.lit(thresholds.velocity_hours)
        )
        windows = features.window_outflow(compacted, strategy, few_ties=True)
        return _peaks(catalog.HIGH_VELOCITY, windows, "window_usd")

    return union_all(
        [
            _peaks(catalog.LARGE_TRANSACTION, valid_transactions, "amount_usd"),
            _peaks(catalog.RAPID_FIRE, daily_counts, "n_withdrawals"),
            apply_per_key(outflows, "user_id", compute_outflow_peaks),
        ]
    )


def near_miss_users(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    margin_percent: int = 20,
) -> DataFrame:
    """Return users whose ``measure`` is below a rule's threshold by at most ``margin_percent``."""
    shared_address_peaks = _peaks(
        catalog.SHARED_ADDRESS, features.get_address_payers(transactions), "n_users"
    )
    peaks = compute_volume_peaks(transactions, thresholds).unionByName(
        shared_address_peaks
    )
    is_near_miss = " OR ".join(
        f"""rule = '{rule.code}' AND measure < {limit}
            AND measure >= ({limit}) * {100 - margin_percent} * 0.01"""
        for rule, limit in TRIGGER_THRESHOLDS.items()
    )
    return with_limits(peaks, thresholds).where(is_near_miss).select(*peaks.columns)


def threshold_calibration(
    transactions: DataFrame,
    target_percents: Sequence[int] = TARGET_PERCENTS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """For each volume rule, find the lowest peak exceeded by at most each target percent of users.

    The quantiles are exact, computed from a cumulative histogram of the per-user peaks.
    """
    histogram = (
        compute_volume_peaks(transactions, thresholds)
        .groupBy("rule", "measure")
        .count()
    )
    strategy = HotKeyStrategy()
    cumulative_counts = strategy.running(
        histogram, ["rule"], ["measure"], few_ties=True, n_up_to=("sum", "count")
    )
    return (
        strategy.totals(cumulative_counts, ["rule"], n_users="sum(count)")
        .selectExpr(
            "*",
            "n_users - n_up_to AS n_above",
            f"explode(array({', '.join(map(str, target_percents))})) AS target_percent",
        )
        .where("100 * n_above <= target_percent * n_users")
        .groupBy("rule", "target_percent", "n_users")
        .agg(*named_exprs(suggested_limit="min(measure)", users_above="max(n_above)"))
    )


def _peaks(rule: catalog.Rule, df: DataFrame, measure_col: str) -> DataFrame:
    return df.groupBy("user_id").agg(
        *named_exprs(rule=f"'{rule.code}'", measure=cast_total(f"max({measure_col})"))
    )
