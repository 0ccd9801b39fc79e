"""Detect bursts of activity by a single user, or by many users paying the same address."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import (
    DAY,
    IS_TRANSFER,
    HAS_USER_AND_TS,
    named_exprs,
    sum_amount,
)
from ledgersift.operators.lanes import KeyStrategy, apply_per_key
from ledgersift.operators.timeline import add_rolling_sum
from ledgersift.rules.features import filter_payments, filter_timed_withdrawals
from ledgersift.rules.findings import IS_IN_BAND
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds, with_limits

ONE_DAY = "INTERVAL 24 HOURS"


def detect_rolling_rapid_fire(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find users who exceed the daily withdrawal limit in any rolling 24-hour window."""
    limit = thresholds.daily_withdrawal_limit

    def find_peak_windows(df: DataFrame, strategy: KeyStrategy) -> DataFrame:
        ts_counts = df.groupBy("user_id", "ts").count()
        rolling_counts = add_rolling_sum(
            ts_counts,
            strategy,
            ["user_id"],
            at="ts",
            value="count",
            span=ONE_DAY,
            name="n",
            few_ties=True,
        )
        daily_peaks = rolling_counts.groupBy("user_id", *named_exprs(day=DAY)).agg(
            *named_exprs(n_that_day="sum(count)", peak="min(struct(-n AS rank, ts))")
        )
        return daily_peaks.groupBy("user_id").agg(
            *named_exprs(
                peak_withdrawals="-min(peak).rank",
                peak_at="min(peak).ts",
                missed_by_daily_rule=f"max(n_that_day) <= {limit}",
            )
        )

    withdrawals = filter_timed_withdrawals(transactions).select("user_id", "ts")
    return apply_per_key(withdrawals, "user_id", find_peak_windows).where(
        f"peak_withdrawals > {limit}"
    )


def detect_split_transfers(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find days when a user's sub-threshold transfers in one direction total a reportable amount."""
    below_threshold = with_limits(transactions, thresholds).where(
        f"{HAS_USER_AND_TS} AND {IS_TRANSFER} AND amount_usd > 0 AND amount_usd < large_amount"
    )
    daily_totals = below_threshold.groupBy(
        "user_id", *named_exprs(day=DAY), "direction", "large_amount"
    ).agg(
        *named_exprs(
            n_pieces="count(*)",
            total_usd=sum_amount("amount_usd"),
            largest_usd="max(amount_usd)",
            n_in_band=f"count_if({IS_IN_BAND})",
        )
    )
    return daily_totals.where("total_usd >= large_amount").drop("large_amount")


def detect_shared_address_bursts(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find addresses paid by at least ``shared_min_users`` distinct users within 24 hours.

    The sliding-window distinct count is computed as a running sum. A user is active at an address
    from a day's first payment until 24 hours after that day's last one, or until the user's next
    interval starts. A user's intervals never overlap, so interval starts minus interval ends gives
    the number of distinct active users.
    """

    def find_peak_user_counts(df: DataFrame, strategy: KeyStrategy) -> DataFrame:
        if not strategy.splits_keys:
            # Filter early, since most addresses receive only one or two payments in total.
            df = strategy.totals(df, ["to_address"], n_payments="count(*)")
            df = df.where(f"n_payments >= {thresholds.shared_min_users}")
        intervals = (
            df.groupBy("to_address", "user_id", *named_exprs(day=DAY))
            .agg(*named_exprs(first="min(ts)", last="max(ts)"))
            .selectExpr(
                "*",
                "lead(first) OVER (PARTITION BY to_address, user_id ORDER BY day) AS next",
            )
        )
        events = intervals.selectExpr(
            "to_address",
            "next IS NULL AS is_last_stay",
            f"stack(2, first, 1, least(last + {ONE_DAY}, next), -1) AS (ts, step)",
        )
        active_counts = strategy.running(
            events, ["to_address"], ["ts"], present=("sum", "step")
        )
        starts_by_address = active_counts.where("step = 1").groupBy("to_address")
        return starts_by_address.agg(
            *named_exprs(
                peak_users="max(present)",
                peak_at="min(struct(-present, ts)).ts",
                n_users="count_if(is_last_stay)",
            )
        )

    payments = (
        filter_payments(transactions)
        .where("ts IS NOT NULL")
        .select("to_address", "user_id", "ts")
    )
    address_peaks = apply_per_key(payments, "to_address", find_peak_user_counts)
    return address_peaks.where(f"peak_users >= {thresholds.shared_min_users}")
