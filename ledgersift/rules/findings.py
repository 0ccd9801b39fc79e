"""Rule detectors, which compute per-account findings as typed columns for the alert templates.

Every detector takes transactions with threshold columns (see ``with_limits``) and grouping columns
``by``, whose groups are processed independently. It passes through the thresholds its rules need.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import (
    HAS_USER,
    epoch_minutes,
    named_exprs,
    sum_amount,
)
from ledgersift.operators.lanes import KeyStrategy, find_hot_keys, apply_per_key
from ledgersift.operators.ranking import top_n_per_group, collect_in_rank_order
from ledgersift.rules.features import (
    get_address_payers,
    count_daily_withdrawals,
    select_movements,
    window_outflow,
)

IS_LARGE = "amount_usd >= large_amount"
IS_IN_BAND = "amount_usd >= band_low AND amount_usd < band_high"
EXCEEDS_DAILY_LIMIT = "n_withdrawals > daily_withdrawal_limit"
IS_SHARED = "n_users >= shared_min_users"
IS_VELOCITY_BREACH = (
    "outgoing AND window_hours = velocity_hours AND window_usd >= velocity_amount"
)
IS_FORWARDED = """NOT outgoing AND window_hours = forward_hours
    AND amount_usd >= forward_min_deposit
    AND ratio BETWEEN forward_ratio_low AND forward_ratio_high"""

BAND_AMOUNTS_SHOWN = 5
# Sorts in the same order as the band transactions: by timestamp (nulls last), then by id.
BAND_ENTRY = (
    "named_struct('undated', ts IS NULL, 'ts', ts, 'tx_id', tx_id, 'usd', amount_usd)"
)

AMOUNT_LIMITS = ["large_amount", "band_low", "band_high", "band_min_count"]
WINDOW_LIMITS = [
    "velocity_amount",
    "velocity_hours",
    "forward_hours",
    "forward_min_deposit",
    "forward_ratio_low",
    "forward_ratio_high",
]

# Each aggregate is the minimum of its candidates, so results from several periods can be merged
# with ``min``. Ties resolve to the earliest. The result is null if no row breaches the threshold.
RAPID_FIRE_DAY = f"""IF({EXCEEDS_DAILY_LIMIT},
    named_struct('rank', -n_withdrawals, 'day', day, 'n', n_withdrawals), NULL)"""
WINDOW_HIGHLIGHTS = {
    "peak": f"""min(named_struct('rank', -window_usd, 'ts', ts, 'usd', window_usd))
        FILTER (WHERE {IS_VELOCITY_BREACH})""",
    "first_breach_at": f"min(ts) FILTER (WHERE {IS_VELOCITY_BREACH})",
    "forwarded": f"""min(named_struct(
            'rank', abs(ratio - 1), 'ts', ts, 'tx_id', tx_id,
            'usd', amount_usd, 'sent_usd', window_usd, 'ratio', ratio
        )) FILTER (WHERE {IS_FORWARDED})""",
    "first_forwarded_at": f"min(ts) FILTER (WHERE {IS_FORWARDED})",
}


def amount_totals(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each user's reportable and structuring-band transfers, in either direction.

    ``first_band`` lists the earliest in-band transfers; Spark prunes it if the alert text is unused.
    """
    account_keys = ["user_id", *by]
    candidates = rows.where(f"{HAS_USER} AND ({IS_LARGE} OR {IS_IN_BAND})")
    totals = candidates.groupBy(*account_keys).agg(
        *named_exprs(
            n_large=f"count_if({IS_LARGE})",
            max_large_usd=f"max(amount_usd) FILTER (WHERE {IS_LARGE})",
            large_usd=f"sum(amount_usd) FILTER (WHERE {IS_LARGE})",
            n_band=f"count_if({IS_IN_BAND})",
            **_limit_passthrough_aggregates(AMOUNT_LIMITS),
        )
    )
    earliest_in_band = (
        top_n_per_group(
            candidates.where(IS_IN_BAND),
            account_keys,
            "ts NULLS LAST, tx_id",
            BAND_AMOUNTS_SHOWN,
        )
        .groupBy(*account_keys)
        .agg(*named_exprs(first_band=collect_in_rank_order(BAND_ENTRY)))
    )
    return totals.join(earliest_in_band, account_keys, "left")


def busiest_days(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the day with the most withdrawals as ``busiest`` for each user over the daily limit."""
    group_cols = [*by, "daily_withdrawal_limit"]
    days_over_limit = count_daily_withdrawals(rows, group_cols).where(
        EXCEEDS_DAILY_LIMIT
    )
    return days_over_limit.groupBy("user_id", *group_cols).agg(
        *named_exprs(busiest=f"min({RAPID_FIRE_DAY})")
    )


def paid_addresses(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each user and destination pair with the destination's distinct payer count."""
    return get_address_payers(rows, by, ["shared_min_users"])


def outflow_windows(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``WINDOW_HIGHLIGHTS`` and total ``outflow_usd`` per user who may trigger a window rule."""

    def aggregate_windows(movements: DataFrame, strategy: KeyStrategy) -> DataFrame:
        windows = compute_rule_windows(
            prune_movements(movements, strategy, by), strategy, by
        )
        total_outflow = sum_amount(
            "amount_usd", "outgoing AND window_hours = velocity_hours"
        )
        return windows.groupBy("user_id", *by).agg(
            *named_exprs(
                **WINDOW_HIGHLIGHTS,
                outflow_usd=total_outflow,
                **_limit_passthrough_aggregates(WINDOW_LIMITS),
            )
        )

    # Detect hot keys before filtering, so that the scan reads only one column.
    hot_keys = find_hot_keys(rows, "user_id")
    return apply_per_key(
        select_movements(rows, [*by, *WINDOW_LIMITS]),
        "user_id",
        aggregate_windows,
        hot_keys,
    )


def compact_movements(movements: DataFrame, strategy: KeyStrategy) -> DataFrame:
    """Pre-aggregate a hot account's same-timestamp withdrawals and deduplicate its deposits.

    This reduces the row count without changing window results. ``n_moves`` is the number of input
    rows that each output row represents.
    """
    if not strategy.splits_keys:
        return movements.selectExpr("*", "1L AS n_moves")
    group_cols = [
        name for name in movements.columns if name not in ("tx_id", "amount_usd")
    ]
    deposit_keys = named_exprs(
        tx_id="IF(outgoing, NULL, tx_id)", usd="IF(outgoing, NULL, amount_usd)"
    )
    return (
        movements.groupBy(*group_cols, *deposit_keys)
        .agg(*named_exprs(sum_usd="sum(amount_usd)", n_moves="count(*)"))
        .selectExpr(
            *group_cols, "tx_id", "coalesce(usd, sum_usd) AS amount_usd", "n_moves"
        )
    )


def prune_movements(
    movements: DataFrame, strategy: KeyStrategy, by: Sequence[str] = ()
) -> DataFrame:
    """Reduce the number of movements without changing the results of the window rules.

    Hot accounts go through ``compact_movements``. Most other accounts have no material deposit and
    a total outflow below the velocity threshold, so they are dropped before computing windows.
    """
    if strategy.splits_keys:
        return compact_movements(movements, strategy).select(*movements.columns)
    with_account_totals = strategy.totals(
        movements,
        ["user_id", *by],
        _all_outgoing="bool_and(outgoing)",
        _volume="sum(greatest(amount_usd, 0))",
    )
    return with_account_totals.where(
        "NOT _all_outgoing OR _volume >= velocity_amount"
    ).select(*movements.columns)


def compute_rule_windows(
    movements: DataFrame, strategy: KeyStrategy, by: Sequence[str] = ()
) -> DataFrame:
    """Compute both rules' windows over compacted movements, only once if their lengths are equal."""
    window_lengths = """IF(outgoing,
        array_distinct(array(velocity_hours, forward_hours)), array(forward_hours))"""
    with_window_hours = movements.selectExpr(
        "*", f"explode({window_lengths}) AS window_hours"
    )
    return window_outflow(
        with_window_hours, strategy, by, has_few_ties(movements, strategy)
    )


def has_few_ties(movements: DataFrame, strategy: KeyStrategy) -> bool:
    """Check that no hot account has deposits skewed into one minute, which compaction cannot fix."""
    if not strategy.splits_keys:
        return True
    user_minute_key = named_exprs(minute=f"xxhash64(user_id, {epoch_minutes('ts')})")
    return not find_hot_keys(
        movements.where("NOT outgoing").select(*user_minute_key), "minute"
    )


def _limit_passthrough_aggregates(limit_cols: Sequence[str]) -> dict[str, str]:
    """Build aggregates that pass through threshold columns, which are constant for each user."""
    return {name: f"max({name})" for name in limit_cols}
