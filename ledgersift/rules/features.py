"""Typed features underlying the alerts, with no alert threshold applied.

They let an auditor recompute an alert without parsing its text. ``by`` lists additional grouping
columns, such as the week; each group is processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import (
    DAY,
    HAS_USER,
    IS_DEPOSIT,
    IS_WITHDRAWAL,
    HAS_USER_AND_TS,
    cast_total,
    hours_interval,
    named_exprs,
    safe_divide,
)
from ledgersift.operators.lanes import KeyStrategy, apply_per_key
from ledgersift.operators.timeline import add_rolling_sum
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds, with_limits

MOVEMENT_COLUMNS = ["tx_id", "user_id", "ts", "amount_usd"]


def filter_timed_withdrawals(transactions: DataFrame) -> DataFrame:
    """Return withdrawals with a non-null user and timestamp."""
    return transactions.where(f"{IS_WITHDRAWAL} AND {HAS_USER_AND_TS}")


def filter_payments(transactions: DataFrame) -> DataFrame:
    """Return withdrawals with a non-null user and destination."""
    return transactions.where(
        f"{IS_WITHDRAWAL} AND {HAS_USER} AND to_address IS NOT NULL"
    )


def count_daily_withdrawals(
    transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count each user's withdrawals per calendar ``day`` as ``n_withdrawals``."""
    grouped = filter_timed_withdrawals(transactions).groupBy(
        *by, "user_id", *named_exprs(day=DAY)
    )
    return grouped.agg(*named_exprs(n_withdrawals="count(*)"))


def compute_address_fan_in(transactions: DataFrame) -> DataFrame:
    """Count the distinct users who pay each destination as ``n_users``."""
    grouped = filter_payments(transactions).groupBy("to_address")
    return grouped.agg(*named_exprs(n_users="count(DISTINCT user_id)"))


def get_address_payers(
    transactions: DataFrame, by: Sequence[str] = (), extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each destination's distinct payers, with the payer count as ``n_users``.

    ``extra_cols`` lists passthrough columns, each of which must have one value per user.
    """
    address_keys = [*by, "to_address"]
    address_user_pairs = filter_payments(transactions).select(
        *address_keys, "user_id", *extra_cols
    )

    def count_payers(df: DataFrame, lane: KeyStrategy) -> DataFrame:
        return lane.totals(df.distinct(), ["to_address", *by], n_users="count(*)")

    return apply_per_key(address_user_pairs, "to_address", count_payers)


def select_movements(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select withdrawals (``outgoing``) and material deposits from rows with threshold columns."""
    is_material = f"{IS_DEPOSIT} AND amount_usd >= forward_min_deposit"
    return df.where(
        f"{HAS_USER_AND_TS} AND ({IS_WITHDRAWAL} OR {is_material})"
    ).selectExpr(*MOVEMENT_COLUMNS, *extra_cols, f"{IS_WITHDRAWAL} AS outgoing")


def window_outflow(
    moves: DataFrame, lane: KeyStrategy, by: Sequence[str] = (), few_ties: bool = False
) -> DataFrame:
    """Add ``window_usd`` to movements that have a ``window_hours`` column.

    For a withdrawal it is the user's outflow in ``(ts - window, ts]``. For a deposit it is the
    outflow in ``(ts, ts + window]``, which is the same trailing sum evaluated one window later, and
    ``ratio`` is that outflow divided by the deposit amount.
    """
    window_interval = hours_interval("window_hours")
    with_outflow = add_rolling_sum(
        moves,
        lane,
        ["user_id", *by, "window_hours"],
        at=f"IF(outgoing, ts, ts + {window_interval})",
        value="IF(outgoing, amount_usd, NULL)",
        span=window_interval,
        name="_outflow",
        few_ties=few_ties,
    )
    return with_outflow.selectExpr(
        *moves.columns,
        f"{cast_total('_outflow')} AS window_usd",
        f"IF(outgoing, NULL, {safe_divide('coalesce(_outflow, 0)', 'amount_usd')}) AS ratio",
    )


def compute_rolling_outflow(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the user's outflow over the trailing velocity window for each withdrawal."""
    withdrawals = select_movements(with_limits(transactions, thresholds)).where(
        "outgoing"
    )
    windows = _compute_window_outflows(withdrawals, thresholds.velocity_hours)
    return windows.selectExpr(*MOVEMENT_COLUMNS, "window_usd AS outflow_usd")


def compute_deposit_forwarding(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the outflow in the window after each material deposit, and its ratio to the deposit."""
    moves = select_movements(with_limits(transactions, thresholds))
    windows = _compute_window_outflows(moves, thresholds.forward_hours).where(
        "NOT outgoing"
    )
    return windows.selectExpr(*MOVEMENT_COLUMNS, "window_usd AS sent_usd", "ratio")


def _compute_window_outflows(moves: DataFrame, window_hours: int) -> DataFrame:
    with_window_hours = moves.selectExpr("*", f"{window_hours} AS window_hours")
    return apply_per_key(with_window_hours, "user_id", window_outflow)
