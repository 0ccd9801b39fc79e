"""Match withdrawals to the deposits that funded them, without a many-to-many join."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import (
    IS_DEPOSIT,
    IS_TRANSFER,
    HAS_USER_AND_TS,
    hours_interval,
    named_exprs,
    sum_amount,
)
from ledgersift.operators.lanes import KeyStrategy, apply_per_key
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds

USER_KEYS = ["user_id"]
# Withdrawals sort first on ties: a deposit cannot fund a withdrawal with the same timestamp.
LEDGER_ORDER = ["ts", "is_deposit", "tx_id"]


def fifo_fund_matching(transactions: DataFrame) -> DataFrame:
    """Allocate each withdrawal to the remaining balance of the user's earlier deposits, oldest first.

    Any amount the deposits cannot cover stays unmatched and is never allocated to a later deposit.

    Instead of simulating a FIFO queue, running totals map each deposit and withdrawal to an
    interval of the user's cumulative deposited amount. Matches are the overlaps of those
    intervals, and each overlap begins at the start of a deposit or withdrawal interval.
    """

    def match_intervals(df: DataFrame, strategy: KeyStrategy) -> DataFrame:
        interval_struct = "struct(stop, tx_id, ts)"
        overlaps = strategy.running(
            _compute_fifo_intervals(df.distinct(), strategy),
            USER_KEYS,
            ["start", "is_deposit"],
            few_ties=True,
            deposit=("max", f"IF(is_deposit, {interval_struct}, NULL)"),
            withdrawal=("max", f"IF(is_deposit, NULL, {interval_struct})"),
        )
        return overlaps.where(
            "deposit.stop > start AND withdrawal.stop > start"
        ).selectExpr(
            "deposit.tx_id AS deposit_tx_id",
            "withdrawal.tx_id AS withdrawal_tx_id",
            "user_id",
            "CAST(least(deposit.stop, withdrawal.stop) - start AS DECIMAL(18, 2)) AS matched_usd",
            "withdrawal.ts <= deposit.ts + INTERVAL 24 HOURS AS within_24h",
        )

    return apply_per_key(
        _select_fund_movements(transactions).drop("asset"), "user_id", match_intervals
    )


def asset_switching(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Sum withdrawals in each other asset within the forwarding window of each material deposit.

    A withdrawal is attributed only to the user's latest material deposit before it.
    """

    def aggregate_switches(df: DataFrame, strategy: KeyStrategy) -> DataFrame:
        latest_deposit = (
            "max",
            "IF(is_deposit, struct(ts, tx_id, asset, amount_usd), NULL)",
        )
        with_deposit = strategy.running(
            df.distinct(),
            USER_KEYS,
            LEDGER_ORDER,
            few_ties=True,
            deposit=latest_deposit,
        )
        cross_asset_withdrawals = with_deposit.where(
            f"""NOT is_deposit AND asset != deposit.asset
                AND ts <= deposit.ts + {hours_interval(thresholds.forward_hours)}"""
        )
        return cross_asset_withdrawals.groupBy(
            *named_exprs(deposit_tx_id="deposit.tx_id", withdrawal_asset="asset"),
            "user_id",
            *named_exprs(
                deposit_asset="deposit.asset", deposit_usd="deposit.amount_usd"
            ),
        ).agg(*named_exprs(n_withdrawals="count(*)", sent_usd=sum_amount("amount_usd")))

    is_material = f"amount_usd >= {thresholds.as_sql()['forward_min_deposit']}"
    movements = _select_fund_movements(transactions).where(
        f"asset IS NOT NULL AND (NOT is_deposit OR {is_material})"
    )
    return apply_per_key(movements, "user_id", aggregate_switches)


def _select_fund_movements(transactions: DataFrame) -> DataFrame:
    transfers = transactions.where(
        f"{HAS_USER_AND_TS} AND {IS_TRANSFER} AND amount_usd > 0"
    )
    return transfers.selectExpr(
        "user_id", "tx_id", "ts", "asset", "amount_usd", f"{IS_DEPOSIT} AS is_deposit"
    )


def _compute_fifo_intervals(movements: DataFrame, strategy: KeyStrategy) -> DataFrame:
    """Compute ``start`` and ``stop`` for each deposit and the covered part of each withdrawal."""
    inflow = "IF(is_deposit, amount_usd, 0)"
    outflow = "IF(is_deposit, 0, amount_usd)"
    running_totals = strategy.running(
        movements,
        USER_KEYS,
        LEDGER_ORDER,
        few_ties=True,
        came=("sum", inflow),
        went=("sum", outflow),
    )
    # The unmatched outflow before a row equals the maximum overdraft up to that point.
    overdraft_before = f"(went - {outflow}) - (came - {inflow})"
    running_totals = strategy.running(
        running_totals,
        USER_KEYS,
        LEDGER_ORDER,
        few_ties=True,
        unmatched=("max", overdraft_before),
    )
    end_if_covered = "IF(is_deposit, came, went - unmatched)"
    return running_totals.select(
        *USER_KEYS,
        *LEDGER_ORDER,
        *named_exprs(
            start=f"{end_if_covered} - amount_usd",
            stop=f"least({end_if_covered}, came)",
        ),
    ).where("stop > start")
