"""Audit reports that trace scores to rules, and alerts to their transactions and trigger times."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import (
    DAY,
    HAS_USER,
    IS_WITHDRAWAL,
    HAS_USER_AND_TS,
    hours_interval,
    named_exprs,
)
from ledgersift.operators.joins import skew_join, union_all
from ledgersift.operators.lanes import salted_join
from ledgersift.operators.lineage import materialize
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.rules import catalog, findings
from ledgersift.rules.features import compute_address_fan_in, filter_payments
from ledgersift.rules.scoring import WEIGHT, accumulate_score_counts
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds, with_limits
from ledgersift.session import run_concurrently

POINT_COLUMNS = {
    catalog.LARGE_TRANSACTION: "large_points",
    catalog.STRUCTURING: "structuring_points",
    catalog.RAPID_FIRE: "rapid_fire_points",
    catalog.HIGH_VELOCITY: "velocity_points",
    catalog.SHARED_ADDRESS: "shared_points",
    catalog.PASS_THROUGH: "pass_through_points",
}

# Per-rule predicate that selects the transactions supporting an alert. Evaluated after joining
# each transaction to the findings for its user or destination address.
EVIDENCE_CONDITIONS = {
    catalog.LARGE_TRANSACTION: findings.IS_LARGE,
    catalog.STRUCTURING: f"{findings.IS_IN_BAND} AND {catalog.STRUCTURING.fires}",
    catalog.RAPID_FIRE: f"{IS_WITHDRAWAL} AND {DAY} = busiest_day",
    catalog.HIGH_VELOCITY: f"""{IS_WITHDRAWAL}
        AND ts > peak_at - {hours_interval("velocity_hours")} AND ts <= peak_at""",
    catalog.SHARED_ADDRESS: f"{IS_WITHDRAWAL} AND {findings.IS_SHARED}",
    catalog.PASS_THROUGH: f"""tx_id = deposit_id OR {IS_WITHDRAWAL}
        AND ts > deposit_at AND ts <= deposit_at + {hours_interval("forward_hours")}""",
}


def compute_score_breakdown(alerts: DataFrame) -> DataFrame:
    """Break each risk score down into points per rule and rank the scores; ties share a rank."""
    point_exprs = {
        column: f"sum(IF(rule = '{rule.code}', {WEIGHT}, 0))"
        for rule, column in POINT_COLUMNS.items()
    }
    scores = materialize(
        alerts.groupBy("user_id").agg(
            *named_exprs(**point_exprs, risk_score=f"sum({WEIGHT})")
        )
    )
    histogram = scores.groupBy("risk_score").count()
    ranks = accumulate_score_counts(histogram, n_users="count").selectExpr(
        "risk_score", "n_users - count + 1 AS score_rank"
    )
    return skew_join(scores, ranks, ["risk_score"])


def alert_transactions(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the transactions supporting each alert; ``n_rows`` counts their input occurrences."""
    df = with_limits(transactions.where(HAS_USER), thresholds)
    shared_addresses = compute_address_fan_in(df).where(
        f"n_users >= {thresholds.shared_min_users}"
    )
    user_findings, shared_addresses = run_concurrently(
        df.sparkSession,
        lambda: materialize(_get_reported_findings(df)),
        partial(materialize, shared_addresses),
    )

    def select_evidence(
        candidates: DataFrame, rules: Sequence[catalog.Rule]
    ) -> DataFrame:
        rule_code_exprs = ", ".join(
            f"IF({EVIDENCE_CONDITIONS[rule]}, '{rule.code}', NULL)" for rule in rules
        )
        return candidates.selectExpr(
            f"explode(array({rule_code_exprs})) AS rule",
            "tx_id",
            "user_id",
            "amount_usd",
            "ts",
        ).where("rule IS NOT NULL")

    evidence = union_all(
        [
            select_evidence(
                salted_join(df, user_findings, "user_id", "left"), catalog.ACCOUNT_RULES
            ),
            select_evidence(
                salted_join(filter_payments(df), shared_addresses, "to_address"),
                [catalog.SHARED_ADDRESS],
            ),
        ]
    )
    return evidence.groupBy(*evidence.columns).agg(*named_exprs(n_rows="count(*)"))


def first_alert_times(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Return ``triggered_at``, the time at which each user first met each rule's condition.

    A pass-through triggers only when its window closes, since further withdrawals can occur until
    then. Pass ``windows`` to reuse precomputed ``outflow_windows`` for the same transactions.
    """
    df = with_limits(transactions.where(HAS_USER_AND_TS), thresholds)
    in_band_df = df.where(findings.IS_IN_BAND)
    withdrawals = df.where(IS_WITHDRAWAL).select("user_id", "ts", *named_exprs(day=DAY))
    triggers_by_rule = {
        catalog.LARGE_TRANSACTION: df.where(findings.IS_LARGE),
        catalog.STRUCTURING: _get_nth_by_time(
            in_band_df, ["user_id"], thresholds.band_min_count
        ),
        catalog.RAPID_FIRE: _get_nth_by_time(
            withdrawals, ["user_id", "day"], thresholds.daily_withdrawal_limit + 1
        ),
        catalog.SHARED_ADDRESS: _get_shared_address_alert_times(
            df, thresholds.shared_min_users
        ),
    }
    windows = findings.outflow_windows(df) if windows is None else windows
    window_triggers = windows.selectExpr(
        "user_id",
        f"""stack(2, '{catalog.HIGH_VELOCITY.code}', first_breach_at,
            '{catalog.PASS_THROUGH.code}', first_forwarded_at + {hours_interval("forward_hours")}
        ) AS (rule, ts)""",
    )
    labelled_triggers = [
        triggers.selectExpr("user_id", f"'{rule.code}' AS rule", "ts")
        for rule, triggers in triggers_by_rule.items()
    ]
    all_triggers = union_all(
        [*labelled_triggers, window_triggers.where("ts IS NOT NULL")]
    )
    return all_triggers.groupBy("user_id", "rule").agg(
        *named_exprs(triggered_at="min(ts)")
    )


def _get_reported_findings(transactions: DataFrame) -> DataFrame:
    """Return the band count, busiest day, peak window and deposit reported in each user's alerts."""
    reported_findings = union_all(
        [
            findings.amount_totals(transactions)
            .where(catalog.STRUCTURING.fires)
            .select("user_id", "n_band"),
            findings.busiest_days(transactions).selectExpr(
                "user_id", "busiest.day AS busiest_day"
            ),
            findings.outflow_windows(transactions)
            .where(f"{catalog.HIGH_VELOCITY.fires} OR {catalog.PASS_THROUGH.fires}")
            .select(
                "user_id",
                *named_exprs(
                    peak_at="peak.ts",
                    deposit_id="forwarded.tx_id",
                    deposit_at="forwarded.ts",
                ),
            ),
        ]
    )
    agg_exprs = {
        name: f"max({name})" for name in reported_findings.drop("user_id").columns
    }
    return reported_findings.groupBy("user_id").agg(*named_exprs(**agg_exprs))


def _get_nth_by_time(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    return top_n_per_group(df, keys, "ts", n).where(f"place = {n}")


def _get_shared_address_alert_times(
    transactions: DataFrame, min_users: int
) -> DataFrame:
    """Return the later of each user's first payment to an address and the time it became shared."""
    first_payments = (
        filter_payments(transactions)
        .groupBy("to_address", "user_id")
        .agg(*named_exprs(ts="min(ts)"))
    )
    shared_since = _get_nth_by_time(
        first_payments, ["to_address"], min_users
    ).selectExpr("to_address", "ts AS shared_at")
    return skew_join(first_payments, shared_since, ["to_address"]).selectExpr(
        "user_id", "greatest(ts, shared_at) AS ts"
    )
