"""KPIs and chart data for the monitoring dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import (
    IS_TRANSFER,
    WEEK_START,
    named_exprs,
    quote_literal,
    sum_amount,
)
from ledgersift.operators.joins import skew_join, union_all
from ledgersift.rules.catalog import RULES, Rule
from ledgersift.rules.scoring import WEIGHT, sort_by_risk_score


def kpis(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row with exact counts of transactions, users, alerts and flagged users."""
    combined = union_all(
        [
            transactions.selectExpr("user_id", "false AS is_alert"),
            alerts.selectExpr("user_id", "true AS is_alert"),
        ]
    )
    user_counts = combined.groupBy("user_id", "is_alert").count()
    return user_counts.agg(
        *named_exprs(
            transactions="coalesce(sum(count) FILTER (WHERE NOT is_alert), 0)",
            users="count(user_id) FILTER (WHERE NOT is_alert)",
            alerts="coalesce(sum(count) FILTER (WHERE is_alert), 0)",
            users_flagged="count(user_id) FILTER (WHERE is_alert)",
        )
    )


def alerts_by_rule(alerts: DataFrame) -> DataFrame:
    """Count the alerts of each rule that fired, and rank the rules by descending count."""
    counts = alerts.groupBy("rule").agg(*named_exprs(n_alerts="count(*)"))
    return _add_sort_position(counts, "-n_alerts", "rule").select(
        "rule", "n_alerts", "place"
    )


def rule_summary(alerts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the label, alert count and highest known severity of each rule that fired."""
    when_clauses = " ".join(
        f"WHEN {quote_literal(rule.code)} THEN {quote_literal(rule.label)}"
        for rule in rules
    )
    counts = alerts.groupBy("rule", "severity").count()
    return counts.groupBy("rule").agg(
        *named_exprs(
            label=f"CASE rule {when_clauses} ELSE rule END",
            n_alerts="sum(count)",
            max_severity=f"max_by(severity, nullif({WEIGHT}, 0))",
        )
    )


def top_risk_users(scores: DataFrame, n: int = 8) -> DataFrame:
    """Return the top ``n`` scores with their rank as ``place``, breaking ties by ascending user id."""
    top_scores = sort_by_risk_score(scores).limit(n)
    return _add_sort_position(top_scores, "-risk_score", "user_id").select(
        "place", *scores.columns
    )


def flagged_volume_rollup(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Roll up total and flagged-user volume by week, direction and asset.

    ``depth`` is the number of those dimensions that a row is grouped by, so 0 is the grand total.
    """
    dimensions = ["week_start", "direction", "asset"]
    user_volumes = (
        transactions.where(f"ts IS NOT NULL AND {IS_TRANSFER}")
        .groupBy(*named_exprs(week_start=WEEK_START), "direction", "asset", "user_id")
        .agg(*named_exprs(n="count(*)", usd="sum(amount_usd)"))
    )
    flagged_users = (
        alerts.select("user_id").distinct().selectExpr("user_id", "true AS flagged")
    )
    rolled_up = (
        skew_join(user_volumes, flagged_users, ["user_id"], "left")
        .rollup(*dimensions)
        .agg(
            *named_exprs(
                depth=f"{len(dimensions)} - bit_count(grouping_id())",
                n_transfers="sum(n)",
                volume_usd=sum_amount("usd"),
                flagged_users="count(DISTINCT IF(flagged, user_id, NULL))",
                flagged_usd=sum_amount("usd", "flagged"),
            )
        )
    )
    return rolled_up.where("n_transfers > 0").select(
        "depth",
        *dimensions,
        "n_transfers",
        "volume_usd",
        "flagged_users",
        "flagged_usd",
    )


def _add_sort_position(df: DataFrame, *sort_exprs: str) -> DataFrame:
    """Add a 1-based row number, ``place``, ascending by ``sort_exprs``. For small inputs only."""
    sorted_rows_expr = f"array_sort(collect_list(struct(struct({', '.join(sort_exprs)}), struct(*) AS bar)))"
    return df.selectExpr(f"posexplode({sorted_rows_expr}.bar)").selectExpr(
        "col.*", "pos + 1 AS place"
    )
