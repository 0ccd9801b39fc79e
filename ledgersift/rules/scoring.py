"""Additive risk scoring, where every point is attributable to one alert."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import HAS_USER, named_exprs, quote_literal
from ledgersift.rules.catalog import RULES, SEVERITY_WEIGHTS, Rule

SCORE_SCHEMA = "user_id string, risk_score bigint, n_flags bigint, top_rule string"


def _points_case_sql(column: str, mapping: Mapping[str, int]) -> str:
    cases = " ".join(
        f"WHEN {quote_literal(key)} THEN {value}" for key, value in mapping.items()
    )
    return f"CASE {column} {cases} ELSE 0 END" if mapping else "0"


# SQL expression for an alert's points; an unknown severity scores 0.
WEIGHT = _points_case_sql("severity", SEVERITY_WEIGHTS)


def build_score_aggregates(rules: Sequence[Rule] = RULES) -> list[Column]:
    """Return the aggregates ``risk_score``, ``n_flags`` and ``top_rule`` over a user's alerts.

    ``top_rule`` is the rule of the highest-weighted alert. Ties resolve to the last rule in
    ``rules``; among unlisted rules, they resolve to the last in alphabetical order.
    """
    position = _points_case_sql(
        "rule", {rule.code: index for index, rule in enumerate(rules, 1)}
    )
    top_alert = (
        f"max(named_struct('weight', {WEIGHT}, 'position', {position}, 'rule', rule))"
    )
    return named_exprs(
        risk_score=f"sum({WEIGHT})", n_flags="count(*)", top_rule=f"{top_alert}.rule"
    )


def risk_scores(
    alerts: DataFrame, rules: Sequence[Rule] = RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate any alert table into one row per flagged user, within each group of ``by``."""
    return (
        alerts.where(HAS_USER)
        .groupBy(*by, "user_id")
        .agg(*build_score_aggregates(rules))
    )


def sort_by_risk_score(scores: DataFrame) -> DataFrame:
    """Sort scores in review queue order: descending risk score, then user id."""
    return scores.orderBy(F.desc("risk_score"), "user_id")


def with_risk_score(users: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``risk_score`` to a table with one row per user; users without alerts score 0."""
    scores = risk_scores(alerts).select("user_id", "risk_score")
    return users.join(scores, "user_id", "left").fillna({"risk_score": 0})


def accumulate_score_counts(histogram: DataFrame, **count_cols: str) -> DataFrame:
    """Add cumulative sums of ``count_cols`` to a ``risk_score`` histogram, highest score first.

    This avoids ranking users directly. Producing d distinct scores takes about d * d / 8 alerts, so
    the histogram stays small enough for a single task regardless of the ledger size.
    """
    over_clause = "OVER (ORDER BY risk_score DESC)"
    return histogram.select(
        "*",
        *named_exprs(
            **{
                name: f"sum({column}) {over_clause}"
                for name, column in count_cols.items()
            }
        ),
    )
