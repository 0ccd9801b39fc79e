"""Measure rule overlap and backtest rules and risk scores against analyst verdicts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import HAS_USER, named_exprs, safe_divide
from ledgersift.rules.catalog import RULE_CODES
from ledgersift.rules.scoring import accumulate_score_counts, with_risk_score


def get_user_verdicts(case_reviews: DataFrame) -> DataFrame:
    """Return one row per user with a verdict; ``confirmed`` is true if any was suspicious."""
    decided_reviews = case_reviews.where("suspicious IS NOT NULL")
    return decided_reviews.groupBy("user_id").agg(
        *named_exprs(confirmed="bool_or(suspicious)")
    )


def pivot_fired_rules(
    alerts: DataFrame, rule_codes: Sequence[str] = RULE_CODES
) -> DataFrame:
    """Pivot alerts to one row per flagged user, with a boolean column per rule code."""
    return alerts.groupBy("user_id").agg(
        *named_exprs(**{code: f"bool_or(rule = '{code}')" for code in rule_codes})
    )


def rule_overlap(
    alerts: DataFrame, rule_codes: Sequence[str] = RULE_CODES
) -> DataFrame:
    """Compute the Jaccard similarity of the users flagged by each pair of rules."""
    pair_exprs = [
        f"'{a}', '{b}', count_if({a}), count_if({b}), count_if({a} AND {b})"
        for a, b in combinations(sorted(rule_codes), 2)
    ]
    user_flags = pivot_fired_rules(alerts, rule_codes)
    overlap = _aggregate_and_unpivot(
        user_flags, pair_exprs, "rule_a, rule_b, users_a, users_b, users_both"
    )
    union_size = "users_a + users_b - users_both"
    return overlap.select(
        "*", *named_exprs(jaccard=safe_divide("users_both", union_size))
    )


def rule_backtest(
    alerts: DataFrame, case_reviews: DataFrame, rule_codes: Sequence[str] = RULE_CODES
) -> DataFrame:
    """Compute each rule's hit rate (precision), recall and confirmed cases no other rule flags."""
    user_flags = pivot_fired_rules(alerts, rule_codes).join(
        get_user_verdicts(case_reviews), "user_id", "full"
    )
    n_fired = " + ".join(f"int({code})" for code in rule_codes)
    count_exprs = [
        f"""'{code}', count_if({code}), count_if({code} AND confirmed IS NOT NULL),
            count_if({code} AND confirmed), count_if({code} AND confirmed AND n_fired = 1),
            count_if(confirmed)""" for code in rule_codes
    ]
    rule_counts = _aggregate_and_unpivot(
        user_flags.select("*", *named_exprs(n_fired=n_fired)),
        count_exprs,
        "rule, n_users, n_reviewed, n_confirmed, n_only_rule, all_confirmed",
    )
    return _with_rates(rule_counts, "all_confirmed").drop("all_confirmed")


def score_cutoff_curve(
    transactions: DataFrame, alerts: DataFrame, case_reviews: DataFrame
) -> DataFrame:
    """Compute review volume, hit rate and recall for users at or above each observed score."""
    scored_users = with_risk_score(
        transactions.where(HAS_USER).select("user_id").distinct(), alerts
    )
    histogram = (
        scored_users.join(get_user_verdicts(case_reviews), "user_id", "left")
        .groupBy("risk_score")
        .agg(
            *named_exprs(
                users="count(*)",
                reviewed="count(confirmed)",
                cases="count_if(confirmed)",
            )
        )
    )
    cumulative_counts = accumulate_score_counts(
        histogram, n_users="users", n_reviewed="reviewed", n_confirmed="cases"
    )
    cutoff_counts = cumulative_counts.selectExpr(
        "risk_score AS cutoff", "n_users", "n_reviewed", "n_confirmed"
    )
    return _with_rates(cutoff_counts, "max(n_confirmed) OVER ()")


def _aggregate_and_unpivot(
    df: DataFrame, row_exprs: list[str], output_cols: str
) -> DataFrame:
    """Compute global aggregates in a single pass and unpivot to one row per ``row_exprs`` entry."""
    return df.selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({output_cols})"
    )


def _with_rates(counts: DataFrame, total_confirmed_expr: str) -> DataFrame:
    return counts.select(
        "*",
        *named_exprs(
            hit_rate=safe_divide("n_confirmed", "n_reviewed"),
            recall=safe_divide("n_confirmed", total_confirmed_expr),
        ),
    )
