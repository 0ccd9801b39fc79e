"""Estimates each rule's predictive weight from analyst verdicts."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from ledgersift.functions.expressions import quote_literal
from ledgersift.rules.catalog import RULE_CODES
from ledgersift.tuning.backtest import pivot_fired_rules, get_user_verdicts

TERM_SCHEMA = "struct<term: string, odds_factor: double, n_examples: bigint>"


def learned_rule_weights(
    alerts: DataFrame, case_reviews: DataFrame, rule_codes: Sequence[str] = RULE_CODES
) -> DataFrame:
    """Estimate each rule's odds ratio for a confirmed case.

    Fits a logistic regression with a unit L2 penalty on all terms except the intercept. Features
    are binary, so any number of reviewed users aggregates to one count per feature pattern and
    label: at most 128 rows are collected for six rules. The result is empty unless both classes
    are present.
    """
    pattern_counts = (
        get_user_verdicts(case_reviews)
        .join(pivot_fired_rules(alerts, rule_codes), "user_id", "left")
        .fillna(False)
        .groupBy(*rule_codes, "confirmed")
        .count()
        .collect()
    )
    terms = []
    if {row.confirmed for row in pattern_counts} == {False, True}:
        table = np.array(sorted(pattern_counts), dtype=float)
        design = np.column_stack([table[:, :-2], np.ones(len(table))])
        labels, counts = table[:, -2], table[:, -1]
        odds_ratios = np.exp(_fit_ridge_logistic(design, labels, counts))
        terms = zip([*rule_codes, "INTERCEPT"], odds_ratios, counts @ design)
    rows = ", ".join(
        f"({quote_literal(term)}, {ratio}D, {count:.0f}L)"
        for term, ratio, count in terms
    )
    return alerts.sparkSession.sql(
        f"SELECT inline(CAST(array({rows}) AS array<{TERM_SCHEMA}>))"
    )


def _fit_ridge_logistic(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Minimise the penalised log loss by damped Newton steps; the last column is the intercept."""
    penalty = np.diag([*np.ones(design.shape[1] - 1), 0.0])
    coefficients = np.zeros(design.shape[1])
    while True:
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (counts * (probs - labels)) + penalty @ coefficients
        hessian = design.T * (counts * probs * (1 - probs)) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(design @ step).max()
        if max_logit_change < 1e-6:
            return coefficients - step
        # Damp the step so that no logit changes by more than 1, which guarantees a lower loss.
        coefficients -= step / max(1.0, max_logit_change)
