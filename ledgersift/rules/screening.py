"""Applies rules to transactions and returns one auditable alert table.

Alerts are not deduplicated: rules never suppress each other, and identical alerts are all kept.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import HAS_USER, named_exprs, quote_literal
from ledgersift.functions.text import render_template
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lanes import salted_join
from ledgersift.operators.lineage import materialize
from ledgersift.rules.catalog import RULES, RuleDetector, Rule
from ledgersift.rules.thresholds import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    filter_valid_threshold_sets,
    with_limits,
)
from ledgersift.session import run_concurrently

ALERT_COLUMNS = ["user_id", "rule", "severity", "detail", "evidence"]
ALERT_SCHEMA = ", ".join(f"{name} string" for name in ALERT_COLUMNS)
# Jobs that store alerts replace them by user and ``subject``, the account or address concerned.
STORED_ALERT_SCHEMA = f"{ALERT_SCHEMA}, subject string"
STORED_ALERT_KEYS = ["user_id", "subject"]
# The only transaction columns that the built-in rules read.
SCREENED_COLUMNS = ["tx_id", "user_id", "direction", "amount_usd", "to_address", "ts"]


def screen(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: Sequence[Rule] = RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the alerts that ``rules`` raise, screening each ``by`` group independently.

    Duplicate rows all count, rows with a null user raise no alerts, and strings are not normalized.
    """
    return generate_alerts(with_limits(transactions, thresholds), rules, by).drop(
        "subject"
    )


def screen_by_account(
    transactions: DataFrame,
    accounts: DataFrame,
    threshold_sets: DataFrame,
    fallback: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Screen each user with the threshold set named in ``accounts``, reported as ``set_name``.

    Users without an account or a valid set get ``fallback`` and a null ``set_name``. An address's
    payers are counted across all users and compared with each payer's own threshold.
    """
    valid_sets = filter_valid_threshold_sets(threshold_sets)
    valid_sets = broadcast_if_small(valid_sets, valid_sets.count())
    assignments = skew_join(
        accounts.select("user_id", "set_name"), valid_sets, ["set_name"], "left_semi"
    )
    with_set_name = salted_join(
        transactions.where(HAS_USER), assignments, "user_id", "left"
    )
    with_set_name = materialize(with_set_name.select(*SCREENED_COLUMNS, "set_name"))
    threshold_exprs = [
        f"coalesce({name}, {sql}) AS {name}" for name, sql in fallback.as_sql().items()
    ]
    with_thresholds = skew_join(
        with_set_name, valid_sets, ["set_name"], "left"
    ).selectExpr(*SCREENED_COLUMNS, *threshold_exprs)
    alerts = generate_alerts(with_thresholds)
    return skew_join(alerts, assignments, ["user_id"], "left").select(
        *ALERT_COLUMNS, "set_name"
    )


def generate_alerts(
    transactions: DataFrame, rules: Sequence[Rule] = RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Screen transactions that already have threshold columns; alerts include ``subject``."""
    codes = [rule.code for rule in rules]
    if not codes or len(set(codes)) < len(codes):
        raise ValueError(
            f"screening needs one or more rules with distinct codes, not {codes}"
        )
    rules_by_detector: dict[RuleDetector, list[Rule]] = defaultdict(list)
    for rule in rules:
        rules_by_detector[rule.find].append(rule)

    def run_detector(detector: RuleDetector) -> DataFrame:
        return explain(detector(transactions, by), rules_by_detector[detector], by)

    # Detectors may eagerly scan for hot keys; those scans are independent, so run them concurrently.
    return union_all(
        run_concurrently(
            transactions.sparkSession,
            *(partial(run_detector, detector) for detector in rules_by_detector),
        )
    )


def explain(
    findings: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Render findings into alerts for the ``rules`` that fire, in a single pass."""
    fired_codes = ", ".join(
        f"IF({rule.fires}, {quote_literal(rule.code)}, NULL)" for rule in rules
    )

    def rule_case_sql(build_expr: Callable[[Rule], str]) -> str:
        cases = " ".join(
            f"WHEN {quote_literal(rule.code)} THEN {build_expr(rule)}" for rule in rules
        )
        return f"CASE rule {cases} END"

    return (
        findings.where(" OR ".join(f"({rule.fires})" for rule in rules))
        .selectExpr("*", f"explode(array({fired_codes})) AS rule")
        .where("rule IS NOT NULL")
        .select(
            *by,
            "user_id",
            "rule",
            *named_exprs(
                severity=rule_case_sql(lambda rule: quote_literal(rule.severity)),
                detail=rule_case_sql(lambda rule: render_template(rule.detail)),
                evidence=rule_case_sql(lambda rule: render_template(rule.evidence)),
                subject=rule_case_sql(lambda rule: subject_key_sql(rule.subject)),
            ),
        )
    )


def subject_key_sql(column: str) -> str:
    """Return the SQL expression for the storage key of alerts about a user or an address."""
    return f"concat('{column}=', {column})"
