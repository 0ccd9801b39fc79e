"""Risk scores adjusted to exclude payments to popular services."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.rules.catalog import ACCOUNT_RULES, SHARED_ADDRESS
from ledgersift.rules.scoring import WEIGHT
from ledgersift.rules.screening import screen
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds


def service_adjusted_scores(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_service_users: int = 25,
) -> DataFrame:
    """Rescore flagged users, excluding shared addresses with at least ``min_service_users`` payers.

    Such an address is more likely a merchant or an exchange than a laundering ring, and its alerts
    can dominate all others. Users whose ``adjusted_score`` is 0 would leave the review queue.
    """
    is_shared = SHARED_ADDRESS.fires
    ring_rule = replace(
        SHARED_ADDRESS, fires=f"{is_shared} AND n_users < {min_service_users}"
    )
    service_rule = replace(
        ring_rule,
        code="SERVICE",
        fires=f"{is_shared} AND n_users >= {min_service_users}",
    )
    alerts = screen(transactions, thresholds, [*ACCOUNT_RULES, ring_rule, service_rule])
    return alerts.groupBy("user_id").agg(
        *named_exprs(
            risk_score=f"sum({WEIGHT})",
            adjusted_score=f"sum(IF(rule = '{service_rule.code}', 0, {WEIGHT}))",
            n_services=f"count_if(rule = '{service_rule.code}')",
        )
    )
