"""Evaluate candidate threshold sets on the full history without screening it once per set.

The expensive metrics do not depend on the limits: daily counts and payer counts are computed once,
and outflow once per distinct window length. Each set is then only a filter on those metrics.
"""

from collections.abc import Iterable, Iterator, Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.functions.expressions import HAS_USER, named_exprs, quote_literal
from ledgersift.operators.joins import union_all
from ledgersift.operators.lanes import KeyStrategy, apply_per_key
from ledgersift.operators.lineage import IterationCheckpointer
from ledgersift.rules import catalog, features, findings
from ledgersift.rules.thresholds import (
    DEFAULT_THRESHOLDS,
    LIMIT_NAMES,
    Thresholds,
    filter_valid_threshold_sets,
)

SETS_PER_PASS = 32
ALERT_VOLUME_SCHEMA = """set_name string, rule string, n_alerts bigint, n_users bigint,
    users_gained bigint, users_lost bigint"""

# Per rule, the predicate that a metrics row must satisfy to count towards an alert.
RULE_CONDITIONS = {
    catalog.LARGE_TRANSACTION: findings.IS_LARGE,
    catalog.STRUCTURING: findings.IS_IN_BAND,
    catalog.RAPID_FIRE: findings.EXCEEDS_DAILY_LIMIT,
    catalog.HIGH_VELOCITY: findings.IS_VELOCITY_BREACH,
    catalog.SHARED_ADDRESS: findings.IS_SHARED,
    catalog.PASS_THROUGH: findings.IS_FORWARDED,
}

# Threshold sets by name. The baseline is included under the key None.
CandidateThresholds = Mapping[str | None, Thresholds]


def iter_threshold_sets(threshold_sets: DataFrame) -> Iterator[tuple[str, Thresholds]]:
    """Yield the valid threshold sets in name order, fetching ``SETS_PER_PASS`` rows at a time."""
    remaining = valid_sets = filter_valid_threshold_sets(threshold_sets)
    while rows := remaining.orderBy("set_name").take(SETS_PER_PASS):
        for row in rows:
            yield row.set_name, Thresholds(**{name: row[name] for name in LIMIT_NAMES})
        remaining = valid_sets.where(F.col("set_name") > rows[-1].set_name)


def threshold_sweep(
    transactions: DataFrame,
    candidates: Iterable[tuple[str, Thresholds]],
    baseline: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return alert volume and users gained and lost relative to ``baseline``, per set and rule."""
    volumes = transactions.sparkSession.range(0).to(
        StructType.fromDDL(ALERT_VOLUME_SCHEMA)
    )
    checkpoint = IterationCheckpointer()
    for batch in batched(candidates, SETS_PER_PASS):
        volumes = checkpoint(
            volumes.union(
                _compare_to_baseline(transactions, {None: baseline, **dict(batch)})
            )
        )
    return volumes


def _compare_to_baseline(
    transactions: DataFrame, candidates: CandidateThresholds
) -> DataFrame:
    set_indices = range(len(candidates))
    user_alert_counts = (
        _find_rule_hits(transactions, candidates)
        .groupBy("rule", "user_id")
        .agg(*named_exprs(**{f"n{i}": f"count_if(set_no = {i})" for i in set_indices}))
    )
    # Zero-count placeholder rows keep a rule in the output even if it never fires.
    placeholders = transactions.sparkSession.range(1).selectExpr(
        f"explode(array{catalog.RULE_CODES}) AS rule",
        *(f"0L AS n{i}" for i in set_indices),
    )
    stack_args = ", ".join(
        f"{'CAST(NULL AS STRING)' if name is None else quote_literal(name)}, n{i}"
        for i, name in enumerate(candidates)
    )
    return (
        union_all([user_alert_counts, placeholders])
        .selectExpr(
            "rule",
            "n0 AS usual",
            f"stack({len(candidates)}, {stack_args}) AS (set_name, n)",
        )
        .where("set_name IS NOT NULL")
        .groupBy("set_name", "rule")
        .agg(
            *named_exprs(
                n_alerts="sum(n)",
                n_users="count_if(n > 0)",
                users_gained="count_if(n > 0 AND usual = 0)",
                users_lost="count_if(n = 0 AND usual > 0)",
            )
        )
    )


def _find_rule_hits(
    transactions: DataFrame, candidates: CandidateThresholds
) -> DataFrame:
    """Return one row of ``set_no``, ``rule`` and ``user_id`` per alert that a set would raise."""
    amount_filter = f"{HAS_USER} AND amount_usd >= {_min_limit_sql(candidates, 'large_amount', 'band_low')}"
    large_transactions = transactions.where(amount_filter)
    window_metrics = _compute_window_metrics(transactions, candidates)
    daily_counts = features.count_daily_withdrawals(transactions)
    days_over_limit = daily_counts.where(
        f"n_withdrawals > {_min_limit_sql(candidates, 'daily_withdrawal_limit')}"
    )
    matches = union_all(
        [
            _explode_matching_rules(
                large_transactions,
                candidates,
                catalog.LARGE_TRANSACTION,
                catalog.STRUCTURING,
            ),
            _explode_matching_rules(days_over_limit, candidates, catalog.RAPID_FIRE),
            _explode_matching_rules(
                window_metrics, candidates, catalog.HIGH_VELOCITY, catalog.PASS_THROUGH
            ),
        ]
    )
    account_hits = (
        matches.groupBy(*matches.columns)
        .count()
        .where(f"rule != '{catalog.STRUCTURING.code}' OR count >= band_min_count")
    )
    payers = features.get_address_payers(transactions)
    shared_payers = payers.where(
        f"n_users >= {_min_limit_sql(candidates, 'shared_min_users')}"
    )
    return union_all(
        [
            account_hits,
            _explode_matching_rules(shared_payers, candidates, catalog.SHARED_ADDRESS),
        ]
    )


def _compute_window_metrics(
    transactions: DataFrame, candidates: CandidateThresholds
) -> DataFrame:
    """Return peak outflow and each material deposit with its ratio, per user and window length."""
    forward_hours = {thresholds.forward_hours for thresholds in candidates.values()}
    all_hours = forward_hours | {
        thresholds.velocity_hours for thresholds in candidates.values()
    }
    window_lengths = f"IF(outgoing, {_array_literal_sql(all_hours)}, {_array_literal_sql(forward_hours)})"

    def aggregate_windows(movements: DataFrame, strategy: KeyStrategy) -> DataFrame:
        movements = findings.prune_movements(movements, strategy)
        exploded = movements.selectExpr(
            "*", f"explode({window_lengths}) AS window_hours"
        )
        return (
            features.window_outflow(
                exploded, strategy, few_ties=findings.has_few_ties(movements, strategy)
            )
            .withColumn("amount_usd", F.expr("IF(outgoing, NULL, amount_usd)"))
            .groupBy("user_id", "window_hours", "outgoing", "amount_usd", "ratio")
            .agg(*named_exprs(window_usd="max(window_usd)"))
        )

    min_limits = {
        name: _min_limit_sql(candidates, name)
        for name in ("velocity_amount", "forward_min_deposit")
    }
    movements = features.select_movements(
        transactions.select("*", *named_exprs(**min_limits)), ["velocity_amount"]
    )
    return apply_per_key(movements, "user_id", aggregate_windows)


def _explode_matching_rules(
    metrics: DataFrame, candidates: CandidateThresholds, *rules: catalog.Rule
) -> DataFrame:
    """Explode each row of ``metrics`` into one row per matching threshold set and rule."""
    limit_exprs = {
        name: f"array({', '.join(thresholds.as_sql()[name] for thresholds in candidates.values())})[set_no]"
        for name in LIMIT_NAMES
    }
    matched_codes = ", ".join(
        f"IF({RULE_CONDITIONS[rule]}, '{rule.code}', NULL)" for rule in rules
    )
    return (
        metrics.selectExpr(
            "*", f"explode(sequence(0, {len(candidates) - 1})) AS set_no"
        )
        .select("*", *named_exprs(**limit_exprs))
        .selectExpr(
            "set_no",
            "user_id",
            "band_min_count",
            f"explode(array({matched_codes})) AS rule",
        )
        .where("rule IS NOT NULL")
    )


def _min_limit_sql(candidates: CandidateThresholds, *limit_names: str) -> str:
    return str(
        min(
            getattr(thresholds, name)
            for thresholds in candidates.values()
            for name in limit_names
        )
    )


def _array_literal_sql(values: set[int]) -> str:
    return f"array({', '.join(map(str, sorted(values)))})"
