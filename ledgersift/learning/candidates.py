"""Learns interpretable threshold rules from analyst verdicts for users no existing rule flags.

Uses sequential covering: each rule is learned on the users that earlier rules do not cover. A rule
is grown greedily by adding the condition whose precision is furthest above the base rate, measured
in standard errors (a z-score).
"""

from functools import partial

from pyspark.sql import DataFrame, Row

from ledgersift.functions.expressions import named_exprs, quote_literal, safe_divide
from ledgersift.operators.lanes import HotKeyStrategy, RegularKeyStrategy

MEASURES = (
    "n_transfers",
    "n_withdrawals",
    "outflow_usd",
    "inflow_usd",
    "max_amount_usd",
    "n_addresses",
    "n_active_days",
)
MAX_RULES, MAX_CONDITIONS = 5, 3
# Each additional condition must raise the z-score by at least MIN_GAIN. Each rule after the first
# needs a z-score of at least MIN_MERIT and a lift over the base rate of at least MIN_LIFT.
MIN_GAIN, MIN_MERIT, MIN_LIFT = 0.5, 4, 2.5

# A rule is a list of ANDed conditions, each with a string ``measure``, ``op`` and ``bound``.
CandidateRule = list[dict[str, str]]


def learn_rules(train_df: DataFrame) -> list[CandidateRule]:
    """Learn rules from ``MEASURES`` and ``label``; each rule beats the base rate on its own."""
    n_users, n_confirmed = train_df.selectExpr("count(*)", "count_if(label)").first()
    rules = []
    find_best = partial(_find_best_condition, n_users=n_users, n_confirmed=n_confirmed)
    while 0 < n_confirmed < n_users and len(rules) < MAX_RULES:
        is_covered = " OR ".join(["false", *map(_rule_to_sql, rules)])
        users = train_df.selectExpr("*", f"({is_covered}) IS NOT true AS is_open")
        if (best := find_best(users)) is None and not rules:
            find_best = partial(find_best, round_bounds=False)
            best = find_best(users)
        rule, previous = [], None
        while best and (previous is None or best.merit >= previous.merit + MIN_GAIN):
            rule.append(
                {"measure": best.measure, "op": best.op, "bound": str(best.bound)}
            )
            previous = best
            matched_df = users.where(_rule_to_sql(rule))
            best = len(rule) < MAX_CONDITIONS and find_best(matched_df)
        if (
            previous is None
            or rules
            and (previous.merit < MIN_MERIT or previous.lift < MIN_LIFT)
        ):
            break
        rules.append(rule)
    return rules


def match_rules(users: DataFrame, rules: list[CandidateRule]) -> DataFrame:
    """Return one row per user and matched rule, with ``rule_no``, ``conditions`` and ``reason``."""
    typed_null = """CAST(NULL AS STRUCT<rule_no: int, reason: string,
        conditions: array<struct<measure: string, op: string, bound: decimal(38, 2)>>>)"""
    match_exprs = [typed_null]
    for rule_no, rule in enumerate(rules, 1):
        reason = " || ' and ' || ".join(
            f"'{cond['measure']} ' || {cond['measure']} || ' {cond['op']} {cond['bound']}'"
            for cond in rule
        )
        conditions = ", ".join(
            f"""struct({quote_literal(cond["measure"])} AS measure, {quote_literal(cond["op"])} AS op,
                CAST({quote_literal(cond["bound"])} AS DECIMAL(38, 2)) AS bound)"""
            for cond in rule
        )
        fields = f"{rule_no} AS rule_no, {reason} AS reason, array({conditions}) AS conditions"
        match_exprs.append(f"IF({_rule_to_sql(rule)}, struct({fields}), NULL)")
    return users.selectExpr(
        "*", f"inline(array_compact(array({', '.join(match_exprs)})))"
    )


def count_rule_matches(matched_df: DataFrame) -> DataFrame:
    """Count ``match_rules`` rows per rule: the total, and reviewed and confirmed per ``cohort``."""
    counts = {"n_users": "count(*)"}
    for cohort in ("train", "test"):
        counts[f"n_{cohort}"] = f"count_if(cohort = '{cohort}')"
        counts[f"{cohort}_confirmed"] = f"count_if(cohort = '{cohort}' AND label)"
    return matched_df.groupBy("rule_no", "conditions").agg(*named_exprs(**counts))


def evaluate_rule_set(test_df: DataFrame, rules: list[CandidateRule]) -> dict:
    """Return the rule set's precision (``hit_rate``), ``recall`` and the base rate (``chance``)."""
    is_hit = f"({' OR '.join(['false', *map(_rule_to_sql, rules)])})"
    true_positives = f"count_if({is_hit} AND label)"
    metrics = named_exprs(
        hit_rate=safe_divide(true_positives, f"count_if({is_hit})"),
        recall=safe_divide(true_positives, "count_if(label)"),
        chance=safe_divide("count_if(label)", "count(*)"),
    )
    return test_df.agg(*metrics).first().asDict()


def _rule_to_sql(rule: CandidateRule) -> str:
    return " AND ".join("{measure} {op} {bound}".format(**cond) for cond in rule)


def _find_best_condition(
    users: DataFrame, n_users: int, n_confirmed: int, round_bounds: bool = True
) -> Row | None:
    """Return the condition with the highest z-score (``merit``), or None if none qualifies.

    With ``round_bounds``, thresholds are truncated to two significant digits, which keeps their
    cardinality low. Otherwise every distinct value is a candidate threshold.
    """
    strategy = RegularKeyStrategy() if round_bounds else HotKeyStrategy()
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS DECIMAL(38, 2))" for name in MEASURES
    )
    digits = "string(floor(greatest(value, 0)))"
    rounded = f"CAST(rpad(left({digits}, 2), length({digits}), '0') AS DECIMAL(38, 2))"
    filters = {
        "n": "true",
        "hits": "label",
        "n_open": "is_open",
        "open_hits": "is_open AND label",
    }
    bins = (
        users.selectExpr(
            "*", f"stack({len(MEASURES)}, {stack_args}) AS (measure, value)"
        )
        .dropna(subset="value")
        .groupBy("measure", *named_exprs(bound=rounded if round_bounds else "value"))
        .agg(
            *named_exprs(
                **{f"at_{name}": f"count_if({expr})" for name, expr in filters.items()}
            )
        )
    )
    running_sums = {f"to_{name}": ("sum", f"at_{name}") for name in filters}
    bins = strategy.running(bins, ["measure"], ["bound"], True, **running_sums)
    bins = strategy.totals(
        bins, ["measure"], **{f"all_{name}": f"sum(at_{name})" for name in filters}
    )
    below = ", ".join(f"to_{name} - at_{name}" for name in filters)
    above = ", ".join(f"all_{name} - to_{name} + at_{name}" for name in filters)
    base_rate = n_confirmed / n_users
    return (
        # With rounding, bin 0 also contains negative values, so 0 is not a valid threshold.
        bins.where("bound > 0" if round_bounds else "true")
        .selectExpr(
            "*", f"stack(2, '<', {below}, '>=', {above}) AS (op, {', '.join(filters)})"
        )
        .where(f"n_open > 0 AND hits * {n_users} > n * {n_confirmed}")
        .selectExpr("*", f"open_hits / n_open / {base_rate}D AS lift")
        .selectExpr(
            "*", f"(lift - 1) * sqrt(n_open * {base_rate / (1 - base_rate)}D) AS merit"
        )
        .orderBy(["merit", "measure", "op", "bound"], ascending=False)
        .first()
    )
