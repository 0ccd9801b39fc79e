"""Case records for analyst review, with one JSON document per flagged user."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lanes import salted_join
from ledgersift.operators.lineage import materialize
from ledgersift.operators.ranking import top_n_per_group, collect_in_rank_order
from ledgersift.reports.audit import first_alert_times
from ledgersift.rules.catalog import RULES
from ledgersift.rules.findings import outflow_windows
from ledgersift.rules.scoring import risk_scores, build_score_aggregates
from ledgersift.rules.screening import screen
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds, with_limits

MAX_LISTED_TRANSACTIONS = 5


def build_case_summaries(
    transactions: DataFrame,
    alerts: DataFrame,
    accounts: DataFrame,
    external_flags: DataFrame,
) -> DataFrame:
    """Return each flagged user's latest name, segment, score, rules and largest transactions."""
    cases = alerts.groupBy("user_id").agg(
        *build_score_aggregates(), *named_exprs(rules="array_sort(collect_set(rule))")
    )
    df = transactions.select("user_id", "user_name", "tx_id", "amount_usd", "booked_at")
    case_transactions = materialize(
        salted_join(df, cases.select("user_id"), "user_id", "left_semi")
    )
    latest_names = (
        case_transactions.where("user_name IS NOT NULL")
        .groupBy("user_id")
        .agg(*named_exprs(user_name="max_by(user_name, struct(booked_at, tx_id))"))
    )
    amounts = case_transactions.where("amount_usd IS NOT NULL").select(
        "user_id", "tx_id", "amount_usd"
    )
    largest_transactions = (
        top_n_per_group(
            amounts.distinct(),
            ["user_id"],
            "amount_usd DESC, tx_id",
            MAX_LISTED_TRANSACTIONS,
        )
        .groupBy("user_id")
        .agg(*named_exprs(largest_tx_ids=collect_in_rank_order("tx_id")))
    )
    external_rules = external_flags.groupBy("user_id").agg(
        *named_exprs(outside_rules="array_sort(collect_set(rule_code))")
    )
    for lookup_df in (
        latest_names,
        accounts.select("user_id", "segment"),
        external_rules,
        largest_transactions,
    ):
        cases = cases.join(lookup_df, "user_id", "left")
    return cases.selectExpr(
        "user_id",
        "user_name",
        "segment",
        "risk_score",
        "rules",
        "coalesce(outside_rules, array()) AS outside_rules",
        "coalesce(largest_tx_ids, array()) AS largest_tx_ids",
    )


def write_case_files(cases: DataFrame, alerts: DataFrame, path: str) -> DataFrame:
    """Write one JSON line per case, including all its alerts, overwriting existing output.

    An omnibus account can have more alerts than fit in a row, so each line is written as sorted
    fragments: the record prefix, one fragment per alert, and the record suffix. Returns the cases.
    """
    cases = materialize(cases)
    record_fragments = cases.selectExpr(
        "user_id", "to_json(struct(*)) AS record"
    ).selectExpr(
        "user_id",
        """stack(2, 0, left(record, length(record) - 1) || ',"alerts":[', 2, ']}')
            AS (part, text)""",
    )
    alert_fragments = skew_join(
        alerts, cases.select("user_id"), ["user_id"], "left_semi"
    ).selectExpr(
        "user_id",
        "1 AS part",
        "to_json(struct(rule, severity, detail, evidence)) AS text",
    )
    needs_comma = (
        "part = 1 AND lag(part) OVER (PARTITION BY user_id ORDER BY part, text) = 1"
    )
    needs_newline = "part = 0 AND monotonically_increasing_id() % (1L << 33) > 0"
    (
        record_fragments.union(alert_fragments)
        .selectExpr("part", f"IF({needs_comma}, ',', '') || text AS text")
        .selectExpr(rf"IF({needs_newline}, '\n', '') || text")
        .write.options(lineSep=" ", maxRecordsPerFile=0)
        .mode("overwrite")
        .text(path)
    )
    return cases


def review_backlog(
    transactions: DataFrame,
    case_reviews: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the flagged users who have no verdict yet, with their earliest trigger time.

    ``waiting_since`` is null for users flagged only on rows without a timestamp. ``status`` is
    ``open`` once a review has started, and ``unassigned`` before that. The outflow windows are
    computed once and reused for both scores and trigger times.
    """
    windows = materialize(outflow_windows(with_limits(transactions, thresholds)))
    find_overrides = {outflow_windows: lambda rows, by: windows}
    rules = [
        replace(rule, find=find_overrides.get(rule.find, rule.find)) for rule in RULES
    ]
    scores = risk_scores(screen(transactions, thresholds, rules))
    triggers = first_alert_times(transactions, thresholds, windows)
    earliest_triggers = triggers.groupBy("user_id").agg(
        *named_exprs(waiting_since="min(triggered_at)")
    )
    verdict_counts = case_reviews.groupBy("user_id").agg(
        *named_exprs(n_verdicts="count(suspicious)")
    )
    return (
        scores.join(earliest_triggers, "user_id", "left")
        .join(verdict_counts, "user_id", "left")
        .where("coalesce(n_verdicts, 0) = 0")
        .select(
            "user_id",
            "risk_score",
            "top_rule",
            "waiting_since",
            *named_exprs(status="IF(n_verdicts IS NULL, 'unassigned', 'open')"),
        )
    )
