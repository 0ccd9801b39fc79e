"""End-to-end screening pipeline: read transaction files, write CSV results and log a summary."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators.lineage import materialize
from ledgersift.reports import dashboard
from ledgersift.rules.catalog import RULES, Rule
from ledgersift.rules.scoring import sort_by_risk_score, risk_scores
from ledgersift.rules.screening import screen
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from ledgersift.session import run_concurrently
from ledgersift.sources.csv_files import write_csv
from ledgersift.sources.deliveries import get_latest_versions, load_delivery
from ledgersift.sources.transactions import export_transactions, read_transactions

log = logging.getLogger(__name__)

USERS_IN_SUMMARY = 5


@dataclass(frozen=True)
class ScreeningResults:
    """The materialized alerts of a run and their scores; reading them does not rerun the rules."""

    alerts: DataFrame
    scores: DataFrame


@dataclass(frozen=True)
class ScreeningSummary:
    """Summary metrics for a screening run."""

    transactions: int
    users: int
    alerts: int
    users_flagged: int
    alerts_by_rule: dict[str, int]
    top_users: list[Row]

    def __str__(self) -> str:
        lines = [
            f"Screened {self.transactions:,} transactions of {self.users:,} users",
            f"Raised {self.alerts:,} alerts on {self.users_flagged:,} users",
            *(f"  {rule}: {count:,}" for rule, count in self.alerts_by_rule.items()),
            "Highest risk scores",
            *(
                f"  {user.user_id}: {user.risk_score} from {user.n_flags} alerts ({user.top_rule})"
                for user in self.top_users
            ),
        ]
        return "\n".join(lines)


def run_screening(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: Sequence[Rule] = RULES,
    file_format: str | None = None,
    multiline: bool = True,
) -> tuple[ScreeningResults, ScreeningSummary]:
    """Screen CSV or Parquet transactions, save the output with ``write_results`` and log a summary.

    With ``multiline=False``, CSV values cannot span lines, but a large file can be split across tasks.
    """
    transactions = read_transactions(spark, input_path, file_format, multiline)
    alerts = screen(transactions, thresholds, rules)
    results = write_results(transactions, alerts, output_dir, rules)
    summary = summarise_run(transactions, results)
    log.info("%s", summary)
    return results, summary


def screen_delivery(
    raw_lines: DataFrame, output_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> ScreeningResults:
    """Load raw CSV lines and screen the latest version of each accepted transaction."""
    delivery = load_delivery(raw_lines, f"{output_dir}/lines")
    transactions = materialize(get_latest_versions(delivery.accepted))
    return write_alerts(screen(transactions, thresholds), output_dir)


def write_results(
    transactions: DataFrame,
    alerts: DataFrame,
    output_dir: str,
    rules: Sequence[Rule] = RULES,
) -> ScreeningResults:
    """Write a run's three CSV directories, overwriting existing output.

    ``transactions`` is sorted by time, ``flags`` by rule and user, and ``risk_scores`` by
    descending score.
    """
    results, _ = run_concurrently(
        alerts.sparkSession,
        lambda: write_alerts(alerts, output_dir, rules),
        lambda: export_transactions(transactions, f"{output_dir}/transactions"),
    )
    return results


def write_alerts(
    alerts: DataFrame, output_dir: str, rules: Sequence[Rule] = RULES
) -> ScreeningResults:
    """Score ``alerts`` and write the ``flags`` and ``risk_scores`` CSV directories."""
    alerts = materialize(alerts)
    scores = sort_by_risk_score(risk_scores(alerts, rules))
    rule_order = F.array_position(F.lit([rule.code for rule in rules]), F.col("rule"))
    run_concurrently(
        alerts.sparkSession,
        lambda: write_csv(
            alerts.orderBy(rule_order, "user_id", "evidence"), f"{output_dir}/flags"
        ),
        lambda: write_csv(scores, f"{output_dir}/risk_scores"),
    )
    return ScreeningResults(alerts, scores)


def summarise_run(
    transactions: DataFrame, results: ScreeningResults
) -> ScreeningSummary:
    """Collect a run's KPIs, alert counts per rule and highest-risk users to the driver."""
    totals, rule_count_rows, top_users = run_concurrently(
        transactions.sparkSession,
        dashboard.kpis(transactions, results.alerts).first,
        dashboard.alerts_by_rule(results.alerts).collect,
        dashboard.top_risk_users(results.scores, USERS_IN_SUMMARY).collect,
    )
    alert_counts = {row.rule: row.n_alerts for row in rule_count_rows}
    return ScreeningSummary(
        **totals.asDict(), alerts_by_rule=alert_counts, top_users=top_users
    )
