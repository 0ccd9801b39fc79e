"""Entry points that run each report on the tables in a data directory.

Reports that write files use ``output_dir``, which defaults to a new directory on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators.lineage import materialize
from ledgersift.reports import (
    audit,
    cases,
    counterparties,
    dashboard,
    profiles,
    quality,
    sketches,
)
from ledgersift.rules.queries import all_flags
from ledgersift.rules.scoring import risk_scores
from ledgersift.session import new_checkpoint_path
from ledgersift.sources.tables import (
    write_and_read_table,
    read_external_alerts,
    read_table,
    read_transfers,
)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions, users, alerts and flagged users."""
    return dashboard.kpis(read_transfers(spark, data_dir), all_flags(spark, data_dir))


def alerts_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per rule, ranked by descending count."""
    return dashboard.alerts_by_rule(all_flags(spark, data_dir))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's label, count and highest severity across internal and external alerts."""
    external_alerts = read_external_alerts(spark, data_dir)
    return dashboard.rule_summary(
        all_flags(spark, data_dir).unionByName(external_alerts)
    )


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the eight users with the highest risk scores."""
    return dashboard.top_risk_users(risk_scores(all_flags(spark, data_dir)))


def flagged_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume of flagged users by week, direction and asset, with subtotals."""
    transfers = read_transfers(spark, data_dir)
    return dashboard.flagged_volume_rollup(transfers, all_flags(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity."""
    return profiles.user_activity_profile(read_transfers(spark, data_dir))


def shared_address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each shared address for investigators."""
    watchlist = read_table(spark, data_dir, "watched_addresses")
    return profiles.shared_address_profile(read_transfers(spark, data_dir), watchlist)


def customer_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who withdraw to another customer's deposit address."""
    accounts = read_table(spark, data_dir, "accounts")
    return counterparties.customer_transfers(read_transfers(spark, data_dir), accounts)


def listing_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals to addresses that were added to the watchlist within the next 30 days."""
    watchlist = read_table(spark, data_dir, "watched_addresses")
    return counterparties.listing_lookback(read_transfers(spark, data_dir), watchlist)


def score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each risk score down by rule, and rank users for review."""
    return audit.compute_score_breakdown(all_flags(spark, data_dir))


def alert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions supporting each alert."""
    return audit.alert_transactions(read_transfers(spark, data_dir))


def first_alert_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each user first triggered each rule; reporting deadlines run from that time."""
    return audit.first_alert_times(read_transfers(spark, data_dir))


def case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON record per flagged user and return the cases."""
    output_dir = output_dir or new_checkpoint_path(spark, "cases")
    alerts = materialize(all_flags(spark, data_dir))
    summaries = cases.build_case_summaries(
        read_transfers(spark, data_dir),
        alerts,
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "outside_flags"),
    )
    return cases.write_case_files(summaries, alerts, f"{output_dir}/cases")


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flagged users who are still waiting for an analyst's verdict."""
    reviews = read_table(spark, data_dir, "case_reviews")
    return cases.review_backlog(read_transfers(spark, data_dir), reviews)


def input_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the failures of each data quality check, and write the failing rows to a separate table."""
    output_dir = output_dir or new_checkpoint_path(spark, "quality")
    transfers = read_transfers(spark, data_dir)
    return quality.input_quality_report(transfers, f"{output_dir}/failing_rows")


def late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly alerts that were missed or wrongly raised because of late-arriving rows."""
    return quality.late_row_restatement(read_transfers(spark, data_dir))


def repeat_row_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are caused or suppressed by duplicate rows."""
    return quality.repeat_row_impact(read_transfers(spark, data_dir))


def spelling_variant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts caused or suppressed by whitespace or case variants of ids, directions and addresses."""
    return quality.spelling_variant_impact(read_transfers(spark, data_dir))


def approx_active_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches, and estimate distinct users and destinations per day and week from them."""
    output_dir = output_dir or new_checkpoint_path(spark, "sketches")
    daily_sketches = sketches.daily_sketches(read_transfers(spark, data_dir))
    return sketches.estimate_active_counts(
        write_and_read_table(daily_sketches, f"{output_dir}/daily_sketches")
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles, to show where the reporting threshold falls in the distribution."""
    return sketches.estimate_amount_quantiles(read_transfers(spark, data_dir))


def heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each week's heavy-hitter destinations, likely services that cause shared-address alerts."""
    return sketches.find_heavy_hitter_addresses(read_transfers(spark, data_dir))
