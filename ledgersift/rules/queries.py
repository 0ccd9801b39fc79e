"""Queries that compute alerts, features and risk scores from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.rules import catalog, chain, features, scoring
from ledgersift.rules.screening import screen, screen_by_account
from ledgersift.rules.thresholds import report_invalid_threshold_sets
from ledgersift.rules.watchlist import build_watchlist_rule
from ledgersift.session import new_checkpoint_path
from ledgersift.sources.tables import read_external_alerts, read_table, read_transfers


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users who moved a reportable amount in one transfer."""
    return screen(read_transfers(spark, data_dir), rules=[catalog.LARGE_TRANSACTION])


def structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users who keep transfers just under the reporting threshold."""
    return screen(read_transfers(spark, data_dir), rules=[catalog.STRUCTURING])


def rapid_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users with too many withdrawals on one calendar day."""
    return screen(read_transfers(spark, data_dir), rules=[catalog.RAPID_FIRE])


def high_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users whose outflow in any 24-hour window reaches the velocity threshold."""
    return screen(read_transfers(spark, data_dir), rules=[catalog.HIGH_VELOCITY])


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each payer of a destination that many users fund, such as a mixer."""
    return screen(read_transfers(spark, data_dir), rules=[catalog.SHARED_ADDRESS])


def pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users who withdraw roughly the amount of a material deposit within 24 hours."""
    return screen(read_transfers(spark, data_dir), rules=[catalog.PASS_THROUGH])


def all_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts of all six rules."""
    return screen(read_transfers(spark, data_dir))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flagged user on all six rules, highest score first."""
    return scoring.sort_by_risk_score(scoring.risk_scores(all_flags(spark, data_dir)))


def score_flag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users on external alerts raised by other systems and staff."""
    return scoring.risk_scores(read_external_alerts(spark, data_dir), rules=())


def custom_rule_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users on the six rules and on withdrawals to watchlisted addresses."""
    watchlist_rule = build_watchlist_rule(
        read_table(spark, data_dir, "watched_addresses")
    )
    rules = [*catalog.RULES, watchlist_rule]
    alerts = screen(read_transfers(spark, data_dir), rules=rules)
    return alerts.groupBy("user_id").agg(
        *scoring.build_score_aggregates(rules),
        *named_exprs(n_watched=f"count_if(rule = '{watchlist_rule.code}')"),
    )


def account_threshold_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen each account with its own threshold set, and report any invalid sets."""
    output_dir = output_dir or new_checkpoint_path(spark, "account-screening")
    threshold_sets = read_table(spark, data_dir, "threshold_sets")
    report_invalid_threshold_sets(threshold_sets, f"{output_dir}/unusable_sets")
    accounts = read_table(spark, data_dir, "accounts")
    return screen_by_account(read_transfers(spark, data_dir), accounts, threshold_sets)


def chain_address_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on external addresses that behave like suspicious accounts, such as relays."""
    return chain.screen_addresses(read_table(spark, data_dir, "chain_hops"))


def daily_withdrawal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count withdrawals per user and day, the feature used by the rapid-fire rule."""
    return features.count_daily_withdrawals(read_transfers(spark, data_dir))


def rolling_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each withdrawal's trailing 24-hour outflow, the feature used by the velocity rule."""
    return features.compute_rolling_outflow(read_transfers(spark, data_dir))


def address_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct payers per destination, the feature used by the shared-address rule."""
    return features.compute_address_fan_in(read_transfers(spark, data_dir))


def deposit_forwarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour outflow after each material deposit, used by the pass-through rule."""
    return features.compute_deposit_forwarding(read_transfers(spark, data_dir))
