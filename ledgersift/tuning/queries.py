"""Entry points that run the tuning analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.rules.queries import all_flags
from ledgersift.rules.thresholds import report_invalid_threshold_sets
from ledgersift.session import new_checkpoint_path
from ledgersift.sources.tables import read_table, read_transfers
from ledgersift.tuning import backtest, drift, margins, sampling, services, sweep


def threshold_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each valid threshold set with the defaults and report the invalid sets."""
    output_dir = output_dir or new_checkpoint_path(spark, "sweep")
    threshold_sets = read_table(spark, data_dir, "threshold_sets")
    report_invalid_threshold_sets(threshold_sets, f"{output_dir}/unusable_sets")
    return sweep.threshold_sweep(
        read_transfers(spark, data_dir), sweep.iter_threshold_sets(threshold_sets)
    )


def near_miss_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who come within 20% of a threshold without triggering its rule."""
    return margins.near_miss_users(read_transfers(spark, data_dir))


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds at which each volume rule would flag 1, 2, 5 and 10 percent of users."""
    return margins.threshold_calibration(read_transfers(spark, data_dir))


def unflagged_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of unflagged users, stratified by customer segment."""
    return sampling.unflagged_review_sample(
        read_transfers(spark, data_dir),
        all_flags(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap in flagged users to identify redundant rules."""
    return backtest.rule_overlap(all_flags(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule against analyst verdicts."""
    reviews = read_table(spark, data_dir, "case_reviews")
    return backtest.rule_backtest(all_flags(spark, data_dir), reviews)


def score_cutoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review volume and recall of confirmed cases at each score cutoff."""
    return backtest.score_cutoff_curve(
        read_transfers(spark, data_dir),
        all_flags(spark, data_dir),
        read_table(spark, data_dir, "case_reviews"),
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in each asset's amount distribution."""
    return drift.amount_drift(read_transfers(spark, data_dir))


def service_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute risk scores with payments to popular services exempted."""
    return services.service_adjusted_scores(read_transfers(spark, data_dir))
