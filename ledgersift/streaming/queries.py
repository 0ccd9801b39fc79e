"""Entry points that run each streaming job on a replay of the tables in a data directory.

Each job stores its checkpoint and tables in ``output_dir``, which defaults to a new directory on
shared storage. Rerunning a job with the same directory resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.session import new_checkpoint_path
from ledgersift.sources.tables import read_table
from ledgersift.streaming.accounts import (
    AmountRulesJob,
    HighVelocityJob,
    PassThroughJob,
    RapidFireJob,
)
from ledgersift.streaming.addresses import SharedAddressesJob, WatchlistHitsJob
from ledgersift.streaming.bursts import WithdrawalBurstsJob
from ledgersift.streaming.feeds import replay_table
from ledgersift.streaming.ingest import IngestJob
from ledgersift.streaming.job import StreamingJob
from ledgersift.streaming.scores import RiskScores


def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw lines in arrival order and return the latest version of each transaction."""
    job = IngestJob(spark, output_dir or new_checkpoint_path(spark, "ingest"))
    return _backfill(job, data_dir, "transfer_lines")


def stream_amount_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the large-transaction and structuring rules and return the final alerts."""
    job = AmountRulesJob(
        spark, output_dir or new_checkpoint_path(spark, "amount-rules")
    )
    return _backfill(job, data_dir)


def stream_rapid_fire(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count withdrawals per user and day and return the counts over the limit."""
    job = RapidFireJob(spark, output_dir or new_checkpoint_path(spark, "rapid-fire"))
    return _backfill(job, data_dir)


def stream_high_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track rolling 24-hour outflow and return the users who reached the limit."""
    job = HighVelocityJob(spark, output_dir or new_checkpoint_path(spark, "velocity"))
    return _backfill(job, data_dir)


def stream_shared_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the payers of each address and return all payers of shared addresses."""
    job = SharedAddressesJob(
        spark, output_dir or new_checkpoint_path(spark, "shared-addresses")
    )
    return _backfill(job, data_dir)


def stream_pass_through(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track material deposits and return those that were forwarded."""
    job = PassThroughJob(
        spark, output_dir or new_checkpoint_path(spark, "pass-through")
    )
    return _backfill(job, data_dir)


def stream_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all six rules on the stream and return the final risk scores."""
    job = RiskScores(spark, output_dir or new_checkpoint_path(spark, "risk-scores"))
    return _backfill(job, data_dir)


def stream_withdrawal_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize withdrawals and return the bursts whose count exceeds the rapid-fire limit."""
    job = WithdrawalBurstsJob(spark, output_dir or new_checkpoint_path(spark, "bursts"))
    return _backfill(job, data_dir)


def stream_watchlist_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen withdrawals against the address watchlist and return the hits."""
    watchlist = read_table(spark, data_dir, "watched_addresses")
    job = WatchlistHitsJob(
        spark, output_dir or new_checkpoint_path(spark, "watchlist"), watchlist
    )
    return _backfill(job, data_dir)


def _backfill(
    job: StreamingJob, data_dir: str, table_name: str = "transfers"
) -> DataFrame:
    return job.catch_up(replay_table(job.spark, data_dir, table_name, job.path))
