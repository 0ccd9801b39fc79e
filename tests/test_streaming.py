"""Tests that streaming results are independent of row order, batching and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from ledgersift.rules.sql import ALL_FLAGS, RISK_SCORES
from ledgersift.sources.deliveries import validate_lines, filter_rejected_lines
from ledgersift.sources.tables import read_table, read_transfers, table_path
from ledgersift.streaming import queries, sql
from ledgersift.streaming.accounts import (
    AmountRulesJob,
    HighVelocityJob,
    PassThroughJob,
    RapidFireJob,
)
from ledgersift.streaming.addresses import SharedAddressesJob, WatchlistHitsJob
from ledgersift.streaming.bursts import WithdrawalBurstsJob
from ledgersift.streaming.feeds import read_feed
from ledgersift.streaming.ingest import IngestJob
from ledgersift.streaming.scores import RiskScores
from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    at,
    row_multiset,
    deposit,
    job_name,
    withdrawal,
)


def add_stream_input_file(spark, base_dir, name, rows, table="transfers"):
    """Write a file to the input directory and return a stream that reads one file per batch."""
    input_dir = base_dir / "inbox"
    input_dir.mkdir(exist_ok=True)
    odd_tables.write_table(input_dir / f"{name}.parquet", table, rows)
    return read_feed(spark, str(input_dir), table, files_per_batch=1)


def run_with_simulated_crash(spark, base_dir, job_factory, table="transfers"):
    """Run a job on shuffled edge-case rows, crash it after it stores batch two, and restart it."""
    rows = odd_tables.generate_tables()[table]
    random.Random(4).shuffle(rows)
    for part in range(2):
        stream_df = add_stream_input_file(spark, base_dir, part, rows[part::2], table)
    failing_job = job_factory(spark, f"{base_dir}/job")
    original_store = failing_job.store

    def store_and_fail(batch_df, version):
        original_store(batch_df, version)
        if version == 1:
            raise RuntimeError("stopped by the test")

    failing_job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(stream_df)
    restarted_job = job_factory(spark, f"{base_dir}/job")
    restarted_job.catch_up(stream_df)
    return restarted_job


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.stream_ingest, sql.STREAM_INGEST),
        (queries.stream_amount_rules, sql.STREAM_AMOUNT_RULES),
        (queries.stream_rapid_fire, sql.STREAM_RAPID_FIRE),
        (queries.stream_high_velocity, sql.STREAM_HIGH_VELOCITY),
        (queries.stream_shared_addresses, sql.STREAM_SHARED_ADDRESSES),
        (queries.stream_pass_through, sql.STREAM_PASS_THROUGH),
        (queries.stream_risk_scores, RISK_SCORES),
        (queries.stream_withdrawal_bursts, sql.STREAM_WITHDRAWAL_BURSTS),
        (queries.stream_watchlist_hits, sql.STREAM_WATCHLIST_HITS),
    ],
    ids=job_name,
)
def test_replay_matches_sql(spark, sample_dir, tmp_path, job, statement):
    assert assert_matches_sql(
        job(spark, sample_dir, str(tmp_path)), sample_dir, statement
    )
    assert (tmp_path / "checkpoint/commits/2").exists()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (AmountRulesJob, sql.STREAM_AMOUNT_RULES),
        (RapidFireJob, sql.STREAM_RAPID_FIRE),
        (HighVelocityJob, sql.STREAM_HIGH_VELOCITY),
        (SharedAddressesJob, sql.STREAM_SHARED_ADDRESSES),
        (PassThroughJob, sql.STREAM_PASS_THROUGH),
        (WithdrawalBurstsJob, sql.STREAM_WITHDRAWAL_BURSTS),
    ],
    ids=job_name,
)
def test_batch_reprocessing_is_idempotent(spark, odd_dir, tmp_path, job, statement):
    assert assert_matches_sql(
        run_with_simulated_crash(spark, tmp_path, job).current(), odd_dir, statement
    )


def test_scores_and_alerts_recover_after_crash(spark, odd_dir, tmp_path):
    job = run_with_simulated_crash(spark, tmp_path, RiskScores)
    assert_matches_sql(job.current(), odd_dir, RISK_SCORES)
    assert_matches_sql(job.alerts(), odd_dir, ALL_FLAGS)


def test_watchlist_hits_are_logged_exactly_once(spark, odd_dir, tmp_path):
    watchlist_df = read_table(spark, odd_dir, "watched_addresses")
    job = run_with_simulated_crash(
        spark, tmp_path, lambda *args: WatchlistHitsJob(*args, watchlist_df)
    )
    assert_matches_sql(job.current(), odd_dir, sql.STREAM_WATCHLIST_HITS)


def test_rejected_lines_are_quarantined_exactly_once(spark, odd_dir, tmp_path):
    job = run_with_simulated_crash(spark, tmp_path, IngestJob, "transfer_lines")
    assert_matches_sql(job.current(), odd_dir, sql.STREAM_INGEST)
    rejected_df = filter_rejected_lines(
        validate_lines(read_table(spark, odd_dir, "transfer_lines"))
    )
    assert row_multiset(job.quarantine.read()) == row_multiset(rejected_df)


@pytest.mark.parametrize(
    ("job", "first", "late"),
    [
        (
            PassThroughJob,
            [deposit("A", 50_000, at(23), tx_id=1), withdrawal("A", 50_000, at(24))],
            withdrawal("A", 25_000.01, at(47)),
        ),
        (
            HighVelocityJob,
            [withdrawal("A", 1_000_000, at(24))],
            withdrawal("A", -1, at(1)),
        ),
    ],
    ids=["ratio too high", "reversal"],
)
def test_late_row_retracts_alert(spark, tmp_path, job, first, late):
    streaming_job = job(spark, f"{tmp_path}/job")
    assert (
        streaming_job.catch_up(
            add_stream_input_file(spark, tmp_path, "first", first)
        ).count()
        == 1
    )
    assert (
        streaming_job.catch_up(
            add_stream_input_file(spark, tmp_path, "late", [late])
        ).count()
        == 0
    )


def test_late_row_merges_bursts_across_week_boundary(spark, tmp_path):
    job = WithdrawalBurstsJob(spark, f"{tmp_path}/job")
    initial_rows = [
        withdrawal("A", 1, at(hour)) for hour in (*range(164, 169), *range(170, 176))
    ]
    columns = ("started_at", "ended_at", "n_withdrawals")
    bursts_df = job.catch_up(
        add_stream_input_file(spark, tmp_path, "first", initial_rows)
    )
    assert row_multiset(bursts_df, *columns) == {(at(170), at(175), 6): 1}
    bursts_df = job.catch_up(
        add_stream_input_file(spark, tmp_path, "late", [withdrawal("A", None, at(169))])
    )
    assert row_multiset(bursts_df, *columns) == {(at(164), at(175), 12): 1}


def test_reads_file_with_old_modification_time(spark, tmp_path):
    job = RapidFireJob(spark, f"{tmp_path}/job")
    rows = [withdrawal("A", 1, at(hour)) for hour in range(6)]
    assert job.catch_up(
        add_stream_input_file(spark, tmp_path, "new", rows[:5])
    ).isEmpty()
    stream_df = add_stream_input_file(spark, tmp_path, "old", rows[5:])
    os.utime(tmp_path / "inbox/old.parquet", (86_400, 86_400))
    assert row_multiset(job.catch_up(stream_df), "n_withdrawals") == {(6,): 1}


def test_multi_file_table_is_streamed_in_place_exactly_once(spark, odd_dir, tmp_path):
    read_transfers(spark, odd_dir).repartition(6).write.parquet(
        table_path(tmp_path, "transfers")
    )
    for _ in range(2):
        rapid_fire_df = queries.stream_rapid_fire(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    assert_matches_sql(rapid_fire_df, odd_dir, sql.STREAM_RAPID_FIRE)
    assert not (tmp_path / "job/pieces").exists()
