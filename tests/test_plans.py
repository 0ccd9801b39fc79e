"""Tests for the batch jobs: outputs, idempotency and recovery from interruptions."""

import datetime
from collections import Counter

import pytest
from pyarrow.parquet import read_metadata

from ledgersift import Thresholds, risk_scores, screen
from ledgersift.plans import history, queries, sql
from ledgersift.plans.incremental import IncrementalLoader, IncrementalScreener
from ledgersift.plans.ledger import Ledger
from ledgersift.plans.register import AlertRegister
from ledgersift.plans.rescreening import AlertStore
from ledgersift.plans.retention import RetentionManager
from ledgersift.plans.screening_run import run_screening
from ledgersift.plans.weekly import WeeklyScreeningJob
from ledgersift.rules.screening import ALERT_COLUMNS
from ledgersift.rules.sql import RISK_SCORES
from ledgersift.rules.thresholds import with_limits
from ledgersift.sources.deliveries import filter_accepted_rows, validate_lines
from ledgersift.sources.tables import read_table, read_transfers, table_path
from tests.helpers import (
    MONDAY,
    assert_matches_sql,
    at,
    row_multiset,
    read_csv_rows,
    deposit,
    make_df,
    job_name,
    ledger,
    stopped_before,
    withdrawal,
)


def week(offset):
    return MONDAY.date() + datetime.timedelta(weeks=offset)


def make_fix(fix_id, kind, tx_id, hour, row=None):
    return {
        "fix_id": fix_id,
        "fix_kind": kind,
        "tx_id": tx_id,
        "fixed_at": at(hour),
    } | (row or {})


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.screening_run, RISK_SCORES),
        (queries.write_results, sql.WRITE_RESULTS),
        (queries.screen_csv_delivery, sql.SCREEN_CSV_DELIVERY),
        (queries.weekly_screening, sql.WEEKLY_SCREENING),
        (queries.weekly_score_changes, sql.WEEKLY_SCORE_CHANGES),
        (queries.alert_register, sql.ALERT_REGISTER),
        (queries.incremental_screening, sql.INCREMENTAL_SCREENING),
        (queries.append_delivery, sql.APPEND_DELIVERY),
        (queries.apply_corrections, sql.APPLY_CORRECTIONS),
        (queries.rescreen_corrections, sql.RESCREEN_CORRECTIONS),
        (queries.ledger_retention, sql.LEDGER_RETENTION),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_screening_output_matches_summary_and_rerun_overwrites_it(
    spark, odd_dir, empty_dir, tmp_path
):
    _, summary = run_screening(spark, table_path(odd_dir, "transfers"), str(tmp_path))
    alerts = read_csv_rows(tmp_path / "flags")
    scores = read_csv_rows(tmp_path / "risk_scores")
    score_values = [int(row["risk_score"]) for row in scores]
    assert summary.transactions == len(read_csv_rows(tmp_path / "transactions"))
    assert summary.alerts == len(alerts) == sum(int(row["n_flags"]) for row in scores)
    assert summary.alerts_by_rule == Counter(row["rule"] for row in alerts)
    assert summary.users > summary.users_flagged == len(scores)
    assert score_values == sorted(score_values, reverse=True)
    assert [user.user_id for user in summary.top_users] == [
        row["user_id"] for row in scores[:5]
    ]

    _, summary = run_screening(spark, table_path(empty_dir, "transfers"), str(tmp_path))
    assert (summary.transactions, summary.alerts, summary.top_users) == (0, 0, [])
    headers = [part.read_text() for part in (tmp_path / "flags").glob("*.csv")]
    assert headers == [",".join(ALERT_COLUMNS) + "\n"]


def test_weekly_rerun_overwrites_only_target_week(spark, tmp_path):
    rows = [
        deposit("A", 100_000, at(days=7, microseconds=-1)),
        deposit("B", 100_000, at(days=7)),
    ]
    weekly_job = WeeklyScreeningJob(spark, str(tmp_path))
    weekly_job.run_all(ledger(spark, rows))
    corrected = ledger(spark, [deposit("C", 100_000, at(days=14))])
    weekly_job.rerun(corrected, week(1))
    weekly_job.rerun(corrected, week(2))
    for table in (weekly_job.alerts(), weekly_job.scores()):
        assert row_multiset(table, "week_start", "user_id") == {
            (week(0), "A"): 1,
            (week(2), "C"): 1,
        }
    with pytest.raises(ValueError, match="Tuesday"):
        weekly_job.rerun(corrected, at(24).date())


def test_alert_register_closes_and_reopens_entries_idempotently(spark, tmp_path):
    rows = [(week(offset), "A", "RAPID_FIRE") for offset in (0, 1, 1, 3)]
    alerts = make_df(spark, rows, "week_start date, user_id string, rule string")
    register = AlertRegister(spark, str(tmp_path))
    for end_week, expected_entry in [
        (0, (1, 1, 1, "open")),
        (2, (2, 3, 2, "closed")),
        (2, (2, 3, 2, "closed")),
        (3, (3, 4, 2, "open")),
    ]:
        register.fold(alerts, week(end_week))
        entries = row_multiset(
            register.entries(), "n_weeks", "n_alerts", "longest_streak", "status"
        )
        assert entries == {expected_entry: 1}


def test_incremental_screening_matches_full_screening_after_each_batch(spark, tmp_path):
    thresholds = Thresholds(velocity_hours=50, forward_hours=30, shared_min_users=2)
    batches = [
        [
            deposit("CONDUIT", 60_000, at(23)),
            withdrawal("CONDUIT", 60_000, at(24)),
            withdrawal("EARLY", 1, None, "X"),
            withdrawal("FAST", 600_000, at(72)),
            withdrawal("ANCIENT", 1_000_000, datetime.datetime.min),
        ],
        [
            withdrawal("CONDUIT", 40_000, at(53)),
            withdrawal("FAST", 400_000, at(23), "X"),
        ],
        [],
    ]
    screener = IncrementalScreener(spark, str(tmp_path), thresholds)
    ingested_rows = []
    for version, batch in enumerate(batches):
        screener.take_in(version, ledger(spark, batch, first_id=len(ingested_rows) + 1))
        ingested_rows += batch
        alerts = screen(ledger(spark, ingested_rows), thresholds)
        assert row_multiset(screener.alerts()) == row_multiset(alerts)
        assert row_multiset(screener.scores()) == row_multiset(risk_scores(alerts))
    assert {user for (user,) in row_multiset(screener.scores(), "user_id")} == {
        "EARLY",
        "FAST",
        "ANCIENT",
    }


def test_new_payer_of_high_fan_in_address_writes_few_rows(spark, tmp_path):
    withdrawals = [withdrawal(f"U{n}", 1, None, "SERVICE") for n in range(10_001)]
    screener = IncrementalScreener(spark, str(tmp_path))
    screener.take_in(0, ledger(spark, withdrawals[:-1]))
    screener.take_in(1, ledger(spark, withdrawals[-2:], first_id=10_000))
    row_counts = [
        read_metadata(file).num_rows
        for file in tmp_path.glob("**/_load=1/**/*.parquet")
    ]
    assert sum(row_counts) == 3
    alerts = screen(ledger(spark, withdrawals))
    assert row_multiset(screener.alerts()) == row_multiset(alerts)
    assert row_multiset(screener.scores()) == row_multiset(risk_scores(alerts))


def test_incremental_load_resumes_after_interruption_without_double_counting(
    spark, tmp_path
):
    transfers = ledger(
        spark, [deposit("A", 100_000, at(0), booked_at=at(n)) for n in range(3)]
    )
    IncrementalLoader(spark, str(tmp_path)).load_until(transfers, at(0))
    with stopped_before("risk_scores", 1):
        IncrementalLoader(spark, str(tmp_path)).load_until(transfers, at(1))
    loader = IncrementalLoader(spark, str(tmp_path))
    for hour in (0, 2, 2):
        loader.load_until(transfers, at(hour))
    assert row_multiset(loader.done.read()) == {(at(0), 1): 1, (at(2), 2): 1}
    assert row_multiset(loader.monitor.alerts(), "detail") == {
        ("3 transaction(s) >= $100,000",): 1
    }


def test_merge_delivery_inserts_new_rows_once_and_quarantines_conflicts(
    spark, odd_dir, tmp_path
):
    accepted = filter_accepted_rows(
        validate_lines(read_table(spark, odd_dir, "transfer_lines"))
    )
    ledger_store = Ledger(spark, str(tmp_path))
    ledger_store.start_from(read_transfers(spark, odd_dir))
    before = row_multiset(ledger_store.rows.read())
    statuses = row_multiset(ledger_store.merge_delivery(accepted), "status")
    assert ("added",) not in row_multiset(
        ledger_store.merge_delivery(accepted), "status"
    )
    after = row_multiset(ledger_store.rows.read())
    assert before < after and (after - before).total() == statuses["added",]
    assert (
        ledger_store.conflicts.read().where("booked != delivered").count()
        == statuses["conflict",]
    )


def test_latest_fix_wins_across_batches_and_interruptions(spark, tmp_path):
    ledger_store = Ledger(spark, str(tmp_path))
    ledger_store.start_from(
        ledger(spark, [deposit("A", 1, at(0)), deposit("B", 1, at(0))])
    )
    amended = deposit("C", 2, None)
    newer_fixes = [
        make_fix(1, "cancel", 1, 5),
        make_fix(2, "amend", 2, 5, amended),
        make_fix(3, "void", 2, 9),
    ]
    older_fixes = [
        make_fix(4, "amend", 1, 4, deposit("D", 2, None)),
        make_fix(5, "cancel", 2, 4),
    ]
    with stopped_before("transactions", 1):
        ledger_store.apply_fixes(make_df(spark, newer_fixes, "transfer_fixes"))
    for fixes in (newer_fixes, older_fixes):
        ledger_store.apply_fixes(make_df(spark, fixes, "transfer_fixes"))
    assert row_multiset(
        ledger_store.rows.read(), "tx_id", "user_id", "ts", "fix_id"
    ) == {(2, "C", None, 2): 1}
    assert row_multiset(ledger_store.unusable_fixes.read(), "fix_id") == {(3,): 1}


def test_correction_propagates_to_other_payers_and_audit_log(spark, tmp_path):
    ledger_store = Ledger(spark, str(tmp_path))
    thresholds = Thresholds(shared_min_users=2)
    alert_store = AlertStore(spark, str(tmp_path), ledger_store, thresholds)
    rows = [withdrawal("A", 1, at(0), "X"), withdrawal("B", 1, at(0), "X")]
    ledger_store.start_from(
        ledger(spark, [*rows, *(deposit(user, 100_000, at(0)) for user in "CD")])
    )
    alert_store.refresh()
    fixes = [
        make_fix(1, "cancel", 1, 0),
        make_fix(2, "amend", 3, 0, deposit("C", 200_000, at(0))),
    ]
    ledger_store.apply_fixes(make_df(spark, fixes, "transfer_fixes"))
    outcomes = alert_store.outcomes(since=alert_store.refresh()).select(
        "user_id", "outcome"
    )
    assert dict(outcomes.collect()) == {
        "A": "withdrawn",
        "B": "withdrawn",
        "C": "changed",
    }
    assert row_multiset(alert_store.alerts.read(), *ALERT_COLUMNS) == row_multiset(
        screen(ledger_store.rows.read(), thresholds)
    )
    assert row_multiset(
        alert_store.audit_log.read(where="user_id = 'C'"), "evidence", "copies_after"
    ) == {
        ("max $100,000, total $100,000", 0): 1,
        ("max $200,000, total $200,000", 1): 1,
    }
    with pytest.raises(ValueError, match="other thresholds"):
        AlertStore(spark, str(tmp_path), ledger_store).refresh()


def test_rescreening_is_idempotent_across_interruptions_and_reruns(
    spark, sample_dir, tmp_path
):
    commits = [("alerts", 0), ("winning_fixes", 0)]
    commits += [("transactions", 1), ("audit_log", 1), ("alerts", 1)]
    for table, version in commits:
        with stopped_before(table, version):
            queries.rescreen_corrections(spark, sample_dir, str(tmp_path))
    for _ in range(2):
        outcomes = queries.rescreen_corrections(spark, sample_dir, str(tmp_path))
        assert assert_matches_sql(outcomes, sample_dir, sql.RESCREEN_CORRECTIONS)


def test_retention_preserves_all_rows_across_interruptions_and_reruns(
    spark, odd_dir, tmp_path
):
    manager = RetentionManager(spark, str(tmp_path))
    transfers = row_multiset(read_transfers(spark, odd_dir))
    for table, version in [("archive", 0), ("ledger", 1)]:
        with stopped_before(table, version):
            queries.ledger_retention(spark, odd_dir, str(tmp_path))
        assert row_multiset(manager.ledger.read()) == transfers
    for _ in range(2):
        inventory = queries.ledger_retention(spark, odd_dir, str(tmp_path))
        assert_matches_sql(inventory, odd_dir, sql.LEDGER_RETENTION)
    assert (
        row_multiset(manager.ledger.read()) + row_multiset(manager.archive.read())
        == transfers
    )
    assert not manager.archive.read().isEmpty()


def test_movement_log_prunes_days_that_cannot_trigger_a_rule(spark, tmp_path):
    log = history.MovementLog(spark, str(tmp_path), Thresholds())
    rows = [withdrawal(f"U{n % 20}", 100, at(5 * n)) for n in range(200)]
    rows += [
        withdrawal("BIG", usd, at(hour))
        for usd, hour in [(1, 20), (999_999, 30), (2, 300)]
    ]
    days = log.add(0, with_limits(ledger(spark, rows)), lambda df, strategy: df)
    assert row_multiset(days.facts, "user_id", "amount_usd") == {
        ("BIG", 1): 1,
        ("BIG", 999_999): 1,
    }


def test_velocity_alert_on_low_volume_day_is_raised_and_retracted(spark, tmp_path):
    screener = IncrementalScreener(spark, str(tmp_path))
    steps = [(999_999, 23, False), (1, 30, True), (-500_000, 22, False)]
    for version, (usd, hour, is_breach) in enumerate(steps):
        screener.take_in(
            version, ledger(spark, [withdrawal("A", usd, at(hour))], version)
        )
        assert (
            ("HIGH_VELOCITY",) in row_multiset(screener.alerts(), "rule")
        ) == is_breach


def test_no_state_rows_for_low_activity_users_or_unshared_addresses(spark, tmp_path):
    screener = IncrementalScreener(spark, str(tmp_path))
    low_activity_rows = [withdrawal(f"U{n}", 100, at(0), f"X{n}") for n in range(50)]
    shared_address_rows = [withdrawal(f"U{n}", 10, at(days=9), "X0") for n in range(5)]
    breach_row = withdrawal("U0", 1_000_000, at(days=9))
    later_row = withdrawal("U0", 1, at(days=20), "X0")
    for version, rows in enumerate(
        [
            low_activity_rows,
            [*low_activity_rows, *shared_address_rows, breach_row],
            [later_row],
        ]
    ):
        screener.take_in(version, ledger(spark, rows, 100 * version))
    velocity_alerts = screener.alerts().where("rule = 'HIGH_VELOCITY'")
    assert row_multiset(velocity_alerts, "evidence") == {
        ("total period outflow $1,000,211",): 1
    }
    assert row_multiset(screener.scores(), "risk_score") == {(14,): 1, (8,): 4}
    assert set(row_multiset(spark.read.parquet(f"{tmp_path}/accounts"), "user_id")) == {
        ("U0",)
    }
    assert set(
        row_multiset(spark.read.parquet(f"{tmp_path}/payers/fan_in"), "to_address")
    ) == {("X0",)}
