"""Entry points that run the batch jobs on the tables in a data directory.

Each job writes to ``output_dir``, which defaults to a new shared directory. Rerunning a job with
the same directory overwrites its output or resumes it.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators.joins import skew_join
from ledgersift.operators.lineage import materialize
from ledgersift.operators.timeline import compute_time_boundaries
from ledgersift.plans import screening_run as run
from ledgersift.plans import weekly
from ledgersift.plans.incremental import IncrementalLoader
from ledgersift.plans.ledger import Ledger
from ledgersift.plans.register import AlertRegister
from ledgersift.plans.rescreening import AlertStore
from ledgersift.plans.retention import RetentionManager
from ledgersift.rules.queries import all_flags
from ledgersift.rules.screening import ALERT_SCHEMA
from ledgersift.session import run_concurrently, new_checkpoint_path
from ledgersift.sources.csv_files import read_csv
from ledgersift.sources.deliveries import load_delivery
from ledgersift.sources.tables import read_table, read_transfers, table_path


def screening_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen the ledger, write transactions, alerts and scores as CSV, and return the scores."""
    output_dir = output_dir or new_checkpoint_path(spark, "screening")
    results, _ = run.run_screening(spark, table_path(data_dir, "transfers"), output_dir)
    return results.scores


def write_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write transactions, alerts and scores as CSV, and return the alerts read back from CSV."""
    output_dir = output_dir or new_checkpoint_path(spark, "results")
    run.write_results(
        read_transfers(spark, data_dir), all_flags(spark, data_dir), output_dir
    )
    return read_csv(spark, f"{output_dir}/flags", ALERT_SCHEMA)


def screen_csv_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and screen the delivered CSV lines, write alerts and scores, and return the alerts."""
    output_dir = output_dir or new_checkpoint_path(spark, "delivery-screening")
    return run.screen_delivery(
        read_table(spark, data_dir, "transfer_lines"), output_dir
    ).alerts


def weekly_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen each week independently, store the results by week, and return all alerts."""
    job = weekly.WeeklyScreeningJob(
        spark, output_dir or new_checkpoint_path(spark, "weekly")
    )
    job.run_all(read_transfers(spark, data_dir))
    return job.alerts()


def weekly_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user scores that appeared, increased, decreased or disappeared week over week."""
    transfers = read_transfers(spark, data_dir)
    return weekly.compute_weekly_score_changes(
        transfers, weekly.compute_weekly_alerts(transfers)
    )


def alert_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the older and then the newer half of the weekly runs into the alert register."""
    register = AlertRegister(
        spark, output_dir or new_checkpoint_path(spark, "register")
    )
    transfers = read_transfers(spark, data_dir)
    middle_week, last_week = weekly.get_middle_and_last_week(transfers)
    if last_week is not None:
        alerts = weekly.compute_weekly_alerts(transfers)
        alerts = materialize(alerts.select("week_start", "user_id", "rule"))
        register.fold(alerts, middle_week)
        register.fold(alerts, last_week)
    return register.entries()


def incremental_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Ingest the ledger in ``n_loads`` batches and return the alerts joined with user scores."""
    loader = IncrementalLoader(
        spark, output_dir or new_checkpoint_path(spark, "incremental")
    )
    transfers = read_transfers(spark, data_dir)
    for cutoff in compute_time_boundaries(transfers, "booked_at", n_loads):
        loader.load_until(transfers, cutoff)
    scores = loader.monitor.scores().select("user_id", "risk_score")
    return skew_join(loader.monitor.alerts(), scores, ["user_id"])


def append_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered lines into the stored ledger and return each transaction's status."""
    output_dir = output_dir or new_checkpoint_path(spark, "ledger")
    ledger = Ledger(spark, output_dir)
    delivery, _ = run_concurrently(
        spark,
        lambda: load_delivery(
            read_table(spark, data_dir, "transfer_lines"), f"{output_dir}/lines"
        ),
        lambda: ledger.start_from(read_transfers(spark, data_dir)),
    )
    return ledger.merge_delivery(delivery.accepted)


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the back office's amendments and cancellations, and return the corrected ledger."""
    ledger = Ledger(spark, output_dir or new_checkpoint_path(spark, "ledger"))
    ledger.start_from(read_transfers(spark, data_dir))
    ledger.apply_fixes(read_table(spark, data_dir, "transfer_fixes"))
    return ledger.rows.read()


def rescreen_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections to a screened ledger and return the alerts raised, withdrawn or changed."""
    output_dir = output_dir or new_checkpoint_path(spark, "rescreening")
    ledger = Ledger(spark, output_dir)
    alert_store = AlertStore(spark, output_dir, ledger)
    ledger.start_from(read_transfers(spark, data_dir))
    alert_store.refresh()
    ledger.apply_fixes(read_table(spark, data_dir, "transfer_fixes"))
    alert_store.refresh()
    return alert_store.outcomes(since=1)


def ledger_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.datetime = datetime.datetime(2026, 3, 30),
) -> DataFrame:
    """Archive old transactions that no alert or case needs, and return each transaction's status."""
    retention = RetentionManager(
        spark, output_dir or new_checkpoint_path(spark, "retention")
    )
    retention.start_from(read_transfers(spark, data_dir))
    retention.retire(cutoff, read_table(spark, data_dir, "case_reviews"))
    return retention.inventory()
