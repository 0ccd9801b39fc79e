"""Incrementally maintains alerts and scores that match a full screening of all ingested rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import HAS_USER, named_exprs, quote_literal
from ledgersift.operators.lineage import IterationCheckpointer
from ledgersift.operators.timeline import filter_time_range
from ledgersift.plans import history
from ledgersift.plans.payers import AddressPayerStore
from ledgersift.rules import catalog, findings
from ledgersift.rules.features import filter_payments
from ledgersift.rules.scoring import SCORE_SCHEMA, risk_scores
from ledgersift.rules.screening import (
    ALERT_COLUMNS,
    ALERT_SCHEMA,
    SCREENED_COLUMNS,
    explain,
)
from ledgersift.rules.thresholds import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    pin_thresholds,
    with_limits,
)
from ledgersift.session import run_concurrently
from ledgersift.sources.stored import StoredTable


class IncrementalScreener:
    """Maintains stored alerts and scores for all six rules, one batch at a time.

    Rows may arrive out of order and arbitrarily late. A batch can add, update or retract an alert,
    or flag an address's earlier payers. Only affected users are written: shared-address alerts are
    formatted at read time, so a new payer does not rewrite the other payers' rows. The thresholds
    must not change for a given ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self._path = path
        self._alerts = StoredTable(spark, f"{path}/alerts", ALERT_SCHEMA, ["user_id"])
        self._scores = StoredTable(
            spark, f"{path}/risk_scores", SCORE_SCHEMA, ["user_id"]
        )
        self._payers = AddressPayerStore(
            spark, f"{path}/payers", thresholds.shared_min_users
        )
        self._movements = history.MovementLog(spark, f"{path}/movements", thresholds)
        self._accounts = history.AccountStateTable(
            spark,
            f"{path}/accounts",
            history.AMOUNT_AGGREGATES,
            history.OUTFLOW_AGGREGATES,
        )
        self._thresholds = thresholds

    def take_in(self, version: int, transactions: DataFrame) -> None:
        """Process a batch. Versions increase from 0; the latest can be replayed after a failure."""
        pin_thresholds(transactions.sparkSession, self._path, self._thresholds)
        batch_df = with_limits(transactions.where(HAS_USER), self._thresholds)
        retraction_candidates, _ = run_concurrently(
            batch_df.sparkSession,
            lambda: self._update_account_alerts(version, batch_df),
            lambda: self._payers.add(version, filter_payments(batch_df)),
        )
        newly_alerted = self._payers.alerted.written(version).select("user_id")
        affected_users = self._alerts.touched_since(version).union(newly_alerted)
        rule = catalog.SHARED_ADDRESS
        address_alerts = self._payers.alerted.lookup(affected_users).select(
            "user_id",
            *named_exprs(
                rule=quote_literal(rule.code), severity=quote_literal(rule.severity)
            ),
        )
        alerts = address_alerts.union(
            self._alerts.lookup(affected_users).select(*address_alerts.columns)
        )
        self._scores.commit(
            version, risk_scores(alerts), replacing=retraction_candidates
        )

    def alerts(self) -> DataFrame:
        """Return the current alerts."""
        payers = with_limits(self._payers.shared(), self._thresholds)
        address_alerts = explain(payers, [catalog.SHARED_ADDRESS])
        return self._alerts.read().union(address_alerts.select(*ALERT_COLUMNS))

    def scores(self) -> DataFrame:
        """Return the current score of every flagged user."""
        return self._scores.read()

    def _update_account_alerts(self, version: int, batch_df: DataFrame) -> DataFrame:
        """Write alerts for the batch's users and return the users who may no longer have any."""
        recomputed = self._movements.add(version, batch_df, history.outflow_news)
        outflow = self._movements.outflow_totals(version, recomputed, self._accounts)
        accounts = self._accounts.add(
            version, findings.amount_totals(batch_df), outflow, recomputed.facts
        )
        metrics = with_limits(history.with_highlights(accounts), self._thresholds)
        # Amount and payer aggregates only grow, so only alerts on notable days can be retracted.
        retraction_candidates = accounts.where("was_notable")
        self._alerts.commit(
            version,
            explain(metrics, catalog.ACCOUNT_RULES),
            replacing=retraction_candidates,
        )
        return retraction_candidates


class IncrementalLoader:
    """Loads a ledger into an ``IncrementalScreener`` in booking order, tracking a high-water mark."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self.monitor = IncrementalScreener(spark, path, thresholds)
        self.done = StoredTable(
            spark, f"{path}/loads", "booked_until timestamp_ntz, n_rows bigint"
        )
        self._keep = IterationCheckpointer()

    def load_until(self, transfers: DataFrame, cutoff: datetime.datetime) -> None:
        """Ingest the rows booked since the last completed load, up to and including ``cutoff``.

        A load is recorded only after all its tables are written, so the next call retries an
        incomplete load and skips a completed one.
        """
        high_water_mark = self.done.read().selectExpr("max(booked_until)").first()[0]
        if high_water_mark is not None and cutoff <= high_water_mark:
            return
        version = self.done.latest_version() + 1
        new_transfers = filter_time_range(
            transfers, "booked_at", high_water_mark, cutoff
        )
        batch_df = self._keep(new_transfers.select(*SCREENED_COLUMNS))
        self.monitor.take_in(version, batch_df)
        load_record = batch_df.agg(
            *named_exprs(booked_until=f"TIMESTAMP_NTZ '{cutoff}'", n_rows="count(*)")
        )
        self.done.commit(version, load_record)
