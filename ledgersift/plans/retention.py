"""Archives old transactions, unless an alert or a case still depends on them."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.operators.joins import skew_join, union_all
from ledgersift.reports.audit import alert_transactions
from ledgersift.sources.stored import StoredTable
from ledgersift.sources.tables import TABLE_SCHEMAS

DECISION_SCHEMA = "tx_id bigint, status string, cutoff timestamp_ntz"


class RetentionManager:
    """Manages a ``ledger`` (including duplicates), its ``archive`` and retention ``decisions``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.ledger = StoredTable(
            spark, f"{path}/ledger", TABLE_SCHEMAS["transfers"], ["tx_id"]
        )
        self.archive = StoredTable(spark, f"{path}/archive", TABLE_SCHEMAS["transfers"])
        self.decisions = StoredTable(
            spark, f"{path}/decisions", DECISION_SCHEMA, ["tx_id"]
        )

    def start_from(self, transfers: DataFrame) -> None:
        """Initialize the ledger with ``transfers``. Does nothing if it already exists."""
        if self.ledger.latest_version() < 0:
            self.ledger.commit(0, transfers)

    def retire(self, cutoff: datetime.datetime, case_reviews: DataFrame) -> None:
        """Archive transactions booked before ``cutoff``, unless held as ``evidence`` or for a ``case``.

        Decisions are computed once per cutoff and stored first, so a rerun only finishes applying them.
        """
        self._carry_out()
        last_cutoff = self.decisions.read().selectExpr("max(cutoff)").first()[0]
        if last_cutoff is None or last_cutoff < cutoff:
            self.decisions.upsert(self._decide(cutoff, case_reviews))
            self._carry_out()

    def inventory(self) -> DataFrame:
        """List each transaction in the ledger and archive with its ``status`` and ``n_rows``."""
        retained, archived = (
            table.read()
            .groupBy("tx_id", "user_id", "booked_at")
            .agg(*named_exprs(n_rows="count(*)"))
            for table in (self.ledger, self.archive)
        )
        retained = retained.join(self.decisions.read(), "tx_id", "left").fillna(
            {"status": "recent"}
        )
        combined = union_all(
            [retained, archived.selectExpr("*", "'archived' AS status")]
        )
        return combined.select("tx_id", "user_id", "booked_at", "status", "n_rows")

    def _decide(self, cutoff: datetime.datetime, case_reviews: DataFrame) -> DataFrame:
        transactions = self.ledger.read()
        cutoff_sql = f"TIMESTAMP_NTZ '{cutoff}'"
        expired = (
            transactions.where(f"booked_at < {cutoff_sql}")
            .select("tx_id", "user_id")
            .distinct()
        )
        evidence = alert_transactions(transactions).selectExpr(
            "tx_id", "'evidence' AS for_alert"
        )
        uncleared_reviews = case_reviews.where("suspicious IS NOT false")
        case_holds = uncleared_reviews.selectExpr("user_id", "'case' AS held")
        expired = skew_join(
            expired, case_holds.distinct(), ["user_id"], "left", "user_id IS NOT NULL"
        )
        return expired.join(evidence.distinct(), "tx_id", "left").select(
            "tx_id",
            *named_exprs(
                status="coalesce(for_alert, held, 'archived')", cutoff=cutoff_sql
            ),
        )

    def _carry_out(self) -> None:
        """Apply the latest decisions if pending: copy rows to the archive, then delete the originals."""
        version = self.decisions.latest_version()
        if version >= self.ledger.latest_version() >= 0:
            ids_to_archive = (
                self.decisions.written(version)
                .where("status = 'archived'")
                .select("tx_id")
            )
            rows_to_archive = self.ledger.lookup(ids_to_archive)
            self.archive.commit(version, rows_to_archive)
            self.ledger.commit(
                version + 1, rows_to_archive.limit(0), replacing=ids_to_archive
            )
