"""Keeps stored alerts in sync with a changing ledger, and writes every change to an audit log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.operators.joins import union_all
from ledgersift.operators.lineage import materialize
from ledgersift.plans.ledger import Ledger
from ledgersift.rules.catalog import RULES, Rule
from ledgersift.rules.screening import (
    SCREENED_COLUMNS,
    STORED_ALERT_KEYS,
    STORED_ALERT_SCHEMA,
    generate_alerts,
    subject_key_sql,
)
from ledgersift.rules.thresholds import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    pin_thresholds,
    with_limits,
)
from ledgersift.session import run_concurrently
from ledgersift.sources.stored import StoredTable

AUDIT_SCHEMA = """ledger_version bigint, user_id string, rule string, detail string,
    evidence string, copies_before bigint, copies_after bigint"""


class AlertStore:
    """Stores a ledger's ``alerts`` under the ledger's version numbers, with an ``audit_log``.

    The log has one row for each distinct alert that a refresh removed or added. The thresholds must
    not change for a given ``path``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ledger: Ledger,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self.alerts = StoredTable(
            spark, f"{path}/alerts", STORED_ALERT_SCHEMA, STORED_ALERT_KEYS
        )
        self.audit_log = StoredTable(spark, f"{path}/audit_log", AUDIT_SCHEMA)
        self._spark = spark
        self._path = path
        self._ledger = ledger.rows
        self._thresholds = thresholds

    def refresh(self) -> int:
        """Update the alerts to the latest ledger version and return that version.

        The first call screens the full ledger. Later calls screen only the users and addresses that
        appear in any version of a changed transaction.
        """
        pin_thresholds(self._spark, self._path, self._thresholds)
        version = self._ledger.latest_version()
        if self.alerts.latest_version() < 0 <= version:
            self.alerts.commit(version, self._screen(self._ledger.read(), RULES))
        # First complete any refresh that failed after writing its log, so it is logged only once.
        self._advance_to(self.audit_log.latest_version())
        self._advance_to(version)
        return version

    def outcomes(self, since: int) -> DataFrame:
        """Return whether alerts were ``raised``, ``withdrawn`` or ``changed``, per user and rule.

        The current alerts are compared with those from before ledger version ``since``.
        """
        net_changes = (
            self.audit_log.read(where=f"ledger_version >= {since}")
            .groupBy("user_id", "rule", "detail", "evidence")
            .agg(*named_exprs(gained="sum(copies_after - copies_before)"))
            .where("gained != 0")
            .groupBy("user_id", "rule")
            .agg(*named_exprs(gained="sum(gained)"))
        )
        previous_counts = self.alerts.read(since).groupBy("user_id", "rule").count()
        counts = net_changes.join(previous_counts, ["user_id", "rule"], "left").fillna(
            {"count": 0}
        )
        return counts.select(
            "user_id",
            "rule",
            *named_exprs(
                outcome="""CASE WHEN count = 0 THEN 'raised'
                    WHEN count + gained = 0 THEN 'withdrawn' ELSE 'changed' END""",
                n_before="count",
                n_after="count + gained",
            ),
        )

    def _advance_to(self, version: int) -> None:
        if version <= (screened_version := self.alerts.latest_version()):
            return
        changed_rows = self._ledger.versions_between(screened_version + 1, version + 1)
        affected_keys = materialize(changed_rows.select("user_id", "to_address"))
        new_alerts = materialize(
            union_all(
                run_concurrently(
                    self._spark,
                    lambda: self._rescreen(affected_keys, "user_id", version),
                    lambda: self._rescreen(affected_keys, "to_address", version),
                )
            )
        )
        subjects_sql = (
            f"array({subject_key_sql('user_id')}, {subject_key_sql('to_address')})"
        )
        stale_alerts = self.alerts.lookup(
            affected_keys.selectExpr(f"explode({subjects_sql}) AS subject")
        )
        self.audit_log.commit(version, _diff_alerts(stale_alerts, new_alerts, version))
        self.alerts.commit(version, new_alerts, replacing=stale_alerts)

    def _rescreen(
        self, affected_keys: DataFrame, subject: str, version: int
    ) -> DataFrame:
        lookup_keys = affected_keys.select(subject).dropna()
        transactions = self._ledger.lookup(lookup_keys, before=version + 1).select(
            *SCREENED_COLUMNS
        )
        return self._screen(
            materialize(transactions),
            [rule for rule in RULES if rule.subject == subject],
        )

    def _screen(self, transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        return generate_alerts(with_limits(transactions, self._thresholds), rules)


def _diff_alerts(before: DataFrame, after: DataFrame, version: int) -> DataFrame:
    combined = union_all(
        [
            before.selectExpr("*", "true AS is_old"),
            after.selectExpr("*", "false AS is_old"),
        ]
    )
    alert_counts = combined.groupBy("user_id", "rule", "detail", "evidence").agg(
        *named_exprs(
            ledger_version=str(version),
            copies_before="count_if(is_old)",
            copies_after="count_if(NOT is_old)",
        )
    )
    return alert_counts.where("copies_before != copies_after")
