"""Streaming jobs for the account-level rules."""

from typing import override

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import DAY, HAS_USER, HAS_USER_AND_TS, named_exprs
from ledgersift.operators.lanes import KeyStrategy
from ledgersift.plans import history
from ledgersift.rules import catalog, findings
from ledgersift.rules.features import MOVEMENT_COLUMNS, filter_timed_withdrawals
from ledgersift.rules.screening import ALERT_SCHEMA, explain
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds, with_limits
from ledgersift.streaming.job import StreamingJob


class AmountRulesJob(StreamingJob):
    """Maintains the large-transaction and structuring alerts, including their descriptions."""

    RULES = (catalog.LARGE_TRANSACTION, catalog.STRUCTURING)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, path, thresholds)
        self.alerts = self.table("alerts", ALERT_SCHEMA, "user_id")
        self._accounts = history.AccountStateTable(
            spark, f"{path}/accounts", history.AMOUNT_AGGREGATES
        )

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_relevant = f"{HAS_USER} AND ({findings.IS_LARGE} OR {findings.IS_IN_BAND})"
        return (
            with_limits(stream_df, self.thresholds)
            .where(is_relevant)
            .select(*MOVEMENT_COLUMNS)
        )

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        transactions = with_limits(self.staged(batch_df), self.thresholds)
        updated_accounts = self._accounts.add(
            version, findings.amount_totals(transactions)
        )
        self.alerts.commit(
            version, explain(with_limits(updated_accounts, self.thresholds), self.RULES)
        )

    @override
    def current(self) -> DataFrame:
        return self.alerts.read()


class RapidFireJob(StreamingJob):
    """Upserts a user's daily withdrawal count as soon as it exceeds the daily limit."""

    output_mode = "update"
    SCHEMA = """user_id string, day date, n_withdrawals bigint,
        first_ts timestamp_ntz, last_ts timestamp_ntz"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, path, thresholds)
        self.alerts = self.table("alerts", self.SCHEMA, "user_id", "day")

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        by_user_day = filter_timed_withdrawals(stream_df).groupBy(
            "user_id", *named_exprs(day=DAY)
        )
        daily_counts = by_user_day.agg(
            *named_exprs(
                n_withdrawals="count(*)", first_ts="min(ts)", last_ts="max(ts)"
            )
        )
        return daily_counts.where(
            f"n_withdrawals > {self.thresholds.daily_withdrawal_limit}"
        )

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        self.alerts.commit(version, batch_df)

    @override
    def current(self) -> DataFrame:
        return self.alerts.read()


class HighVelocityJob(StreamingJob):
    """Flags users whose rolling outflow reached the limit, with the peak and first breach time."""

    SCHEMA = """user_id string, peak_usd decimal(38,2), peak_at timestamp_ntz,
        first_breach_at timestamp_ntz, total_usd decimal(38,2)"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, path, thresholds)
        self.alerts = self.table("alerts", self.SCHEMA, "user_id")
        self._movements = history.MovementLog(spark, f"{path}/movements", thresholds)
        self._accounts = history.AccountStateTable(
            spark, f"{path}/accounts", history.OUTFLOW_AGGREGATES
        )

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_timed_withdrawals(stream_df).select(
            *MOVEMENT_COLUMNS, "direction"
        )

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        withdrawals = with_limits(batch_df, self.thresholds)
        affected_days = self._movements.add(version, withdrawals, history.outflow_news)
        updates = (
            self._movements.outflow_totals(version, affected_days, self._accounts),
            affected_days.facts,
        )
        updated_accounts = history.with_highlights(
            self._accounts.add(version, *updates)
        )
        alerts = updated_accounts.where(catalog.HIGH_VELOCITY.fires).select(
            "*",
            *named_exprs(
                peak_usd="peak.usd", peak_at="peak.ts", total_usd="outflow_usd"
            ),
        )
        # A late-arriving reversal can bring a window back under the limit, retracting its alert.
        self.alerts.commit(
            version, alerts, replacing=updated_accounts.where("was_notable")
        )

    @override
    def current(self) -> DataFrame:
        return self.alerts.read()


class PassThroughJob(StreamingJob):
    """Flags material deposits whose subsequent outflow is currently in the forwarding ratio range.

    An alert is retracted if later withdrawals push the deposit's ratio out of that range.
    """

    SCHEMA = """tx_id bigint, user_id string, ts timestamp_ntz, amount_usd decimal(18,2),
        sent_usd decimal(38,2), ratio double, day date"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, path, thresholds)
        self.alerts = self.table("alerts", self.SCHEMA, "user_id", "tx_id")
        self._movements = history.MovementLog(spark, f"{path}/movements", thresholds)

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(HAS_USER_AND_TS).select(*MOVEMENT_COLUMNS, "direction")

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        transactions = with_limits(batch_df, self.thresholds)
        affected_days = self._movements.add(
            version, transactions, self._forwarded_deposits
        )
        self.alerts.commit(
            version,
            affected_days.facts,
            replacing=self.alerts.lookup(affected_days.stale, version),
        )

    @override
    def current(self) -> DataFrame:
        return self.alerts.read().drop("day")

    @staticmethod
    def _forwarded_deposits(movements: DataFrame, strategy: KeyStrategy) -> DataFrame:
        windows = findings.compute_rule_windows(
            findings.prune_movements(movements, strategy), strategy
        )
        columns = [*MOVEMENT_COLUMNS, "window_usd AS sent_usd", "ratio", "day"]
        forwarded = windows.where(f"is_stale AND {findings.IS_FORWARDED}")
        return forwarded.selectExpr(*columns).distinct()
