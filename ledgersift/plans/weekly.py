"""Weekly monitoring: weeks start on Monday at 00:00 and are screened and rerun independently."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.expressions import WEEK_START, named_exprs
from ledgersift.operators.lineage import materialize
from ledgersift.rules.scoring import SCORE_SCHEMA, WEIGHT, risk_scores
from ledgersift.rules.screening import (
    ALERT_COLUMNS,
    ALERT_SCHEMA,
    SCREENED_COLUMNS,
    screen,
)
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from ledgersift.sources.tables import write_and_read_table, write_table


def compute_weekly_alerts(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Screen all weeks in one pass, excluding rows with a null timestamp."""
    with_week_start = transactions.where("ts IS NOT NULL").select(
        "*", *named_exprs(week_start=WEEK_START)
    )
    return screen(with_week_start, thresholds, by=["week_start"])


def compute_weekly_score_changes(
    transactions: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return week-over-week changes in each user's score, given ``compute_weekly_alerts`` output.

    A week without alerts scores 0. Weeks after that of the latest transaction are excluded.
    """
    last_week = transactions.selectExpr("max(ts) AS ts").selectExpr(WEEK_START).scalar()
    return (
        alerts.selectExpr("*", "explode(array(0, 7)) AS days_later")
        .groupBy("user_id", *named_exprs(week_start="date_add(week_start, days_later)"))
        .agg(
            *named_exprs(
                risk_score=f"sum(IF(days_later = 0, {WEIGHT}, 0))",
                previous_score=f"sum(IF(days_later = 7, {WEIGHT}, 0))",
            )
        )
        .where("risk_score != previous_score")
        .where(F.col("week_start") <= last_week)
        .select(
            "*",
            *named_exprs(movement="""CASE WHEN previous_score = 0 THEN 'new'
                    WHEN risk_score = 0 THEN 'cleared'
                    WHEN risk_score > previous_score THEN 'up' ELSE 'down' END"""),
        )
    )


def get_middle_and_last_week(
    transactions: DataFrame,
) -> tuple[datetime.date | None, ...]:
    """Return the start dates of the median and last weeks with transactions, or ``(None, None)``."""
    weeks = (
        transactions.selectExpr(f"unix_date({WEEK_START}) AS day").dropna().distinct()
    )
    day_exprs = ("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY day))", "max(day)")
    return tuple(
        weeks.selectExpr(
            *(f"date_from_unix_date({expr})" for expr in day_exprs)
        ).first()
    )


def require_monday(week_start: datetime.date) -> None:
    """Raise ``ValueError`` unless ``week_start`` is a Monday."""
    if week_start.weekday() != 0:
        raise ValueError(
            f"weeks start on Monday, but {week_start} is a {week_start:%A}"
        )


@dataclass(frozen=True)
class WeeklyScreeningJob:
    """Maintains the ``alerts`` and ``risk_scores`` tables under ``path``, partitioned by week.

    ``run_all`` and ``rerun`` overwrite their output, so an interrupted run is safe to retry.
    """

    spark: SparkSession
    path: str
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    def run_all(self, transactions: DataFrame) -> None:
        """Screen the full history and overwrite all partitions."""
        alerts = compute_weekly_alerts(transactions, self.thresholds).hint(
            "rebalance", "week_start"
        )
        stored_alerts = write_and_read_table(
            alerts, f"{self.path}/alerts", "week_start"
        )
        scores = risk_scores(stored_alerts, by=["week_start"]).hint(
            "rebalance", "week_start"
        )
        write_table(scores, f"{self.path}/risk_scores", "week_start")

    def rerun(self, transactions: DataFrame, week_start: datetime.date) -> None:
        """Screen one week and overwrite only its partition, even if it now has no alerts."""
        require_monday(week_start)
        week_filter = f"ts >= TIMESTAMP_NTZ '{week_start}' AND ts < TIMESTAMP_NTZ '{week_start}' + INTERVAL 7 DAYS"
        # Materialize the week's rows so that each rule does not rescan the full history.
        week_df = materialize(transactions.where(week_filter).select(*SCREENED_COLUMNS))
        stored_alerts = write_and_read_table(
            screen(week_df, self.thresholds),
            f"{self.path}/alerts/week_start={week_start}",
        )
        write_table(
            risk_scores(stored_alerts),
            f"{self.path}/risk_scores/week_start={week_start}",
        )

    def alerts(self) -> DataFrame:
        """Return the stored alerts for all weeks."""
        return self._read("alerts", ALERT_SCHEMA).select("week_start", *ALERT_COLUMNS)

    def scores(self) -> DataFrame:
        """Return the stored scores for all weeks."""
        return self._read("risk_scores", SCORE_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, week_start date").parquet(
            f"{self.path}/{table}"
        )
