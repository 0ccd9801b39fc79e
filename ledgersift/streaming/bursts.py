"""Streaming sessionization of withdrawals into bursts.

Spark's session windows either need a watermark or rewrite every session in each micro-batch, and
they process an entire account in one task. Instead, each batch is pre-aggregated to one interval
per user and clock hour, and those intervals are merged with the adjacent stored bursts.
"""

import math
from typing import override

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import DAY, named_exprs, sum_amount
from ledgersift.operators.joins import union_all
from ledgersift.operators.timeline import Days
from ledgersift.rules.features import filter_timed_withdrawals
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from ledgersift.streaming.job import StreamingJob

SESSION_GAP = "INTERVAL 1 HOUR"


class WithdrawalBurstsJob(StreamingJob):
    """Flags sessions of withdrawals at most an hour apart whose count exceeds the daily limit.

    Shorter sessions are also stored, since a late-arriving row can extend or merge them. Their low
    row count bounds their duration, so they are partitioned by ``short_week`` and each batch reads
    only the partitions near its own dates.
    """

    SCHEMA = """user_id string, started_at timestamp_ntz, ended_at timestamp_ntz,
        n_withdrawals bigint, total_usd decimal(38,2), short_week date"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, path, thresholds)
        self._limit = thresholds.daily_withdrawal_limit
        keys = ("user_id", "started_at", "short_week")
        self._bursts = self.table(
            "bursts", self.SCHEMA, *keys, partition_by=["short_week"]
        )

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_timed_withdrawals(stream_df).select("user_id", "ts", "amount_usd")

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        withdrawals = self.staged(batch_df)
        hourly_intervals = withdrawals.groupBy(
            "user_id", *named_exprs(day=DAY, hour="hour(ts)")
        ).agg(
            *named_exprs(
                started_at="min(ts)",
                ended_at="max(ts)",
                n_withdrawals="count(*)",
                total_usd=sum_amount("amount_usd"),
            )
        )
        nearby_days = Days.around(
            withdrawals, before=math.ceil(self._limit / 24), after=1
        )
        partition_filter = (
            f"short_week IS NULL OR {nearby_days.touch_week('short_week')}"
        )
        stored_bursts = self._bursts.lookup(
            withdrawals.select("user_id"), version, partition_filter
        )
        week_expr = (
            f"IF(n_withdrawals <= {self._limit}, trunc(date(started_at), 'week'), NULL)"
        )
        merged = _merge(union_all([stored_bursts, hourly_intervals])).select(
            "*", *named_exprs(short_week=week_expr)
        )
        self._bursts.commit(version, merged, replacing=stored_bursts)

    @override
    def current(self) -> DataFrame:
        return self._bursts.read(where="short_week IS NULL").drop("short_week")


def _merge(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals that are at most ``SESSION_GAP`` apart.

    The input has at most two intervals per user and clock hour.
    """
    window_spec = "PARTITION BY user_id ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr(
            "*", f"started_at > {prev_max_end} + {SESSION_GAP} AS after_pause"
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS burst_no")
        .groupBy("user_id", "burst_no")
        .agg(
            *named_exprs(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                n_withdrawals="sum(n_withdrawals)",
                total_usd="sum(total_usd)",
            )
        )
    )
