"""Streaming risk scoring across all monitoring rules."""

from typing import override

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import HAS_USER
from ledgersift.plans.incremental import IncrementalScreener
from ledgersift.rules.screening import SCREENED_COLUMNS
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from ledgersift.streaming.job import StreamingJob


class RiskScores(StreamingJob):
    """Incrementally scores all six rules, matching a full recompute over the data seen so far."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, path, thresholds)
        self._monitor = IncrementalScreener(spark, path, thresholds)

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(HAS_USER).select(*SCREENED_COLUMNS)

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        self._monitor.take_in(version, self.staged(batch_df))

    @override
    def current(self) -> DataFrame:
        return self._monitor.scores()

    def alerts(self) -> DataFrame:
        """Return the alerts that contribute to the current scores, with their descriptions."""
        return self._monitor.alerts()
