"""Streaming ingestion of raw CSV lines."""

from typing import override

from pyspark.sql import DataFrame, SparkSession

from ledgersift.session import run_concurrently
from ledgersift.sources import deliveries
from ledgersift.sources.deliveries import LINEAGE_SCHEMA
from ledgersift.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from ledgersift.streaming.job import StreamingJob


class IngestJob(StreamingJob):
    """Upserts the latest received version of each transaction and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = f"{TRANSACTION_SCHEMA}, {LINEAGE_SCHEMA}, n_versions bigint"
        self.transactions = self.table("transactions", schema, "tx_id")
        self.quarantine = self.table(
            "quarantine", f"{LINEAGE_SCHEMA}, raw_line string, reason string"
        )

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deliveries.validate_lines(stream_df)

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        validated_df = self.staged(batch_df)
        accepted_df = deliveries.filter_accepted_rows(validated_df).selectExpr(
            "*", "1L AS n_versions"
        )
        versioned_cols = [
            "received_at",
            "line_id",
            "file_name",
            *TRANSACTION_COLUMNS[1:],
        ]
        latest_expr = f"max(struct({', '.join(versioned_cols)}))"
        merge_exprs = {name: f"{latest_expr}.{name}" for name in versioned_cols}
        merge_exprs["n_versions"] = "sum(n_versions)"
        run_concurrently(
            self.spark,
            lambda: self.transactions.accumulate(version, accepted_df, **merge_exprs),
            lambda: self.quarantine.commit(
                version, deliveries.filter_rejected_lines(validated_df)
            ),
        )

    @override
    def current(self) -> DataFrame:
        return self.transactions.read()
