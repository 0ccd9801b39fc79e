"""Streaming jobs that screen the destination addresses of withdrawals."""

from typing import override

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import IS_WITHDRAWAL, named_exprs
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.plans.payers import PAYER_KEYS, AddressPayerStore
from ledgersift.rules.features import filter_payments
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from ledgersift.rules.watchlist import join_active_listings
from ledgersift.streaming.job import StreamingJob


class SharedAddressesJob(StreamingJob):
    """Flags every payer of an address once it becomes shared, including earlier payers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(spark, path, thresholds)
        self.payers = AddressPayerStore(spark, path, thresholds.shared_min_users)

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_payments(stream_df).select(*PAYER_KEYS)

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        self.payers.add(version, self.staged(batch_df))

    @override
    def current(self) -> DataFrame:
        return self.payers.shared()


class WatchlistHitsJob(StreamingJob):
    """Logs withdrawals to addresses on the watchlist at transaction time, once per transaction."""

    output_mode = "update"
    COLUMNS = ("tx_id", "user_id", "to_address", "amount_usd", "ts")
    SCHEMA = """tx_id bigint, user_id string, to_address string, amount_usd decimal(18,2),
        ts timestamp_ntz, entry_id bigint, category string"""

    def __init__(self, spark: SparkSession, path: str, watched: DataFrame) -> None:
        super().__init__(spark, path)
        self._watched = watched
        self.hits = self.table("hits", self.SCHEMA)

    @override
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Join before deduplicating so that the state store holds only watchlist hits.
        withdrawals = stream_df.where(IS_WITHDRAWAL).select(*self.COLUMNS)
        return _deduplicate_stream(
            join_active_listings(withdrawals, self._watched, "to_address")
        )

    @override
    def store(self, batch_df: DataFrame, version: int) -> None:
        hits = self.staged(batch_df)
        matched_listings = join_active_listings(
            hits, self._watched, "to_address", "inner"
        )
        self.hits.commit(
            version, top_n_per_group(matched_listings, ["tx_id"], "entry_id", 1)
        )

    @override
    def current(self) -> DataFrame:
        return self.hits.read()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once. Requires the ``update`` output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. In a streaming query ``current_timestamp()`` is the micro-batch
    timestamp, which stays the same when the batch is retried.
    """
    grouped = stream_df.select(
        "*", *named_exprs(seen_at="current_timestamp()")
    ).groupBy(*stream_df.columns)
    distinct_df = grouped.agg(*named_exprs(is_first="min(seen_at) = max(seen_at)"))
    return distinct_df.where("is_first").drop("is_first")
