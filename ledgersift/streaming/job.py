"""Base class for streaming jobs that update stored tables with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds, pin_thresholds
from ledgersift.session import PARTITIONS_SETTING, get_shuffle_partitions
from ledgersift.sources.stored import StoredTable

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming query whose checkpoint and tables are stored under ``path``.

    On restart, Spark retries the uncommitted micro-batch with the same rows and batch ID. Tables
    use the batch ID as their version, so writes are idempotent: a retry overwrites the output of
    the previous attempt.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.thresholds = thresholds

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame; Spark manages any state this requires."""

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger_kwargs) -> StreamingQuery:
        """Start or resume the job, passing ``trigger_kwargs`` to ``DataStreamWriter.trigger``."""
        pin_thresholds(self.spark, self.path, self.thresholds)
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**(trigger_kwargs or {"processingTime": "0 seconds"}))
            .foreachBatch(self.store)
        )
        settings = STATE_SETTINGS | {
            PARTITIONS_SETTING: str(get_shuffle_partitions(self.spark))
        }
        with _temporary_conf_defaults(stream_df.sparkSession, settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.current()

    def staged(self, batch_df: DataFrame) -> DataFrame:
        """Stage a micro-batch as Parquet for repeated reads, overwriting the previous one."""
        batch_df.write.parquet(f"{self.path}/batch", mode="overwrite")
        return self.spark.read.schema(batch_df.schema).parquet(f"{self.path}/batch")

    def table(self, name: str, schema: str, *keys: str, **table_options) -> StoredTable:
        """Declare a stored table under the job's path."""
        return StoredTable(
            self.spark, f"{self.path}/{name}", schema, keys, **table_options
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set.

    A streaming query copies the session config on start, so they can be unset afterwards.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
