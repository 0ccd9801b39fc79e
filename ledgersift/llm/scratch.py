"""Temporary storage that limits a multi-phase job's disk usage to that of its largest phase."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgersift.session import new_checkpoint_path
from ledgersift.sources.filesystem import get_hadoop_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SCRATCH_SPARK_CONF = {
    SHUFFLE_CLEANUP_SETTING: "true",
    # Block contents depend on row order, which can change when a task is retried after a shuffle.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


class ScratchSpace:
    """Context manager that writes intermediate tables to shared storage and deletes them on exit.

    Within the context, Spark deletes each phase's shuffle files as soon as its table is written.
    If an executor is lost, at most the current phase is recomputed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_checkpoint_path(spark, "phases")
        self._n_tables = 0

    def __enter__(self) -> Self:
        self._former_settings = {
            key: self._spark.conf.get(key) for key in SCRATCH_SPARK_CONF
        }
        self._configure(SCRATCH_SPARK_CONF)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._configure(self._former_settings)
        filesystem, path = get_hadoop_path(self._spark, self._folder)
        filesystem.delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table that stays readable until the context exits."""
        self._n_tables += 1
        path = f"{self._folder}/{self._n_tables}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def _configure(self, settings: dict[str, str]) -> None:
        for key, value in settings.items():
            self._spark.conf.set(key, value)
