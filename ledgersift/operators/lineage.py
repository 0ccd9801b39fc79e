"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation

from ledgersift.functions.expressions import named_exprs
from ledgersift.session import new_checkpoint_path, get_checkpoint_dir
from ledgersift.sources.filesystem import get_hadoop_path, read_parquet_row_count

# Inputs below this size are read in full, without first checking how to prune or split them.
SMALL_INPUT_SETTING = "spark.ledgersift.smallInputBytes"
DEFAULT_SMALL_INPUT = 4 * 2**20

Keep = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table that lasts until the application exits.

    Downstream reads get column pruning, predicate pushdown and accurate size statistics.
    """
    return IterationCheckpointer()(rows)


class IterationCheckpointer:
    """Materializes each iteration of a loop, deleting the previous one after a successful write."""

    def __init__(self) -> None:
        self._latest = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        scratch_path = new_checkpoint_path(spark, "scratch")
        rows.write.parquet(scratch_path)
        filesystem, hadoop_path = get_hadoop_path(spark, scratch_path)
        filesystem.deleteOnExit(hadoop_path)
        if self._latest is not None:
            filesystem.delete(self._latest, True)
            filesystem.cancelDeleteOnExit(self._latest)
        self._latest = hadoop_path
        return spark.read.schema(rows.schema).parquet(scratch_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, which has less startup overhead than a table."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def keep_and_measure(
    rows: DataFrame, metric: str = "count(*)", keep: Keep = materialize
) -> tuple[DataFrame, Any]:
    """Persist ``rows`` using ``keep`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    persisted_df = keep(rows.observe(observation, *named_exprs(metric=metric)))
    return persisted_df, observation.get["metric"]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether ``rows`` is below the small-input size threshold, without running a job.

    Duplicates compress to almost nothing, so ``max_rows`` also limits the row count of the
    underlying Parquet files.
    """
    spark = rows.sparkSession
    if estimate_size_bytes(rows) >= int(
        spark.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT))
    ):
        return False
    if max_rows is None:
        return True
    files = rows.inputFiles()
    is_parquet = all(file.endswith(".parquet") for file in files)
    return (
        is_parquet
        and sum(read_parquet_row_count(spark, file) for file in files) <= max_rows
    )
