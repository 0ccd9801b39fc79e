"""Spark session setup and the shared checkpoint directory used by jobs."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ledgersift.sources.filesystem import get_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Results never depend on these settings, so any other session works as well.
JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Let AQE use a shuffled hash join, avoiding a sort, if all partitions of one side are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One screening run generates more classes than the default codegen cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings and any ``overrides`` applied."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=JOB_SETTINGS | (overrides or {})).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it gets a temporary directory,
    which is deleted when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder shared by the cluster"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgersift-")
        fs, temp_path = get_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(temp_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/ledgersift/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that Spark cannot resize at runtime.

    Uses the session's setting, or one partition per core in local mode if it is unset.
    """
    if _is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Overlapping the actions keeps executors busy while one of them waits on straggler tasks.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")
