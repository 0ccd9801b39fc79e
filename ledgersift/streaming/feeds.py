"""Parquet streaming sources: a landing directory, or a stored table replayed in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators.lineage import estimate_size_bytes
from ledgersift.operators.ranking import sort_with_salt
from ledgersift.sources.filesystem import set_sequential_mtimes, is_write_complete
from ledgersift.sources.tables import TABLE_SCHEMAS, read_table, table_path, write_table

ARRIVAL_ORDER = {
    "transfers": ("booked_at", "tx_id"),
    "transfer_lines": ("received_at", "line_id"),
}
CHUNK_BYTES = 8 * 2**20


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files arriving in ``input_dir``, using the schema of ``table_name``."""
    # By default Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    work_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches, to backfill or test a job.

    The table is streamed in place. Since a file cannot span micro-batches, a table with too few
    files is first split by arrival time into chunks under ``work_dir``. Later replays with the
    same directory reuse those chunks so that the job can resume.
    """
    df = read_table(spark, data_dir, table_name)
    source_path = table_path(data_dir, table_name)
    n_files = len(df.inputFiles())
    if n_files < n_batches:
        source_path = f"{work_dir}/pieces"
        if not is_write_complete(spark, f"{work_dir}/pieces"):
            _write_chunks(df, ARRIVAL_ORDER[table_name], n_batches, source_path)
        n_files = len(spark.read.schema(df.schema).parquet(source_path).inputFiles())
    return read_feed(spark, source_path, table_name, max(1, round(n_files / n_batches)))


def _write_chunks(
    df: DataFrame, sort_cols: tuple[str, ...], n_batches: int, path: str
) -> None:
    chunks_per_batch = max(
        1, math.ceil(estimate_size_bytes(df) / n_batches / CHUNK_BYTES)
    )
    write_table(
        sort_with_salt(df, *sort_cols, n_parts=n_batches * chunks_per_batch), path
    )
    # The file source reads the oldest file first. Any order is correct; arrival order is cheapest.
    set_sequential_mtimes(df.sparkSession, path)
