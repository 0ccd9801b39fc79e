"""Helpers for running Python tasks on Arrow batches of bounded size."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.llm.arrays import RaggedArray, run_offsets
from ledgersift.session import get_shuffle_partitions

MEGABYTE = 1 << 20

# Maps a record batch to output columns by name, as NumPy arrays, Arrow arrays or lists.
BlockFunction = Callable[[pa.RecordBatch], dict]


def map_blocks(
    rows: DataFrame,
    work: BlockFunction,
    schema: str,
    block_bytes: int = MEGABYTE,
    size_col: str = "text",
) -> DataFrame:
    """Apply ``work`` to blocks of rows, each with about ``block_bytes`` in ``size_col``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes, size_col):
            yield pa.RecordBatch.from_pydict(work(block), arrow_schema)

    return rows.mapInArrow(process_blocks, schema)


def map_buckets(rows: DataFrame, work: BlockFunction, schema: str) -> DataFrame:
    """Apply ``work`` to all rows of each ``bucket``, assigning buckets to tasks round-robin."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(run_offsets(batch["bucket"].to_numpy()))
        )
        for _, bucket_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
            yield pa.RecordBatch.from_pydict(
                work(pa.concat_batches(list(bucket_runs))), arrow_schema
            )

    n_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned_df = rows.repartitionById(
        n_partitions, F.expr(f"int(pmod(bucket, {n_partitions}))")
    )
    return partitioned_df.sortWithinPartitions("bucket").mapInArrow(
        process_buckets, schema
    )


def pack_by_bucket(
    records: dict[str, np.ndarray],
    partition_keys: np.ndarray,
    n_buckets: int,
    pack: Callable[[RaggedArray], pa.Array] = RaggedArray.to_lists,
) -> dict:
    """Pack records into one row of arrays per ``bucket`` (``partition_keys % n_buckets``)."""
    bucket_ids = (partition_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    packed = {
        name: pack(RaggedArray(values[order], offsets))
        for name, values in records.items()
    }
    return {"bucket": bucket_ids[order[offsets[:-1]]], **packed}


def bucket_count(spark: SparkSession, total_size: float, bucket_size: int) -> int:
    """Return a bucket count that fits ``total_size`` and splits evenly across shuffle partitions."""
    n_partitions = get_shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(total_size / bucket_size / n_partitions))


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, size_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each block at the row that reaches ``block_bytes``."""
    release_memory()
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        # Add a per-row overhead so that a block of empty texts still has a bounded row count.
        cum_bytes = np.cumsum(pc.binary_length(batch[size_col]).to_numpy() + 16)
        while (last := np.searchsorted(cum_bytes, remaining_bytes)) < len(batch):
            yield pa.concat_batches([*buffered, batch[: last + 1]])
            batch = batch[last + 1 :]
            cum_bytes = cum_bytes[last + 1 :] - cum_bytes[last]
            buffered, remaining_bytes = [], block_bytes
        if len(batch):
            buffered.append(batch)
            remaining_bytes -= cum_bytes[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def release_memory() -> None:
    """Release unused Arrow memory, since NumPy cannot reuse it and workers outlive their tasks."""
    pa.default_memory_pool().release_unused()


def passthrough_columns(block: pa.RecordBatch, *names: str) -> dict[str, pa.Array]:
    """Select the columns of a block that pass through to the output unchanged."""
    return {name: block[name] for name in names}


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code. Each Python worker deserializes it once."""
    release_memory()
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
