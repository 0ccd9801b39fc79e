"""Finds duplicate fingerprints at scale with a single compact shuffle.

Records are shuffled as packed binary columns, one row per input block and fingerprint bucket, which
is half the size of one row per record. Each block sends only one record per fingerprint to that
fingerprint's bucket. The rest are known duplicates and are distributed evenly across buckets, so
even a fingerprint that occurs in most documents causes no skew.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.llm.arrays import RaggedArray, duplicate_run_mask, run_start_mask
from ledgersift.llm.tasks import (
    MEGABYTE,
    bucket_count,
    pack_by_bucket,
    map_blocks,
    map_buckets,
)

BUCKET_RECORDS = 1_500_000
# Known duplicates are distributed in runs of this size, which compress better than single records.
SPREAD_RUN = 64

Records = dict[str, np.ndarray]


def repeated_records(
    rows: DataFrame,
    make_records: Callable[[pa.RecordBatch], Records],
    payload: str,
    expected_records: float,
    spare_first_by: Sequence[str] = (),
    block_bytes: int = 2 * MEGABYTE,
    sized_by: str = "text",
    regroup_by: Callable[[Records], np.ndarray] | None = None,
) -> DataFrame:
    """Return the records whose ``fingerprint`` occurs more than once, with their ``payload``.

    ``make_records`` converts a block of rows into the integer ``payload`` columns and two unsigned
    hashes: the ``fingerprint`` and a ``route``, the partitioning hash, which must be equal for
    equal content. If ``spare_first_by`` is set, each fingerprint's first record in that sort order
    is excluded, along with any ties.

    When there are too many duplicates for one row each, pass ``regroup_by`` to compute a new
    partitioning hash. The payload then stays packed, in rows with a new ``bucket``, for use with
    ``map_buckets`` and ``unpack_bucket``.
    """
    schema = f"fingerprint bigint, {payload}"
    payload_dtypes = schema_to_dtypes(payload)
    shuffle_dtypes = schema_to_dtypes(f"is_repeat boolean, {schema}")
    n_buckets = bucket_count(rows.sparkSession, expected_records, BUCKET_RECORDS)

    def pack_records(
        records: Records, dtypes: dict[str, type], partition_keys: np.ndarray
    ) -> dict:
        columns = {
            name: records[name].astype(dtype, copy=False)
            for name, dtype in dtypes.items()
        }
        return pack_by_bucket(columns, partition_keys, n_buckets, RaggedArray.to_binary)

    def partition_block(block: pa.RecordBatch) -> dict:
        records = make_records(block)
        partition_keys = (records.pop("route") >> 32).view(np.int64)
        records["fingerprint"] = records["fingerprint"].view(np.int64)
        records["is_repeat"], duplicate_indices = _find_duplicates(
            records, spare_first_by
        )
        partition_keys[duplicate_indices] = (
            partition_keys[:1] + duplicate_indices // SPREAD_RUN
        )
        return pack_records(records, shuffle_dtypes, partition_keys)

    def select_duplicates(bucket: pa.RecordBatch) -> dict:
        records = unpack_bucket(bucket, shuffle_dtypes)
        indices = np.flatnonzero(
            records.pop("is_repeat") | _find_duplicates(records, spare_first_by)[0]
        )
        repeats = {name: values[indices] for name, values in records.items()}
        return (
            pack_records(repeats, payload_dtypes, regroup_by(repeats))
            if regroup_by
            else repeats
        )

    bucketed = map_blocks(
        rows, partition_block, _packed_schema(shuffle_dtypes), block_bytes, sized_by
    )
    return map_buckets(
        bucketed,
        select_duplicates,
        _packed_schema(payload_dtypes) if regroup_by else schema,
    )


def schema_to_dtypes(schema: str) -> dict[str, type]:
    """Map each column of a DDL schema to its NumPy dtype."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return {field.name: field.type.to_pandas_dtype() for field in fields}


def unpack_bucket(bucket: pa.RecordBatch, dtypes: dict[str, type]) -> Records:
    """Concatenate a bucket's packed rows into one array per column."""
    return {
        name: RaggedArray.of_binary(bucket[name], dtype).values
        for name, dtype in dtypes.items()
    }


def _packed_schema(dtypes: dict[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])


def _find_duplicates(
    records: Records, spare_first_by: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a duplicate mask, and the indices of all but the first record per fingerprint."""
    fingerprints = records["fingerprint"]
    order = np.argsort(fingerprints)
    is_group_start = run_start_mask(fingerprints[order])
    has_duplicate = duplicate_run_mask(is_group_start)
    duplicate_indices = order[has_duplicate]
    is_group_start = is_group_start[has_duplicate]
    is_repeat = np.zeros(len(fingerprints), bool)
    is_repeat[duplicate_indices] = True
    if not spare_first_by:
        return is_repeat, duplicate_indices[~is_group_start]
    first_candidates = np.arange(len(duplicate_indices))
    group_ids = np.cumsum(is_group_start) - 1
    for name in spare_first_by:
        if is_group_start.all():
            break
        values = records[name][duplicate_indices[first_candidates]]
        is_min = (
            values
            == np.minimum.reduceat(values, np.flatnonzero(is_group_start))[group_ids]
        )
        first_candidates = first_candidates[is_min]
        group_ids = group_ids[is_min]
        is_group_start = run_start_mask(group_ids)
    is_repeat[duplicate_indices[first_candidates]] = False
    return is_repeat, np.delete(duplicate_indices, first_candidates[is_group_start])
