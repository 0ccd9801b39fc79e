"""Tests for hashing, row batching, the duplicate record filter, and scratch tables."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import sieve
from ledgersift.llm.arrays import RaggedArray, merge_intervals
from ledgersift.llm.scratch import SHUFFLE_CLEANUP_SETTING, ScratchSpace
from ledgersift.llm.tasks import iter_blocks
from ledgersift.llm.words import WordSpans, compute_rolling_hashes
from tests.helpers import row_multiset
from tests.llm.brute_force import sliding_windows, split_words


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\0é \n\x0b", max_size=40), max_size=6), st.integers(1, 3))
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    hashes = compute_rolling_hashes(
        WordSpans(RaggedArray.of_binary(pa.array(texts, pa.string()))).hashes(),
        window_size,
    )
    windows = [sliding_windows(split_words(text), window_size) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, windows))
    all_windows = sum(windows, [])
    assert (
        len(set(zip(all_windows, hashes.values)))
        == len(set(all_windows))
        == len(set(hashes.values))
    )


def test_merges_overlapping_and_adjacent_intervals():
    assert merge_intervals(np.array([9, 0, 4, 1]), np.array([10, 4, 8, 2])) == [
        (0, 8),
        (9, 10),
    ]


def test_iter_blocks_limits_block_size_and_preserves_rows():
    texts = ["x" * random.Random(n).choice([0, 5, 300]) for n in range(200)]
    blocks = [
        b["text"].to_pylist()
        for b in iter_blocks(pa.table({"text": texts}).to_batches(7), 100)
    ]
    assert sum(blocks, []) == texts
    assert all(len("".join(block[:-1])) < 100 and len(block) <= 7 for block in blocks)


def test_skewed_fingerprint_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BUCKET_RECORDS", 2_000)

    def make_skewed_records(block):
        ids = block["id"].to_numpy()
        hashes = np.where(ids % 3, ids, 0).astype(np.uint64) * 0x9E3779B97F4A7C15
        return {"fingerprint": hashes, "route": hashes, "id": ids}

    df = spark.range(60_000, numPartitions=4).selectExpr("id", "'' AS text")
    duplicates = sieve.repeated_records(
        df, make_skewed_records, "id bigint", 60_000, spare_first_by=["id"]
    )
    duplicates = duplicates.selectExpr("id", "spark_partition_id() AS task").collect()
    assert sorted(row.id for row in duplicates) == list(range(3, 60_000, 3))
    assert max(Counter(row.task for row in duplicates).values()) < 0.2 * len(duplicates)


def test_scratch_space_deletes_tables_and_restores_config_on_exit(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with ScratchSpace(spark) as scratch:
        df = scratch.table(spark.range(2))
        data_file = Path(urlparse(df.inputFiles()[0]).path)
        assert row_multiset(df) == {(0,): 1, (1,): 1} and data_file.exists()
    assert (
        not data_file.exists()
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
    )
