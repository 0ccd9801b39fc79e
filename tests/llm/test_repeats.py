"""Tests for word-window and byte-level substring deduplication against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgersift.llm import queries, repeated_bytes, repeated_windows
from ledgersift.llm.repeated_bytes import remove_repeated_bytes, strip_repeated_bytes
from ledgersift.llm.repeated_windows import remove_repeated_windows
from ledgersift.llm.suffix_array import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    mark_repeated_starts,
)
from tests.helpers import row_multiset
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

PASSAGE = generate_text("passage", 60)


def assert_removed_bytes_match_brute_force(spark, texts, min_length):
    actual = remove_repeated_bytes(
        documents(spark, enumerate(texts)), min_length
    ).orderBy("doc_id")
    actual = [(list(map(tuple, row.removed)), row.kept) for row in actual.collect()]
    assert actual == brute_force.repeated_bytes(texts, min_length)


@pytest.mark.parametrize("window", [3, 20])
def test_removes_only_later_occurrences_of_a_window(spark, window):
    long_text = f"{generate_text(1, 70_000)} {PASSAGE} {generate_text(2, 40)}\n{generate_text(2, 40)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        PASSAGE.replace(" ", "\t "),
        PASSAGE.upper(),
    ]
    texts += ["ha " * 50, *(" ".join(PASSAGE.split()[:n]) for n in (19, 20))]
    texts += [" ".join(random.Random(n).choices("abcde", k=30)) for n in range(20)]
    rows = [(n * 2**40 - 2**44, text) for n, text in enumerate(texts)]
    result_rows = remove_repeated_windows(
        documents(spark, rows[::-1]), window
    ).collect()
    assert len(result_rows) == len(rows)
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in result_rows
    )
    actual = {
        row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in result_rows
    }
    assert actual == brute_force.repeated_windows(rows, window)


def test_window_deduplication_handles_duplicate_and_null_ids(spark):
    rows = [(1, "a b"), (2, "a b")] * 2 + [(None, "a b c"), (3, "x y 1"), (3, "x y 2")]
    result_df = remove_repeated_windows(documents(spark, rows), window=2)
    expected = {(1, 0): 2, (2, 2): 2, (None, 2): 1, (3, 0): 1, (3, 2): 1}
    assert row_multiset(result_df, "doc_id", "n_removed") == expected


def test_duplicate_texts_do_not_produce_one_row_per_repeated_window(spark, monkeypatch):
    captured_dfs = []
    original_repeated_records = repeated_windows.repeated_records

    def repeated_records_spy(*args, **kwargs):
        captured_dfs.append(original_repeated_records(*args, **kwargs))
        return captured_dfs[-1]

    monkeypatch.setattr(repeated_windows, "repeated_records", repeated_records_spy)
    result_df = remove_repeated_windows(
        documents(spark, enumerate([generate_text(1, 5_000)] * 10))
    )
    assert row_multiset(result_df, "n_removed") == {(0,): 1, (5_000,): 9}
    assert captured_dfs[0].count() < 100


def test_repeated_windows_match_brute_force_on_sample_data(
    spark, sample_dir, sample_texts
):
    expected = brute_force.repeated_windows(sample_texts.items())
    assert row_multiset(queries.repeated_windows(spark, sample_dir)) == Counter(
        (doc_id, n_words, n_removed, brute_force.sha256(kept_text.encode()))
        for doc_id, (n_words, n_removed, kept_text) in expected.items()
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"a",
        b"banana",
        bytes(700),
        b"ab" * 300 + b"\0\0",
        b"\xff\0\x80" * 150,
        PASSAGE.encode() * 4,
        bytes(random.Random(1).choices(b"\0\1", [50, 1], k=2_000)),
    ],
    ids=len,
)
def test_buckets_are_bounded_and_concatenate_to_suffix_array(text):
    data = np.frombuffer(text, np.uint8)
    starts = np.arange(len(text))
    buckets = list(SuffixSorter(data).buckets(starts, bucket_size=100))
    assert np.concatenate(buckets).tolist() == sorted(
        starts, key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= 250


def test_detects_repeats_across_bucket_boundaries():
    data = np.frombuffer(2 * PASSAGE.encode(), np.uint8)
    is_repeated = mark_repeated_starts(
        data, np.arange(len(data) - 99), 100, bucket_size=7
    )
    assert is_repeated.sum() == 2 * (len(PASSAGE) - 99)


def test_removes_all_occurrences_of_repeats_of_at_least_200_bytes(spark):
    at_threshold = generate_text(3, 60)[:200]
    too_short = generate_text(4, 60)[:199]
    split_text = generate_text(5, 60)[:300]
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"1{too_short}2",
        f"3{too_short}4",
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        "y" * 200,
        "z" * 201,
        "xyz" * 70,
        "w" * 9_000,
    ]
    texts += [
        f"{generate_text(6, 60_000)} {PASSAGE} {generate_text(7, 9)} {PASSAGE}",
        *[generate_text(8, 900)] * 3,
    ]
    assert_removed_bytes_match_brute_force(spark, texts, 200)


@pytest.mark.parametrize("n_shards", [200, 2_000])
def test_splitting_skewed_anchors_does_not_change_result(spark, monkeypatch, n_shards):
    split_calls = []
    original_split = repeated_bytes._split_crowds
    monkeypatch.setattr(
        repeated_bytes,
        "_split_crowds",
        lambda *args: split_calls.append(args) or original_split(*args),
    )
    monkeypatch.setattr(repeated_bytes, "MIN_CROWD_BYTES", 0)
    monkeypatch.setattr(repeated_bytes, "bucket_count", lambda *sizes: n_shards)
    monkeypatch.setattr(repeated_bytes, "MEGABYTE", 4_000)
    texts = [
        "".join(random.Random(n // 2 + n).choices("ab", [9, 1], k=90))
        for n in range(60)
    ]
    assert_removed_bytes_match_brute_force(spark, texts + texts[:9], 25)
    assert len(split_calls) == 3


def test_strip_repeated_bytes_preserves_schema_and_utf8_boundaries(spark):
    # The characters adjacent to the passage share one of their two UTF-8 bytes across rows.
    rows = [
        (1, f"<é{PASSAGE}é>"),
        (None, f"(©{PASSAGE}è)"),
        (2, None),
        (3, ""),
        (4, "clean"),
    ]
    docs_df = documents(spark, [*rows, (5, PASSAGE), (5, PASSAGE)]).selectExpr(
        "*", "9L AS n_chars"
    )
    stripped_df = strip_repeated_bytes(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    assert row_multiset(stripped_df, "doc_id", "text", "n_chars") == Counter(
        [(1, "<>", 2), (None, "()", 2), (2, None, 9), (3, "", 9), (4, "clean", 9)]
    )


def test_repeated_bytes_match_brute_force_on_sample_data(
    spark, sample_dir, sample_texts
):
    byte_counts = [len(text.encode()) for text in sample_texts.values()]
    expected = zip(
        sample_texts, byte_counts, brute_force.repeated_bytes(sample_texts.values())
    )
    assert row_multiset(queries.repeated_bytes(spark, sample_dir)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for doc_id, n_bytes, (spans, kept_bytes) in expected
    )
