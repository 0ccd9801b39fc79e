"""Tests for benchmark decontamination against a reference edit distance implementation."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import queries
from ledgersift.llm.corpus import SCHEMAS, read_corpus_table
from ledgersift.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from ledgersift.llm.edit_search import FuzzyPatternIndex, myers_distances
from tests.helpers import row_multiset, make_df
from tests.llm.brute_force import substring_distance
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic benchmark items; the first is 50 characters long.
RIVER_QUESTION = "Which river runs through the old town of Velmoria?"
MOONS_QUESTION = (
    "How many moons circle the planet Quorath in winter, and which is the largest?"
)


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "á", "語"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", min_size=1, max_size=80))
def test_myers_distances_match_reference_edit_distance(pattern, text):
    match_masks = (
        sum(1 << i for i, pattern_char in enumerate(pattern) if pattern_char == char)
        for char in text
    )
    assert min(myers_distances(match_masks, len(pattern))) == substring_distance(
        pattern, text
    )


@pytest.mark.parametrize("percent", [0, 3, 10, 25])
def test_fuzzy_search_returns_exactly_the_matches_within_max_edits(percent):
    rng = random.Random(percent)
    patterns = [
        "".join(rng.choices("abá", k=length)) for length in (12, 30, 64, 65, 140)
    ]
    edit_limits = [len(pattern) * percent // 100 for pattern in patterns]
    texts = ["", patterns[1][:15], patterns[1][15:]] + [
        generate_text(n, n % 3, "abá")
        + apply_random_edits(pattern, rng.randint(0, 2 * max_edits + 1), rng)
        + "b" * (n % 2)
        for pattern, max_edits in zip(patterns, edit_limits)
        for n in range(12)
    ]
    expected = [
        (text_idx, pattern_idx, distance)
        for text_idx, text in enumerate(texts)
        for pattern_idx, pattern in enumerate(patterns)
        if (distance := substring_distance(pattern, text)) <= edit_limits[pattern_idx]
    ]
    assert (
        sorted(FuzzyPatternIndex(patterns, edit_limits).search(texts)) == expected != []
    )


@pytest.mark.parametrize("block_bytes", [60, 10_000])
def test_flags_fuzzy_matches_in_edge_case_rows(spark, block_bytes):
    item_rows = [
        (1, RIVER_QUESTION),
        (1, RIVER_QUESTION),
        (2, f" {MOONS_QUESTION}\n"),
        (None, MOONS_QUESTION),
    ]
    benchmark_df = make_df(
        spark, [*item_rows, (3, None), (4, "x"), (5, "")], SCHEMAS["benchmark"]
    )
    expected_by_text = {
        generate_text(0, 80_000)
        + RIVER_QUESTION.upper().replace(" ", " \n\N{NO-BREAK SPACE}"): ((1,), 0),
        f"{MOONS_QUESTION[:-2]} {RIVER_QUESTION[1:]}": ((None, 1, 2), 1),
        RIVER_QUESTION.replace("r", "я"): ((1,), 5),
        RIVER_QUESTION.replace("r", "я")[1:]: ((), None),
        **dict.fromkeys(EDGE_CASE_TEXTS, ((), None)),
    }
    rows = [
        *enumerate(expected_by_text),
        *enumerate(expected_by_text),
        *((None, text) for text in expected_by_text),
    ]
    docs_df = documents(spark, rows)
    matches_df = find_benchmark_matches(docs_df, benchmark_df, block_bytes=block_bytes)
    actual = flag_contaminated(docs_df, matches_df).collect()
    assert all(row.contaminated == bool(row.item_ids) for row in actual)
    assert Counter(
        (row.doc_id, tuple(row.item_ids), row.min_distance) for row in actual
    ) == Counter((doc_id, *expected_by_text[text]) for doc_id, text in rows)


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, MOONS_QUESTION), (1, MOONS_QUESTION), (None, None)]
    docs_df = documents(
        spark, [*clean_rows, (1, RIVER_QUESTION), (None, RIVER_QUESTION)]
    )
    benchmark_df = make_df(spark, [(1, RIVER_QUESTION)], SCHEMAS["benchmark"])
    assert row_multiset(drop_contaminated(docs_df, benchmark_df)) == row_multiset(
        documents(spark, clean_rows)
    )
    assert row_multiset(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == row_multiset(docs_df)


def test_detects_contamination_in_sample_data(spark, sample_dir, sample_texts):
    def normalize(text):
        return " ".join(text.lower().split())

    items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    rows = queries.contamination(spark, sample_dir).collect()
    assert any(row.contaminated for row in rows)
    assert {row.doc_id: row.item_ids for row in rows} == {
        doc_id: [
            item.item_id for item in items if normalize(item.text) in normalize(text)
        ]
        for doc_id, text in sample_texts.items()
    }
