"""Tests for MinHash signatures, the multi-index, and near-duplicate groups against brute force."""

from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest

from ledgersift.llm import near_duplicates, queries
from ledgersift.llm.arrays import RaggedArray
from ledgersift.llm.hamming import MultiIndex, minhash_signatures
from ledgersift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.helpers import row_multiset
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
)


def expected_rows(rows):
    groups = brute_force.near_duplicates(rows).items()
    return Counter(
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in groups
    )


@pytest.mark.parametrize("max_distance", [2, 4, 5, 7])
def test_signatures_within_max_distance_share_at_least_min_shared_keys(max_distance):
    index = MultiIndex(n_chunks=3, chunk_symbols=4, max_distance=max_distance)
    signatures = np.array(list(product([0, 1], repeat=12)), np.uint16)
    keys = index.keys(signatures)
    n_shared = (keys == keys[0]).sum(1)[index.is_close(signatures[0], signatures)]
    assert n_shared.min() == index.min_shared > 0


def test_signature_distances_at_threshold_are_binomially_distributed():
    index = SimilarityConfig().index
    shingles = np.arange(8 * 3_000, dtype=np.uint64).reshape(-1, 8)
    left, right = (
        minhash_signatures(
            RaggedArray.of_lengths(subset.ravel(), np.full(3_000, 7)), index.n_symbols
        )
        for subset in (shingles[:, 1:], shingles[:, :-1])
    )
    distances = (left != right).sum(1)
    assert distances.mean() == pytest.approx(index.n_symbols / 4, rel=0.01)
    assert distances.var() == pytest.approx(index.n_symbols * 3 / 16, rel=0.1)
    assert distances.max() < index.max_distance


def test_groups_match_brute_force_for_threshold_pairs_chains_and_sparse_clusters(spark):
    words = generate_text(0, 104).split()
    base_text = generate_text(1, 120)
    passage = generate_text(2, 70)
    # The two excerpts share 75 and 74 of the full text's 100 shingles.
    texts = [" ".join(part) for part in (words, words[:79], words[26:])]
    texts += accumulate(
        range(40),
        lambda text, n: replace_random_words(text, 2, n),
        initial=generate_text(3, 100),
    )
    texts += [replace_random_words(base_text, 1 + n % 6, n) for n in range(400)]
    texts += [f"{generate_text(n, n % 40)} {passage}" for n in range(100, 220)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "one two three",
        "École",
        "école",
    ]
    texts += [
        generate_text(4, 60_000),
        replace_random_words(generate_text(4, 60_000), 500, 0),
    ]
    rows = list(enumerate(texts, -9))
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert row_multiset(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == expected_rows(rows)


def test_large_component_is_connected_with_linear_work(spark, monkeypatch):
    row_counts = []
    original_map_buckets = near_duplicates.map_buckets

    def map_buckets_spy(df, *args):
        row_counts.append(df.count())
        return original_map_buckets(df, *args)

    monkeypatch.setattr(near_duplicates, "map_buckets", map_buckets_spy)
    texts = [
        replace_random_words(generate_text(5, 150), 1, n) for n in range(3_000)
    ] + [generate_text(5, 150)] * 3_000
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert row_multiset(groups_df, "component_id") == {(0,): 6_000}
    assert sum(row_counts) <= 2 * 3_001


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c = (generate_text(n, 100) for n in range(3))
    rows = [
        (2, text_a),
        (2, text_a),
        (2, replace_random_words(text_a, 1, 0)),
        (3, text_a),
        (None, text_a),
    ]
    rows += [
        (3, text_b),
        (None, text_c),
        (None, text_c.upper()),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert row_multiset(deduplicated_df, "doc_id") == Counter(
        zip([2, 3, None, 4, 5, 6])
    )
    assert deduplicated_df.where("doc_id = 3").first().text == text_b


def test_groups_match_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert row_multiset(queries.near_duplicates(spark, sample_dir)) == expected_rows(
        sample_texts.items()
    )
