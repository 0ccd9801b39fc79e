"""Tests for token counting and sequence packing against full-text tokenization."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgersift.llm import chunks, queries
from ledgersift.llm.chunks import ChunkCache, load_tokenizer, split_chunks
from ledgersift.llm.differencing import (
    balance_windows,
    fit_windows,
    find_overflow_splits,
)
from ledgersift.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from ledgersift.llm.token_counts import TokenCounter, count_tokens, find_whole_tokens
from tests.helpers import row_multiset
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 40_000), "z" * 20_000]),
    (None, "a b"),
    (3, "x"),
]


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def tokenizer(request):
    return load_tokenizer(request.param)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def group_by_sequence(pieces, capacity):
    """Group pieces by sequence, asserting they are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= capacity
    return sequences


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_bpe_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    bpe_tokenizer = Tokenizer(
        models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    )
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert find_whole_tokens(bpe_tokenizer) == set(vocabulary) - {"abc"}
    assert TokenCounter(bpe_tokenizer).count(["abc", "ab bc", ""]).to_pylist() == [
        2,
        2,
        0,
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.text(
        "as'1.é \n\t\x1c\x85\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}", max_size=12
    )
)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, text):
    text_chunks = split_chunks(pa.array([text]))[0].to_pylist()
    assert [
        token_id
        for chunk in text_chunks
        for token_id in encode_token_ids(tokenizer, chunk)
    ] == encode_token_ids(tokenizer, text)


def test_rejects_tokenizer_incompatible_with_chunking(tmp_path):
    prefix_space_tokenizer = load_tokenizer(queries.PACKING_TOKENIZER)
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(f"{tmp_path}/prefixing.json")
    with pytest.raises(ValueError, match="splits before white space"):
        load_tokenizer(f"{tmp_path}/prefixing.json")


def test_chunk_cache_computes_each_chunk_once_and_stays_correct_when_full(monkeypatch):
    cache_misses = []
    cache = ChunkCache(
        lambda text_chunks: cache_misses.extend(text_chunks)
        or pa.array(text_chunks, pa.string())
    )
    for text in ("a b b", "a c b"):
        assert "".join(cache.apply(pa.array([text]))[0].to_pylist()) == text
    assert cache_misses == ["a", " b", " c"]
    monkeypatch.setattr(chunks, "MEMO_BYTES", 100)
    for text in (generate_text(seed % 3, 30, "ab") for seed in range(9)):
        assert "".join(cache.apply(pa.array([text]))[0].to_pylist()) == text


def test_token_counts_match_tokenizer_on_edge_cases(spark, tokenizer):
    assert row_multiset(
        count_tokens(documents(spark, EDGE_CASE_ROWS), tokenizer)
    ) == Counter(
        (doc_id, len((text or "").encode()), len(encode_token_ids(tokenizer, text)))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_token_counts_match_tokenizer_on_sample_data(spark, sample_dir, sample_texts):
    counting_tokenizer = load_tokenizer(queries.COUNTING_TOKENIZER)
    expected_counts = {
        doc_id: len(encode_token_ids(counting_tokenizer, text))
        for doc_id, text in sample_texts.items()
    }
    actual = row_multiset(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == Counter(
        (doc_id, n_tokens, n_tokens > 2048)
        for doc_id, n_tokens in expected_counts.items()
    )


def test_balance_windows_matches_known_karmarkar_karp_partitions():
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(load for load, _ in balance_windows([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_fit_windows_adds_windows_until_none_exceeds_capacity():
    window_counts = [
        len(fit_windows([8, 7, 6, 5, 4], capacity)) for capacity in (30, 16, 15, 10, 8)
    ]
    assert window_counts == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError, match="larger than a window"):
        fit_windows([9], 8)


def test_splits_smallest_item_that_resolves_window_overflow():
    assert find_overflow_splits([8, 7, 6, 5, 4], 2, 15) == [(4, 1)]
    assert find_overflow_splits([8, 7, 6, 5, 4], 2, 16) == []


@pytest.mark.parametrize(
    "sizes", [[350], [513], [600], [1024], range(500, 900, 7)], ids=str
)
def test_packs_similar_length_texts_with_little_padding(spark, sizes):
    lengths = [sizes[n % len(sizes)] for n in range(600)]
    docs_df = documents(
        spark, [(n, " a" * (length - 1)) for n, length in enumerate(lengths)]
    )
    pieces = pack_documents(
        docs_df.coalesce(1), load_tokenizer(queries.PACKING_TOKENIZER)
    ).collect()
    assert sum(piece.length for piece in pieces) == sum(lengths)
    assert sum(lengths) > 0.99 * 1024 * len(group_by_sequence(pieces, 1024))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_each_item_is_assigned_to_exactly_one_window(sizes):
    windows = fit_windows(sizes, 20)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(
        load == sum(sizes[item] for item in items) <= 20 for load, items in windows
    )


def test_packing_and_assembly_preserve_tokens_on_edge_cases(spark, tokenizer):
    packed_df = pack_documents(
        documents(spark, EDGE_CASE_ROWS), tokenizer, capacity=48, end_id=7
    ).cache()
    pieces = packed_df.collect()
    assembled_rows = assemble_sequences(packed_df, 48, pad_id=9).collect()
    packed_df.unpersist()
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(token_ids), *indexed_token)
        for doc_id, token_ids in (
            (doc_id, [*encode_token_ids(tokenizer, text), 7])
            for doc_id, text in EDGE_CASE_ROWS
        )
        for indexed_token in enumerate(token_ids)
    )
    sequences = group_by_sequence(pieces, 48)
    assert len(assembled_rows) == len(sequences)
    for row in assembled_rows:
        n_pad_tokens = 0 if row.n_tokens.bit_count() == 1 else 48 - row.n_tokens
        token_bytes = b"".join(piece.ids for piece in sequences[row.sequence_id])
        assert row.ids == token_bytes + b"\x09\0\0\0" * n_pad_tokens


def test_packs_sample_data_losslessly_with_little_padding(
    spark, sample_dir, sample_texts
):
    packing_tokenizer = load_tokenizer(queries.PACKING_TOKENIZER)
    ids_by_doc = {
        doc_id: np.array([*encode_token_ids(packing_tokenizer, text), 0], "<u4")
        for doc_id, text in sample_texts.items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 1024 * len(group_by_sequence(pieces, 1024))
