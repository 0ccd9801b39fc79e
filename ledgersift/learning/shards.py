"""Partition-local BM25 indexing and scoring. Each task emits only its top-scoring passages."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Row

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches (10,000 passages each by default) searched together as one shard.
BATCHES_PER_SHARD = 10
# Number of passages processed at a time when counting terms.
PASSAGES_PER_COUNT_BATCH = 2_500
TERM_LENGTH = 4
# Standard BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

_TERM_DTYPE = np.dtype(f"<U{TERM_LENGTH}")


def count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: Sequence[str] | None
) -> Iterator[pa.RecordBatch]:
    """Replace ``words`` with per-passage counts of ``terms``, limited to ``vocabulary`` if set."""
    encoded_vocab = (
        None
        if vocabulary is None
        else _to_fixed_binary(np.array(vocabulary, _TERM_DTYPE))
    )
    for batch in batches:
        for start in range(0, len(batch), PASSAGES_PER_COUNT_BATCH):
            passages = batch.slice(start, PASSAGES_PER_COUNT_BATCH)
            words = passages["words"].flatten().dictionary_encode()
            terms, term_ids_by_word = _extract_terms(words.dictionary, encoded_vocab)
            occurrences = term_ids_by_word.take(words.indices)
            rows = (
                passages["words"]
                .value_parent_indices()
                .take(occurrences.value_parent_indices())
            )
            row_term_keys = (
                rows.to_numpy() * len(terms) + occurrences.flatten().to_numpy()
            )
            row_term_keys, counts = np.unique(row_term_keys, return_counts=True)
            rows, term_ids = np.divmod(row_term_keys, len(terms))
            entries = pa.StructArray.from_arrays(
                [
                    terms.take(term_ids),
                    counts.astype(np.int32),
                    passages["length"].take(rows),
                ],
                ["term", "count", "length"],
            )
            term_lists = _group_into_lists(entries, rows, len(passages))
            yield passages.drop_columns("words").append_column("terms", term_lists)


def top_passages_per_shard(
    batches: Iterator[pa.RecordBatch],
    phrases: Sequence[Row],
    k: int,
    mean_length: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's top ``k`` passages for every common phrase and its query variants.

    A variant is the common phrase plus rare terms. It only returns passages that contain one of
    those terms and score at least as high as the phrase's k-th best passage, if there is one.
    """
    sort_keys = [("doc_id", "ascending"), ("passage_no", "ascending")]
    for shard_batches in batched(batches, BATCHES_PER_SHARD):
        passages = pa.concat_batches(shard_batches)
        passages = passages.take(
            pc.sort_indices(passages, sort_keys, null_placement="at_start")
        )
        index = _InvertedIndex(passages["terms"], mean_length)
        for phrase_id, common_terms, variants in phrases:
            rows, scores = index.score(common_terms)
            base_scores = np.bincount(rows, scores, len(passages))
            hits = _top_k_rows(phrase_id, rows, scores, k)
            threshold = hits[-1][-1] if len(hits) == k > 0 else 0
            get_bounds = cache(partial(index.bounds, base_scores))
            for query_id, rare_terms in variants:
                if (
                    _score_upper_bound(get_bounds(*term) for term in rare_terms)
                    < threshold
                ):
                    continue
                rows, scores = index.score(rare_terms)
                scores = (base_scores[rows] + scores).round(6)
                meets_threshold = scores >= threshold
                hits += _top_k_rows(
                    query_id, rows[meets_threshold], scores[meets_threshold], k
                )
            if hits:
                query_ids, rows, scores = map(pa.array, zip(*hits))
                top_passages = passages.drop_columns("terms").take(rows)
                yield top_passages.append_column("search", query_ids).append_column(
                    "points", scores
                )


class _InvertedIndex:
    """Maps each term to its posting list of row indices and BM25 impact scores."""

    def __init__(self, terms: pa.ListArray, mean_length: float) -> None:
        entries = terms.flatten()
        counts, lengths = (
            entries.field(name).to_numpy() for name in ("count", "length")
        )
        impacts = counts / (counts + K1 * (1 - B + B * lengths / mean_length))
        encoded = entries.field("term").dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        order = np.argsort(term_ids, kind="stable")
        split_points = np.cumsum(np.bincount(term_ids))
        self._rows, self._impacts = (
            dict(
                zip(
                    encoded.dictionary.to_pylist(),
                    np.split(column[order], split_points),
                )
            )
            for column in (terms.value_parent_indices().to_numpy(), impacts)
        )
        self._slots = np.zeros(len(terms), np.int64)

    def score(self, terms: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that contain any of the weighted ``terms``, and their scores."""
        if not terms:
            return np.zeros(0, np.int64), np.zeros(0)
        empty = np.zeros(0, np.int64)
        rows = np.concatenate([self._rows.get(term, empty) for term, _ in terms])
        term_scores = np.concatenate(
            [weight * self._impacts.get(term, empty) for term, weight in terms]
        )
        # Map each row to one accumulator slot to sum its scores without a sort or a full scan.
        self._slots[rows] = np.arange(len(rows))
        scores = np.bincount(self._slots[rows], term_scores, len(rows))
        return rows[scores > 0], scores[scores > 0].round(6)

    def bounds(
        self, base_scores: np.ndarray, term: str, weight: float
    ) -> tuple[float, float]:
        """Return the ``(base, gain)`` score bounds for a term, used to prune queries.

        ``gain`` is the term's maximum contribution to any row. ``base + gain`` is the highest score
        of any row containing the term once its contribution is added to ``base_scores``.
        """
        if term not in self._rows:
            return -np.inf, 0.0
        gains = weight * self._impacts[term]
        max_gain = float(gains.max())
        return float((base_scores[self._rows[term]] + gains).max()) - max_gain, max_gain


def _score_upper_bound(bounds: Iterable[tuple[float, float]]) -> float:
    """Return an upper bound on the score of any row matching these terms, allowing for rounding.

    A row scores at most the lowest base among its terms plus the sum of their gains.
    """
    upper_bound, total_gain = -np.inf, 0.0
    for base, gain in sorted(bounds, reverse=True):
        total_gain += gain
        upper_bound = max(upper_bound, base + total_gain)
    return upper_bound + 1e-5


def _top_k_rows(
    query_id: str, rows: np.ndarray, scores: np.ndarray, k: int
) -> list[tuple]:
    """Return the top ``k`` rows by descending score, breaking ties by lowest row index."""
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[is_candidate], scores[is_candidate]
    return [(query_id, rows[i], scores[i]) for i in np.lexsort([rows, -scores])[:k]]


def _extract_terms(
    words: pa.StringArray, vocabulary: pa.Array | None
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct n-gram terms in ``words``, and each word's indices into those terms."""
    padding = "\0" * (TERM_LENGTH - 1)
    text = padding.join([*words.to_pylist(), "\0" * TERM_LENGTH])
    windows = sliding_window_view(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), TERM_LENGTH
    )
    lengths = pc.utf8_length(words).to_numpy()
    n_terms = np.maximum(lengths - len(padding), 1)
    n_skipped = lengths + len(padding) - n_terms
    word_ids = np.repeat(np.arange(len(words)), n_terms)
    ngrams = _to_fixed_binary(
        windows[np.arange(len(word_ids)) + (n_skipped.cumsum() - n_skipped)[word_ids]]
    )
    if vocabulary is not None:
        in_vocabulary = pc.is_in(ngrams, vocabulary)
        ngrams = ngrams.filter(in_vocabulary)
        word_ids = word_ids[np.asarray(in_vocabulary)]
    encoded = ngrams.dictionary_encode()
    terms = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), _TERM_DTYPE)
    return pa.array(terms.tolist(), pa.string()), _group_into_lists(
        encoded.indices, word_ids, len(words)
    )


def _to_fixed_binary(terms: np.ndarray) -> pa.FixedSizeBinaryArray:
    buffers = [None, pa.py_buffer(terms.tobytes())]
    return pa.Array.from_buffers(pa.binary(_TERM_DTYPE.itemsize), len(terms), buffers)


def _group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
