"""Blockwise suffix sorting, using a difference cover to bound the cost of long common prefixes.

Based on J. Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). A sample of
the suffixes is ranked first. For any two suffixes, some common shift below ``PERIOD`` moves both
to sampled positions, so no comparison needs more than ``PERIOD`` bytes and two ranks.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgersift.llm.arrays import duplicate_run_mask, run_start_mask

PERIOD = 64
# A minimum difference cover: every residue modulo the period is the difference of two members.
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])

BUCKET_SUFFIXES = 1 << 16
CANDIDATES_PER_SPLITTER = 32


class SuffixSorter:
    """Sorts the suffixes of a byte string, storing ranks for only about a seventh of them."""

    def __init__(self, data: np.ndarray) -> None:
        self._size = len(data)
        self._heads = sliding_window_view(
            np.append(data, np.zeros(PERIOD, np.uint8)), PERIOD
        )
        residues = np.arange(PERIOD)
        in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
        self._common_shift = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._cover_index = np.searchsorted(DIFFERENCE_COVER, residues)
        self._random = np.random.default_rng(0)
        self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of these start positions in buckets of about ``bucket_size``."""
        n_buckets = len(suffixes) // bucket_size + 1
        if n_buckets == 1:
            yield self._sorted(suffixes)
            return
        candidates = np.unique(
            self._random.choice(suffixes, n_buckets * CANDIDATES_PER_SPLITTER)
        )
        splitters = self._sorted(candidates)[
            np.arange(1, n_buckets) * len(candidates) // n_buckets
        ]
        chunks = np.array_split(suffixes, n_buckets)
        bucket_ids = np.concatenate(
            [self._bucket_of(chunk, splitters) for chunk in chunks]
        )
        for bucket_id in range(n_buckets):
            yield self._sorted(suffixes[bucket_ids == bucket_id])

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix, then resolve ties by prefix doubling."""
        sample = (np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        sample, run_starts = self._by_prefix(sample[sample < self._size])
        self._ranks = np.zeros(len(sample) + 1, np.int32)
        indices, length = np.arange(len(sample)), PERIOD
        while len(sample):
            ranks = np.maximum.accumulate(np.where(run_starts, indices, 0))
            self._ranks[self._sample_index(sample)] = ranks
            tied = duplicate_run_mask(run_starts)
            sample, indices = sample[tied], indices[tied]
            keys = (ranks[tied] << 32) + self._rank(sample + length)
            order = np.argsort(keys, kind="stable")
            sample = sample[order]
            run_starts = run_start_mask(keys[order])
            length = 2 * length

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then quicksort all tied runs at once using the sample ranks."""
        suffixes, run_starts = self._by_prefix(suffixes)
        indices = np.arange(len(suffixes))
        while (tied := duplicate_run_mask(run_starts)).any():
            indices = indices[tied]
            run_starts = run_starts[tied]
            tied_suffixes = suffixes[indices]
            run_ids = np.cumsum(run_starts) - 1
            bounds = np.append(np.flatnonzero(run_starts), len(run_starts))
            pivots = tied_suffixes[self._random.integers(bounds[:-1], bounds[1:])]
            keys = 3 * run_ids + self._compare_tied(tied_suffixes, pivots[run_ids])
            order = np.argsort(keys, kind="stable")
            suffixes[indices], run_starts = tied_suffixes[order], run_start_mask(
                keys[order]
            )
        return suffixes

    def _bucket_of(self, suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket id by binary search, using ranks to break prefix ties."""
        prefixes = self._prefixes(suffixes)
        boundaries = self._prefixes(splitters)
        low, high = (
            np.searchsorted(boundaries, prefixes, side) for side in ("left", "right")
        )
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending]) // 2
            above = self._compare_tied(suffixes[pending], splitters[mid]) > 0
            low[pending[above]], high[pending[~above]] = mid[above] + 1, mid[~above]
        return low.astype(np.int32)

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes with equal ``PERIOD``-byte prefixes, returning -1, 0 or 1."""
        shift = self._common_shift[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shift) - self._rank(right + shift))

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up the ranks of sampled positions.

        Positions past the end get decreasing negative ranks, so shorter suffixes sort first.
        """
        ranks = self._ranks.take(self._sample_index(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._cover_index[positions % PERIOD]
        )

    def _by_prefix(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prefixes = self._prefixes(suffixes)
        order = np.argsort(prefixes, kind="stable")
        return suffixes[order], run_start_mask(prefixes[order])

    def _prefixes(self, suffixes: np.ndarray) -> np.ndarray:
        return self._heads[suffixes].view(f"S{PERIOD}").ravel()


def mark_repeated_starts(
    data: np.ndarray,
    suffixes: np.ndarray,
    length: int,
    bucket_size: int = BUCKET_SUFFIXES,
) -> np.ndarray:
    """Return a mask of the positions in ``data`` that start a repeated ``length``-byte substring.

    Only the given ``suffixes`` are compared, and each must have at least ``length`` bytes. Equal
    substrings are adjacent in the suffix array, which is scanned one bucket at a time and never
    held in memory in full.
    """
    repeated = np.zeros(len(data), bool)
    substrings = sliding_window_view(data, length)
    previous = suffixes[:0]
    for bucket in SuffixSorter(data).buckets(suffixes, bucket_size):
        sorted_suffixes = np.concatenate([previous, bucket])
        run_starts = run_start_mask(
            substrings[sorted_suffixes].view(f"S{length}").ravel()
        )
        repeated[sorted_suffixes[duplicate_run_mask(run_starts)]] = True
        previous = sorted_suffixes[-1:]
    return repeated
