"""b-bit MinHash signatures and a multi-index for finding all pairs within a Hamming distance.

Based on Li and König, "b-Bit Minwise Hashing" (2010), and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from itertools import combinations

import numpy as np

from ledgersift.llm.arrays import RaggedArray
from ledgersift.llm.words import GOLDEN, mix_hash

SYMBOL_DTYPE = np.uint16
SYMBOL_BITS = np.iinfo(SYMBOL_DTYPE).bits


def minhash_signatures(hash_sets: RaggedArray, n_symbols: int) -> np.ndarray:
    """Compute a b-bit MinHash signature for each set of hashes, with one symbol per permutation."""
    non_empty = hash_sets.lengths > 0
    starts = hash_sets.offsets[:-1][non_empty]
    hashes = (mix_hash(hash_sets.values) >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(hashes)
    min_hashes = np.zeros((n_symbols, len(hash_sets)), np.uint64)
    for row, multiplier in zip(
        min_hashes, _odd_multipliers(n_symbols).astype(np.uint32)
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
    return np.ascontiguousarray(
        mix_hash(min_hashes.T) >> (64 - SYMBOL_BITS), SYMBOL_DTYPE
    )


def max_hamming_distance(n_symbols: int, similarity: float, miss_rate: float) -> int:
    """Return the Hamming distance threshold for sets with the given Jaccard ``similarity``.

    Their signatures exceed the threshold with probability at most ``miss_rate``.
    """
    tail_prob = 0.0
    for distance in range(n_symbols, 0, -1):
        n_matches = n_symbols - distance
        tail_prob += (
            math.comb(n_symbols, distance)
            * (1 - similarity) ** distance
            * similarity**n_matches
        )
        if tail_prob > miss_rate:
            return distance
    return 0


class MultiIndex:
    """Multi-index hashing: signatures within ``max_distance`` share at least ``min_shared`` keys.

    Signatures are split into chunks. By the pigeonhole principle, two signatures within the
    threshold differ in at most ``radius`` symbols of some chunk. Each combination of ``radius``
    mismatch positions in a chunk yields one key: a hash of the chunk's remaining symbols.
    """

    def __init__(self, n_chunks: int, chunk_symbols: int, max_distance: int) -> None:
        self.n_symbols = n_chunks * chunk_symbols
        self.max_distance = max_distance
        self.radius = max_distance // n_chunks
        if self.radius >= chunk_symbols:
            raise ValueError("at this distance every pair of signatures matches")
        key_offsets = np.array(
            list(combinations(range(chunk_symbols), chunk_symbols - self.radius))
        )
        chunk_starts = np.arange(0, self.n_symbols, chunk_symbols)
        self._key_symbols = (chunk_starts[:, None, None] + key_offsets).reshape(
            -1, key_offsets.shape[1]
        )
        self.n_keys = len(self._key_symbols)
        self.min_shared = self._fewest_shared_keys(n_chunks, chunk_symbols)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return ``n_keys`` hash keys for each signature."""
        weights = _odd_multipliers(self._key_symbols.size).reshape(
            self._key_symbols.shape
        )
        keys = np.zeros((len(signatures), self.n_keys), np.uint64)
        for positions, weight in zip(self._key_symbols.T, weights.T):
            keys += signatures[:, positions] * weight + weight
        return mix_hash(keys)

    def is_close(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the ``candidates`` within ``max_distance`` symbols of ``signature``."""
        return np.count_nonzero(candidates != signature, axis=1) <= self.max_distance

    def _fewest_shared_keys(self, n_chunks: int, chunk_symbols: int) -> int:
        """Return the shared key count for the worst-case spread of mismatches across chunks."""
        symbols_per_key = chunk_symbols - self.radius
        intact_keys = [
            math.comb(chunk_symbols - n, symbols_per_key)
            for n in range(self.radius + 2)
        ]
        min_keys = [0] * (self.max_distance + 1)
        for _ in range(n_chunks):
            min_keys = [
                min(
                    min_keys[n_errors - n] + n_keys
                    for n, n_keys in enumerate(intact_keys[: n_errors + 1])
                )
                for n_errors in range(self.max_distance + 1)
            ]
        return min_keys[-1]


def _odd_multipliers(count: int) -> np.ndarray:
    return mix_hash(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN) | 1
