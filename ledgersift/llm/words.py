"""Word splitting, word hashing and rolling n-gram hashes for a block of texts.

Words are delimited by ASCII whitespace: space and the control characters from tab to carriage
return. All hashes are unsigned 64-bit integers, and arithmetic on them wraps on overflow.
"""

import numpy as np

from ledgersift.llm.arrays import RaggedArray, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator: odd and with well-mixed bits.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_BASE = 0xBF58476D1CE4E5B9
SECOND_BASE = 0x94D049BB133111EB


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer."""
    values = (values ^ (values >> 30)) * FIRST_BASE
    values = (values ^ (values >> 27)) * SECOND_BASE
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return texts.with_values(texts.values | (is_upper.view(np.uint8) << 5))


class WordSpans:
    """The byte offset and length of each word in a block of texts."""

    def __init__(self, texts: RaggedArray, word_mask: np.ndarray | None = None) -> None:
        word_mask = ~is_space(texts.values) if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[texts.offsets] = False
        self.data = texts.values
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - self.starts
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Hash each word, or its first ``max_bytes``, in 8-byte chunks."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, n_chunks)
        remaining = (np.repeat(lengths, n_chunks) - chunk_offsets).view(np.uint64)
        chunks = uint64_view[np.repeat(self.starts, n_chunks) + chunk_offsets]
        chunks <<= 64 - 8 * np.minimum(remaining, 8)
        prefix_sums = np.cumsum(mix_hash(chunks + remaining * GOLDEN))
        return RaggedArray(
            np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)),
            self.offsets,
        )


def compute_rolling_hashes(
    word_hashes: RaggedArray,
    width: int,
    base: int = FIRST_BASE,
    keep_short: bool = False,
) -> RaggedArray:
    """Compute the Rabin-Karp hash of each window of ``width`` words. ``base`` must be odd.

    All windows are hashed at once, as differences of prefix sums. A text with fewer than ``width``
    words has no windows, unless ``keep_short`` is set: then its words, if any, form one window.
    """
    widths = np.clip(word_hashes.lengths, 1 if keep_short else width, width)
    n_windows = np.maximum(word_hashes.lengths - widths + 1, 0)
    starts = concat_ranges(word_hashes.offsets[:-1], n_windows)
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes.values), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(word_hashes.values * powers, include_initial=True)
    window_sums = (
        prefix_sums[starts + np.repeat(widths, n_windows)] - prefix_sums[starts]
    )
    return RaggedArray.of_lengths(window_sums * inverse_powers[starts], n_windows)
