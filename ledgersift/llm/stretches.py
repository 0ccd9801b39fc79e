"""Content-defined segmentation that places equal substrings in segments with the same key.

The *anchor* of a substring is its minimizer, the minimum hash over its shorter substrings, so equal
substrings have equal anchors. A *segment* is a span of text whose substrings all share one anchor.
Segments overlap, and every substring of the given length is assigned to exactly one of them.
"""

import numpy as np
import xxhash

from ledgersift.llm.arrays import RaggedArray, concat_ranges, run_start_mask
from ledgersift.llm.words import FIRST_BASE, GOLDEN

# Force a boundary every this many substrings, to cap segment size even in runs of one character.
STRINGS_PER_PAGE = 2048
BLOCK_BYTES = 1 << 17


class TextSegments:
    """The segments of a batch of texts, in order, as parallel arrays with one entry per segment.

    ``owners`` holds the source text index, ``starts`` and ``sizes`` the byte range in that text,
    and ``digests`` the content hash. ``echoes`` flags segments whose anchor occurs more than once
    within them; only those can contain an internal repeat.
    """

    def __init__(self, texts: RaggedArray, length: int, anchor_length: int) -> None:
        anchors, starts_with_anchor = _compute_anchors(
            texts.values, length, anchor_length
        )
        is_start = run_start_mask(anchors)
        has_repeated_anchor = starts_with_anchor & ~np.roll(is_start, -1)
        n_pages = -(-np.maximum(texts.lengths - length + 1, 0) // STRINGS_PER_PAGE)
        is_start[
            np.repeat(texts.offsets[:-1], n_pages)
            + STRINGS_PER_PAGE * concat_ranges(0, n_pages)
        ] = True
        starts = np.flatnonzero(is_start)
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.append(starts, len(anchors))[1:] + length - 1
        ends = np.minimum(ends, texts.offsets[text_indices + 1])
        is_long_enough = ends - starts >= length

        self.echoes = np.logical_or.reduceat(has_repeated_anchor, starts)[
            is_long_enough
        ]
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        self.owners = text_indices[is_long_enough]
        self.anchors = anchors[starts]
        self.starts = (starts - texts.offsets[self.owners]).astype(np.int32)
        self.sizes = (ends - starts).astype(np.int32)
        data = memoryview(texts.values)
        bounds = zip(starts.tolist(), ends.tolist())
        digests = [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in bounds]
        self.digests = np.array(digests, np.uint64).view(np.int64)


def _compute_anchors(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of the substring at each position, and whether it starts with it."""
    n_substrings = max(len(data) - length + 1, 0)
    n_candidates = length - anchor_length + 1
    anchors = np.zeros(n_substrings, np.uint64)
    starts_with_anchor = np.zeros(n_substrings, bool)
    for start in range(0, n_substrings, BLOCK_BYTES):
        hashes = data[start : start + BLOCK_BYTES + length].astype(np.uint64) * GOLDEN
        for shift in _doubling_shifts(anchor_length):
            hashes = (hashes ^ (hashes >> 29))[:-shift] * FIRST_BASE + hashes[shift:]
        min_hashes = hashes
        for shift in _doubling_shifts(n_candidates):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        anchors[start : start + len(min_hashes)] = min_hashes
        starts_with_anchor[start : start + len(min_hashes)] = (
            min_hashes == hashes[: len(min_hashes)]
        )
    return anchors, starts_with_anchor


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a sliding window from size 1 to ``width`` by pairwise merging."""
    return [
        min(1 << step, width - (1 << step)) for step in range((width - 1).bit_length())
    ]
