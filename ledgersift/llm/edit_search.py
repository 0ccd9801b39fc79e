"""Multi-pattern approximate substring search with bounded edit distance.

A pattern that allows k edits is split into k + 1 pieces, so by the pigeonhole principle every match
contains at least one piece exactly. Piece hits are verified with the bit-parallel algorithm of
G. Myers (1999), in two stages following Navarro and Baeza-Yates (1999). Pieces are combined into
*groups* that fit in a machine word. By the same principle, some group of g pieces has fewer than g
edits, so a cheap group check rejects nearly all false positives, and only the remaining candidates
are verified against the full pattern.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import ahocorasick
import numpy as np

from ledgersift.llm.arrays import RaggedArray, merge_intervals

WORD_BITS = 64
GROUP_PIECES = 3
# Group checks compare code points modulo this size, which can lower a distance but never raise it.
FOLDED_ALPHABET = 128
HIT_BATCH_SIZE = 8192

GROUP_DTYPE = np.dtype(
    [(name, np.int64) for name in ("pattern", "start", "length", "budget")]
)


def myers_distances(
    match_masks: Iterable, pattern_length: int | np.ndarray
) -> Iterator:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` holds one bitmask per text character, marking where it occurs in the pattern.
    Masks may be Python integers of any width, or unsigned arrays to vectorize many searches.
    """
    high_bit = pattern_length - 1
    all_bits = ((1 << high_bit) - 1 << 1) + 1
    vert_pos = all_bits
    vert_neg = all_bits & 0
    distance = pattern_length
    for eq_mask in match_masks:
        diag_zero = (((eq_mask & vert_pos) + vert_pos) ^ vert_pos) | eq_mask | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> high_bit & 1) - (horiz_neg >> high_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_bits
        vert_neg = horiz_pos << 1 & diag_zero & all_bits
        yield distance


class FuzzyPatternIndex:
    """A search index of patterns, each with a maximum edit distance less than its length."""

    def __init__(self, patterns: Sequence[str], max_edits: Sequence[int]) -> None:
        self.patterns, self.budgets = patterns, max_edits
        groups, postings = [], defaultdict(list)
        for pattern_id, (pattern, budget) in enumerate(zip(patterns, max_edits)):
            bounds = [len(pattern) * i // (budget + 1) for i in range(budget + 2)]
            for pieces in batched(pairwise(bounds), GROUP_PIECES):
                group_start = pieces[0][0]
                group_end = pieces[-1][1]
                for start, end in pieces:
                    postings[pattern[start:end]].append(
                        (len(groups), end - 1 - group_start)
                    )
                groups.append(
                    (
                        pattern_id,
                        group_start,
                        min(group_end - group_start, WORD_BITS),
                        len(pieces) - 1,
                    )
                )

        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self._pieces.add_word(piece, piece_id)
        self._pieces.make_automaton()
        flat_postings = np.array(
            [entry for entries in postings.values() for entry in entries], np.int64
        )
        self._uses = RaggedArray.of_lengths(
            flat_postings, [len(entries) for entries in postings.values()]
        )
        self._groups = np.array(groups, GROUP_DTYPE)
        self._group_bits = np.zeros((len(groups), FOLDED_ALPHABET), np.uint64)
        for char_masks, (pattern_id, start, length, _) in zip(self._group_bits, groups):
            position_bits = np.uint64(1) << np.arange(length, dtype=np.uint64)
            np.bitwise_or.at(
                char_masks,
                _fold_alphabet(patterns[pattern_id][start : start + length]),
                position_bits,
            )

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, pattern index, minimum edit distance)`` for each matching pair."""
        joined = "".join(texts)
        folded = RaggedArray.of_lengths(
            _fold_alphabet(joined), [len(text) for text in texts]
        )
        candidates = defaultdict(set)
        for hits in batched(
            self._pieces.iter(joined) if self.patterns else (), HIT_BATCH_SIZE
        ):
            ends, piece_ids = np.array(hits).T
            postings = self._uses.take(piece_ids)
            ends, (group_ids, end_offsets) = (
                np.repeat(ends, postings.lengths),
                postings.values.T,
            )
            passed = self._group_matches(folded.values, group_ids, ends - end_offsets)
            text_ids = np.searchsorted(folded.offsets, ends[passed], "right") - 1
            matched_groups = self._groups[group_ids[passed]]
            starts = (
                (ends - end_offsets)[passed]
                - matched_groups["start"]
                - folded.offsets[text_ids]
            )
            for text_id, pattern_id, start in zip(
                text_ids.tolist(), matched_groups["pattern"].tolist(), starts
            ):
                candidates[text_id, pattern_id].add(start)
        for (text_id, pattern_id), starts in candidates.items():
            distance = self._least_distance(
                texts[text_id], pattern_id, np.array(list(starts))
            )
            if distance <= self.budgets[pattern_id]:
                yield text_id, pattern_id, distance

    def _group_matches(
        self, folded_text: np.ndarray, group_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the hits whose group matches near ``starts`` within its edit budget."""
        lengths = self._groups["length"][group_ids]
        budgets = self._groups["budget"][group_ids]
        row_offsets = group_ids * FOLDED_ALPHABET
        scan_starts = starts - budgets
        match_masks = (
            self._group_bits.take(
                row_offsets + folded_text.take(scan_starts + step, mode="clip")
            )
            for step in range((lengths + 2 * budgets).max())
        )
        return (
            reduce(np.minimum, myers_distances(match_masks, lengths.astype(np.uint64)))
            <= budgets
        )

    def _least_distance(self, text: str, pattern_id: int, starts: np.ndarray) -> int:
        """Return the full pattern's minimum edit distance to a substring near any of ``starts``."""
        pattern = self.patterns[pattern_id]
        budget = self.budgets[pattern_id]
        char_masks = defaultdict(int)
        for position, char in enumerate(pattern):
            char_masks[char] |= 1 << position
        regions = merge_intervals(
            np.maximum(starts - budget, 0), starts + len(pattern) + budget
        )
        min_distance = len(pattern)
        for low, high in regions:
            match_masks = map(char_masks.__getitem__, text[low:high])
            min_distance = min(
                min_distance,
                min(myers_distances(match_masks, len(pattern)), default=min_distance),
            )
        return min_distance


def _fold_alphabet(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] & (
        FOLDED_ALPHABET - 1
    )
