"""Brute-force reference implementations of the corpus operators, without Spark or NumPy."""

import hashlib
import math
import re
from collections import Counter, defaultdict


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def repeated_windows(docs, width=20):
    """Map each document id to its word count, removed word count and deduplicated text."""
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        words, removed = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results[doc_id] = len(words), len(removed), deduplicated_text
    return results


def repeated_bytes(texts, length=200):
    """Return the removed byte ranges and the remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in texts for i in range(len(data) - length + 1)
    )
    results = []
    for data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        remaining = bytes(byte for byte, is_masked in zip(data, mask) if not is_masked)
        results.append(([run.span() for run in re.finditer(b"x+", mask)], remaining))
    return results


def get_shingles(text, width=5):
    words = split_lowercase_words(text)
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def near_duplicates(docs, min_jaccard_percent=75):
    """Map each document id to its shingle count and the smallest id in its connected component."""
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            is_similar = 100 * n_shared >= min_jaccard_percent * (
                len(shingles) + len(shingle_sets[other_id]) - n_shared
            )
            if is_similar and components[doc_id] is not components[other_id]:
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def unigram_scores(training_texts, texts):
    """Score each text with an add-one smoothed unigram model.

    Each result holds the token count, in-vocabulary token count, training token count and log10
    probability.
    """
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    results = []
    for text in texts:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        results.append(
            (len(token_counts), sum(count > 0 for count in token_counts), total, score)
        )
    return results


def quality_measures(text):
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = sliding_windows(words, 8)
    counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def substring_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for text_char in text:
        prev_column, column = column, [0]
        for row, pattern_char in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_char != text_char)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[row] + 1)
            )
        min_distance = min(min_distance, column[-1])
    return min_distance
