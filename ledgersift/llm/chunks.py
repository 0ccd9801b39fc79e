"""Tokenize a corpus by caching results per distinct word instead of encoding each text.

A *chunk* is a word with its leading whitespace. BPE tokenizers that split on whitespace never
merge across chunks, so the result for each chunk can be computed once and cached.
"""

import os
import zlib
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from ledgersift.llm.arrays import RaggedArray
from ledgersift.llm.tasks import MEGABYTE, release_memory
from ledgersift.llm.words import is_space

MEMO_BYTES = 32 * MEGABYTE
# Synthetic text for detecting tokenizers whose output depends on context across chunk boundaries.
PROBE_TEXT = "It's  one.\n\n two \t\n3 4, (five)!\r\n  six  é ́x  "


def load_tokenizer(file: str) -> Tokenizer:
    """Load a BPE tokenizer from a JSON file, resolving a bare filename in ``TOKENIZER_DIR``.

    Truncation and padding are disabled. Raises ``ValueError`` if the tokenizer cannot encode
    chunks independently.
    """
    return make_tokenizer_loader(file)()


def make_tokenizer_loader(file: str) -> Callable[[], Tokenizer]:
    """Read the file eagerly and return a function that tasks call to build the tokenizer."""
    path = (
        file
        if os.path.dirname(file)
        else os.path.join(os.environ["TOKENIZER_DIR"], file)
    )
    return partial(_unpack_tokenizer, file, zlib.compress(Path(path).read_bytes(), 1))


def _unpack_tokenizer(file: str, packed: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(zlib.decompress(packed))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    chunks, _ = split_chunks(pa.array([PROBE_TEXT]))
    text_ids, *chunk_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [PROBE_TEXT, *chunks.tolist()]
    )
    if (
        not isinstance(tokenizer.model, BPE)
        or tokenizer.model.dropout
        or text_ids != sum(chunk_ids, [])
    ):
        raise ValueError(
            f"{file} is not a byte-pair tokenizer that splits before white space"
        )
    return tokenizer


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all chunks and the offsets of each text's chunks."""
    data = RaggedArray.of_binary(texts)
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[1:-1] = is_space(data.values[1:]) & (data.values[:-1] > 0x20)
    # Non-ASCII whitespace starts with one of these bytes, and whitespace runs must not be split.
    is_boundary[2:] &= data.values[:-1] != 0xC2
    is_boundary[3:] &= (data.values[:-2] < 0xE1) | (data.values[:-2] > 0xE3)
    is_boundary[data.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = RaggedArray(data.values, boundaries).to_binary().view(pa.string())
    return chunks, np.searchsorted(boundaries, data.offsets)


class ChunkCache:
    """Caches a computed value per chunk. When full, evicts all but the latest batch's chunks."""

    def __init__(self, compute_fn: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute_fn
        self._chunks = pa.array([], pa.string())
        self._values = compute_fn([])

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of all chunks in order, and the offsets of each text's values."""
        chunks, offsets = split_chunks(texts)
        chunks = chunks.dictionary_encode()
        values = self._values_of(chunks.dictionary).take(chunks.indices)
        release_memory()
        return values, offsets

    def _values_of(self, distinct_chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(self._chunks, distinct_chunks)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        new_chunks = distinct_chunks.take(misses)
        batch_starts = range(0, len(misses), 4096)
        new_values = [
            self._compute(new_chunks[start : start + 4096].tolist())
            for start in batch_starts
        ]

        values = pa.concat_arrays(
            [self._values.filter(indices.is_valid()), *new_values]
        )
        values = values.take(pc.inverse_permutation(np.concatenate([hits, misses])))
        if self._chunks.nbytes + self._values.nbytes > MEMO_BYTES:
            self._chunks, self._values = distinct_chunks, values
        else:
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._values = pa.concat_arrays([self._values, *new_values])
        return values
