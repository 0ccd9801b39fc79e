"""Packs tokenized documents into training sequences of near-equal length."""

import os
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgersift.functions.expressions import named_exprs
from ledgersift.llm.arrays import RaggedArray, concat_ranges
from ledgersift.llm.chunks import ChunkCache
from ledgersift.llm.corpus import VALID_TEXT
from ledgersift.llm.differencing import fit_windows, find_overflow_splits
from ledgersift.llm.tasks import MEGABYTE, iter_blocks, share

TOKEN_ID_DTYPE = np.dtype("<u4")
# Amount of text that is bin-packed together, enough for thousands of sequences.
POOL_BYTES = 12 * MEGABYTE
RUN_CHARACTERS = 512
# Maximum attempts to find split points, and the fraction of extra windows above the minimum.
MAX_SPLIT_TRIALS = 6
SPARE_WINDOW_FRACTION = 0.002

PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, ids binary,
    sequence_id long, offset long"""


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer | Callable[[], Tokenizer],
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and pack into sequences of at most ``capacity`` tokens.

    A document is split if it exceeds ``capacity`` or if keeping it whole would require padding.
    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its token ``ids`` as little-endian uint32, and its ``offset`` in ``sequence_id``.

    Partitions are packed independently, so there is no shuffle and sequence IDs are not
    contiguous. A null or empty text produces only ``end_id``. Document IDs may be null, duplicate
    rows are packed separately, and equal-length pieces are placed in row order. Empty input
    returns an empty DataFrame.

    Pass a loader from ``make_tokenizer_loader`` as ``tokenizer`` to load the vocabulary only on
    the executors.
    """
    broadcast_encoder = share(docs.sparkSession, _LazyEncoder(tokenizer))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for block in iter_blocks(batches, POOL_BYTES):
            tokenized_docs = _tokenize_texts(
                block["text"], broadcast_encoder.value.memo, end_id
            )
            pieces = _place_pieces(
                block["doc_id"], tokenized_docs, capacity, next_sequence_id
            )
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_TEXT} AS text")
    return texts.mapInArrow(pack_partition, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and padded ``ids``.

    ``piece_lengths`` gives the document boundaries. Sequences whose length is a power of two are
    not padded.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        *named_exprs(
            n_tokens="sum(length)",
            parts="sort_array(collect_list(struct(offset, length, ids)))",
        )
    )
    ids = F.expr("aggregate(parts.ids, X'', (joined, part) -> concat(joined, part))")
    padded_length = F.expr(f"int(IF(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
    padded_ids = F.rpad(
        ids,
        TOKEN_ID_DTYPE.itemsize * padded_length,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *named_exprs(piece_lengths="parts.length"),
        padded_ids.alias("ids"),
    )


def _tokenize_texts(texts: pa.Array, cache: ChunkCache, end_id: int) -> RaggedArray:
    chunk_ids, offsets = cache.apply(texts)
    ids = RaggedArray.of_binary(chunk_ids, TOKEN_ID_DTYPE)
    doc_offsets = ids.offsets[offsets]
    return RaggedArray.of_lengths(
        np.insert(ids.values, doc_offsets[1:], end_id), np.diff(doc_offsets) + 1
    )


class _LazyEncoder:
    """Tokenizer wrapper that builds its lookup tables lazily on each worker."""

    def __init__(self, tokenizer: Tokenizer | Callable[[], Tokenizer]) -> None:
        self._tokenizer = tokenizer

    @cached_property
    def memo(self) -> ChunkCache:
        """Per-worker cache of token IDs by text chunk."""
        tokenizer = self._tokenizer() if callable(self._tokenizer) else self._tokenizer
        return ChunkCache(_make_encoder(tokenizer))


def _make_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.Array]:
    """Return a function that encodes each chunk into token IDs, serialized as bytes."""
    if tokenizer.normalizer or not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        return partial(_encode_each, tokenizer)
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(added_token.content.encode())
    return partial(_encode_joined, tokenizer, token_bytes)


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    # Each task has one core, so the tokenizer's thread pool would only add overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    id_lists = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
    return RaggedArray.of_lengths(ids, list(map(len, id_lists))).to_binary()


def _encode_joined(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: list[str]
) -> pa.Array:
    """Encode concatenated runs of chunks (twice as fast), then split the IDs by byte offset."""
    runs = [""]
    for chunk in chunks:
        if (
            chunk[0] == " "
            and len(runs[-1]) < RUN_CHARACTERS
            and not runs[-1][-1:].isspace()
        ):
            runs[-1] += chunk
        else:
            runs.append(chunk)
    ids = RaggedArray.of_binary(_encode_each(tokenizer, runs), TOKEN_ID_DTYPE).values
    byte_offsets = RaggedArray.of_binary(pa.array(chunks, pa.string())).offsets
    return RaggedArray(
        ids, np.searchsorted(np.cumsum(token_bytes[ids]), byte_offsets, "right")
    ).to_binary()


def _split_documents(
    documents: RaggedArray, capacity: int, n_windows: int
) -> RaggedArray:
    """Split documents into full sequences and remainders sized to pack into ``n_windows``.

    The differencing method needs short pieces to balance its windows: with only 600-token texts,
    40% of each window would be empty. Remainders are therefore split again wherever a trial
    packing overflows.
    """
    n_pieces = -(-documents.lengths // capacity)
    starts = np.repeat(documents.offsets[:-1], n_pieces) + capacity * concat_ranges(
        0, n_pieces
    )
    pieces = RaggedArray(documents.values, np.append(starts, len(documents.values)))
    for _ in range(MAX_SPLIT_TRIALS):
        remainders = np.flatnonzero(pieces.lengths < capacity)
        if not (
            splits := find_overflow_splits(
                pieces.lengths[remainders].tolist(), n_windows, capacity
            )
        ):
            break
        indices, overflows = np.array(splits).T
        split_offsets = pieces.offsets[remainders[indices] + 1] - overflows
        pieces = RaggedArray(pieces.values, np.union1d(pieces.offsets, split_offsets))
    return pieces


def _place_pieces(
    doc_ids: pa.Array, documents: RaggedArray, capacity: int, first_sequence_id: int
) -> pa.RecordBatch:
    """Split the documents, bin-pack the remainders, and return all pieces in sequence order."""
    min_windows = -(-(documents.lengths % capacity).sum() // capacity)
    n_windows = int(min_windows * (1 + SPARE_WINDOW_FRACTION))
    pieces = _split_documents(documents, capacity, n_windows)
    lengths = pieces.lengths
    doc_indices = np.searchsorted(documents.offsets, pieces.offsets[:-1], "right") - 1
    starts = pieces.offsets[:-1] - documents.offsets[doc_indices]
    full_pieces = np.flatnonzero(lengths == capacity)
    remainders = np.flatnonzero(lengths < capacity)
    assignments = fit_windows(lengths[remainders].tolist(), capacity, n_windows)
    windows = [remainders[indices] for _, indices in assignments]
    order = np.concatenate([full_pieces, *windows])
    sequences = RaggedArray.of_lengths(
        lengths[order], [1] * len(full_pieces) + list(map(len, windows))
    )
    global_offsets = np.cumsum(sequences.values) - sequences.values
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices[order]),
            "start": starts[order],
            "length": lengths[order],
            "doc_tokens": documents.lengths[doc_indices[order]],
            "ids": pieces.to_binary().take(order),
            "sequence_id": first_sequence_id + sequences.owners(),
            "offset": global_offsets
            - np.repeat(global_offsets[sequences.offsets[:-1]], sequences.lengths),
        }
    )
