"""Deduplicates passages across a corpus using Rabin-Karp rolling hashes of word windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.llm.arrays import RaggedArray, between, run_offsets
from ledgersift.llm.corpus import (
    ID_KEY,
    KEY_COLUMNS,
    KEY_SCHEMA,
    TEXT_BYTES,
    TEXT_KEY,
    total_text_bytes,
)
from ledgersift.llm.scratch import ScratchSpace
from ledgersift.llm.sieve import (
    Records,
    schema_to_dtypes,
    repeated_records,
    unpack_bucket,
)
from ledgersift.llm.tasks import map_blocks, map_buckets
from ledgersift.llm.words import (
    FIRST_BASE,
    SECOND_BASE,
    WordSpans,
    mix_hash,
    compute_rolling_hashes,
)
from ledgersift.operators.joins import force_shuffle_join, skew_join
from ledgersift.operators.lineage import materialize

BYTES_PER_WORD = 6
# IDs and positions are shuffled as a page (high bits, which rarely change and compress well) and
# a short offset (low bits).
PAGE_BITS = 15
OFFSET_MASK = (1 << PAGE_BITS) - 1

REMOVED_SCHEMA = "removed array<struct<start: int, end: int>>"
RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, {REMOVED_SCHEMA}, kept_text binary"


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Occurrences are ordered by document ID, then by start position. For each row, returns
    ``doc_id``, ``n_words``, ``n_removed``, the maximal half-open word intervals that were
    ``removed``, and ``kept_text``: the remaining words, joined by spaces.

    Windows are bucketed by one hash and compared by an independent 64-bit hash, so the false
    positive probability per window is about 1 in 10^13 regardless of corpus size.

    Null or empty text has zero words. Rows with the same ID and text count as one document, and
    each gets an output row. Different texts with the same ID are ordered by hash, and null IDs sort
    last. Empty input gives empty output.
    """
    # If IDs are unique, the text hash is not needed in the key, which cuts shuffle size by a fifth.
    n_duplicate_ids = (
        docs.groupBy(*named_exprs(id_key=ID_KEY)).count().where("count > 1").count()
    )
    text_key, key_type = (TEXT_KEY, "bigint") if n_duplicate_ids else ("0L", "tinyint")
    keyed_docs = docs.select(
        *named_exprs(
            doc_id="bigint(doc_id)", id_key=ID_KEY, text_key=text_key, text=TEXT_BYTES
        )
    )
    location_schema = (
        f"id_page long, id_offset short, text_key {key_type}, page short, offset short"
    )
    dtypes = schema_to_dtypes(location_schema)
    repeats = repeated_records(
        keyed_docs.drop("doc_id"),
        lambda block: _build_window_records(block, window),
        location_schema,
        expected_records=total_text_bytes(docs) / BYTES_PER_WORD,
        spare_first_by=list(dtypes),
        regroup_by=lambda records: mix_hash(
            (_decode_id_keys(records) ^ records["text_key"]).view(np.uint64)
        ),
    )
    intervals = map_buckets(
        repeats,
        lambda bucket: _merge_windows(unpack_bucket(bucket, dtypes), window),
        f"{KEY_SCHEMA}, {REMOVED_SCHEMA}",
    )
    with ScratchSpace(docs.sparkSession):
        intervals = materialize(intervals)
    annotated = skew_join(
        keyed_docs, force_shuffle_join(intervals), KEY_COLUMNS, "left"
    ).selectExpr("doc_id", "text", "coalesce(removed, array()) AS removed")
    cleaned = map_blocks(annotated, _remove_intervals, RESULT_SCHEMA)
    return cleaned.withColumn("kept_text", cleaned.kept_text.cast("string"))


def _build_window_records(block: pa.RecordBatch, window: int) -> Records:
    word_hashes = WordSpans(RaggedArray.of_binary(block["text"])).hashes()
    window_hashes = compute_rolling_hashes(word_hashes, window, FIRST_BASE)
    ids = block["id_key"].to_numpy()
    starts = window_hashes.places()
    return {
        "fingerprint": window_hashes.values,
        "route": compute_rolling_hashes(word_hashes, window, SECOND_BASE).values,
        "id_page": np.repeat(ids >> PAGE_BITS, window_hashes.lengths),
        "id_offset": np.repeat(
            (ids & OFFSET_MASK).astype(np.int16), window_hashes.lengths
        ),
        "text_key": np.repeat(block["text_key"].to_numpy(), window_hashes.lengths),
        "page": (starts >> PAGE_BITS).astype(np.int16),
        "offset": (starts & OFFSET_MASK).astype(np.int16),
    }


def _decode_id_keys(records: Records) -> np.ndarray:
    return records["id_page"] << PAGE_BITS | records["id_offset"]


def _merge_windows(repeats: Records, window: int) -> dict:
    """Merge each document's repeated windows into maximal intervals."""
    ids = _decode_id_keys(repeats)
    text_keys = repeats["text_key"]
    doc_codes = _dictionary_encode(
        _dictionary_encode(ids) << 32 | _dictionary_encode(text_keys)
    )
    row_by_doc = np.zeros(doc_codes.max() + 1, np.int64)
    row_by_doc[doc_codes] = np.arange(len(doc_codes))
    # Put the document code in the high bits so windows from different documents never merge.
    starts = (
        doc_codes << 32
        | repeats["page"].astype(np.int64) << PAGE_BITS
        | repeats["offset"]
    )
    starts.sort()
    is_interval_start = np.append(True, np.diff(starts) > window)
    bounds = starts[is_interval_start], starts[np.roll(is_interval_start, -1)] + window
    spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in bounds], ["start", "end"]
    )
    return {
        "id_key": ids[row_by_doc],
        "text_key": text_keys[row_by_doc],
        "removed": pa.ListArray.from_arrays(
            run_offsets(starts[is_interval_start] >> 32), spans
        ),
    }


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _remove_intervals(block: pa.RecordBatch) -> dict:
    n_words, n_removed, kept_text = [], [], []
    for text, removed in zip(block["text"].to_pylist(), block["removed"].to_pylist()):
        words = kept_words = text.split()
        if removed:
            gaps = between([(span["start"], span["end"]) for span in removed])
            kept_words = [word for gap in gaps for word in words[gap]]
        n_words.append(len(words))
        n_removed.append(len(words) - len(kept_words))
        kept_text.append(b" ".join(kept_words))
    return {
        "doc_id": block["doc_id"],
        "n_words": n_words,
        "n_removed": n_removed,
        "removed": block["removed"],
        "kept_text": kept_text,
    }
