"""Exact substring deduplication: removes long repeated byte strings using suffix arrays.

A single suffix array would be many times the size of the corpus, so suffixes are sharded by
content, using the *anchor* (minimizer) of the *segment* they start in (see ``stretches``).

1. Skip segments whose anchor occurs only once, since they cannot contain a repeat.
2. Deduplicate the remaining segments into *pieces*, each with its number of copies.
3. Split the pieces of hot keys (anchors with too much data for one shard) using longer anchors.
4. Build each shard's suffix array blockwise, and compare adjacent suffixes to find the repeats.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import named_exprs
from ledgersift.llm.arrays import (
    RaggedArray,
    between,
    merge_intervals,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from ledgersift.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    KEY_EXPRS,
    TEXT_BYTES,
    join_annotations,
    total_text_bytes,
)
from ledgersift.llm.scratch import ScratchSpace
from ledgersift.llm.sieve import Records, repeated_records
from ledgersift.llm.stretches import TextSegments
from ledgersift.llm.suffix_array import mark_repeated_starts
from ledgersift.llm.tasks import MEGABYTE, bucket_count, map_blocks, map_buckets
from ledgersift.llm.words import mix_hash
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lineage import keep_and_measure, materialize

# Anchor length at each split level, as a fraction of the minimum repeat length.
ANCHOR_SHARES = (0.32, 0.92, 1.0)
SHARD_BYTES = 4 * MEGABYTE
# An anchor is a hot key if its pieces' total size exceeds both this and the average shard size.
MIN_CROWD_BYTES = MEGABYTE // 4

SEGMENT_KEYS = ["anchor", "digest"]
# ``offset`` is a piece's position within its segment, and ``key`` determines its shard.
PIECE_SCHEMA = (
    "anchor long, digest long, offset int, size int, key long, copies long, text binary"
)
SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def remove_repeated_bytes(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_length``-byte substring that occurs elsewhere.

    All occurrences are removed, including those that overlap within one text. Substrings never span
    documents. For each row, returns ``doc_id``, ``n_bytes``, the maximal half-open byte ranges that
    were ``removed``, and the ``kept`` bytes, which may be cut in the middle of a character.

    Null or empty text has zero bytes. IDs do not affect matching and may be null or duplicated;
    duplicate rows count as repeats. Empty input gives empty output.
    """
    annotated, spans = join_annotations(
        docs.select("doc_id", "text"), find_repeated_spans(docs, min_length), "left"
    )
    cleaned = annotated.select(
        "doc_id", "text", _remove_spans(spans, whole_characters=False).alias("cut")
    )
    return cleaned.selectExpr(
        "doc_id", f"bigint(length({TEXT_BYTES})) AS n_bytes", "cut.*"
    )


def strip_repeated_bytes(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Apply ``remove_repeated_bytes`` to the ``text`` column, preserving all input columns.

    Partially removed characters are dropped entirely, and ``n_chars`` is updated if present. Rows
    without repeats, including null texts, are unchanged; fully repeated rows are filtered out.
    """
    annotated, spans = join_annotations(
        docs, find_repeated_spans(docs, min_length), "left"
    )
    kept_text = _remove_spans(spans, whole_characters=True)["kept"].cast("string")
    updates = {"text": kept_text} | (
        {"n_chars": F.length(kept_text)} if "n_chars" in docs.columns else {}
    )
    is_fully_repeated = spans["ends"][0] - spans["starts"][0] == F.octet_length("text")
    return (
        annotated.where(spans.isNull() | ~is_fully_repeated)
        .withColumns(
            {name: F.nvl2(spans, value, F.col(name)) for name, value in updates.items()}
        )
        .drop(spans)
    )


def find_repeated_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the maximal repeated ranges for each document key."""
    if min_length < 2:
        raise ValueError("a repeat must be at least two bytes long")
    anchor_length, *longer_lengths = sorted(
        {max(1, round(ratio * min_length)) for ratio in ANCHOR_SHARES}
    )
    texts = docs.selectExpr(*KEY_EXPRS, f"{TEXT_BYTES} AS text")
    with ScratchSpace(docs.sparkSession) as scratch:
        candidates = scratch.table(
            _locate_candidate_segments(texts, min_length, anchor_length)
        )
        pieces, n_bytes = keep_and_measure(
            _deduplicate_segments(texts, candidates),
            "coalesce(sum(size), 0)",
            scratch.table,
        )
        n_shards = bucket_count(docs.sparkSession, n_bytes, SHARD_BYTES)
        limit = max(MIN_CROWD_BYTES, n_bytes // n_shards)
        pieces = _split_crowds(pieces, min_length, longer_lengths, limit, scratch)
        known_repeats = pieces.where("key IS NULL").selectExpr(
            *SEGMENT_KEYS, "offset", "offset + size"
        )
        repeats = (
            _find_segment_repeats(pieces.where("key IS NOT NULL"), min_length)
            .union(known_repeats)
            .dropna()
        )
        spans = skew_join(candidates, scratch.table(repeats), SEGMENT_KEYS)
        spans = spans.selectExpr(
            *KEY_COLUMNS, "start + low AS start", "start + high AS end"
        )
        return materialize(_merge_spans(spans.distinct()))


def _locate_candidate_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Locate every segment whose anchor occurs again, in another segment or within itself."""

    def build_records(block: pa.RecordBatch) -> Records:
        segments = TextSegments(
            RaggedArray.of_binary(block["text"]), length, anchor_length
        )
        indices = np.repeat(np.arange(len(segments.sizes)), 1 + segments.echoes)
        return {
            "fingerprint": segments.anchors[indices],
            "route": mix_hash(segments.anchors[indices]),
            "digest": segments.digests[indices],
            "start": segments.starts[indices],
            "size": segments.sizes[indices],
            "is_echo": (~run_start_mask(indices)).astype(np.int8),
            **{
                name: block[name].to_numpy()[segments.owners[indices]]
                for name in KEY_COLUMNS
            },
        }

    candidates = repeated_records(
        texts,
        build_records,
        f"digest bigint, {KEY_SCHEMA}, start int, size int, is_echo tinyint",
        expected_records=2 * total_text_bytes(texts) / (length - anchor_length + 2),
        block_bytes=MEGABYTE,
    )
    return (
        candidates.where("is_echo = 0")
        .drop("is_echo")
        .withColumnRenamed("fingerprint", "anchor")
    )


def _deduplicate_segments(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each distinct segment's ``copies`` and extract its ``text`` from the first one."""
    distinct_segments = candidates.groupBy(*SEGMENT_KEYS).agg(
        *named_exprs(
            copies="count(*)", place="min(struct(id_key, text_key, start, size))"
        )
    )
    segments_by_doc = (
        distinct_segments.select(*SEGMENT_KEYS, "copies", "place.*")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *named_exprs(
                wanted="sort_array(collect_list(struct(start, size, anchor, digest, copies)))"
            )
        )
    )
    piece_expr = """struct(w.anchor, w.digest, 0 AS offset, w.size, w.anchor AS key, w.copies,
        substr(bytes, w.start + 1, w.size) AS text)"""
    return skew_join(texts, segments_by_doc, KEY_COLUMNS).selectExpr(
        f"inline(flatten(transform(array(text), bytes -> transform(wanted, w -> {piece_expr}))))"
    )


def _split_crowds(
    pieces: DataFrame,
    length: int,
    anchor_lengths: list[int],
    limit: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Recursively split hot keys with longer anchors until none exceeds about ``limit`` bytes."""
    key_sizes = (
        pieces.where("key IS NOT NULL")
        .groupBy("key")
        .agg(*named_exprs(load="sum(size)"))
    )
    hot_keys, n_hot_keys = keep_and_measure(
        key_sizes.where(f"load > {limit}"), keep=scratch.table
    )
    if not n_hot_keys:
        return pieces
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    unskewed = pieces.join(hot_keys, "key", "left_anti")
    skewed = pieces.join(hot_keys, "key")
    if not anchor_lengths:
        # The key now hashes a full-length substring, so any large subset of its pieces can be salted off.
        salt = f"pmod(hash(monotonically_increasing_id()), greatest(load div {SHARD_BYTES}, 1))"
        return union_all(
            [unskewed, skewed.withColumn("key", F.expr(f"xxhash64(key, {salt})"))]
        )
    anchor_length, *longer_lengths = anchor_lengths
    split_pieces = map_blocks(
        skewed,
        lambda block: _split(block, length, anchor_length),
        PIECE_SCHEMA,
        MEGABYTE // 2,
    )
    return union_all(
        [
            unskewed,
            _split_crowds(
                scratch.table(split_pieces), length, longer_lengths, limit, scratch
            ),
        ]
    )


def _split(block: pa.RecordBatch, length: int, anchor_length: int) -> dict:
    """Split a block of pieces into smaller ones, and deduplicate them within the block.

    Duplicated pieces are known repeats, so each consecutive run of them becomes a row with null key
    and text. One copy is still emitted, with null segment keys, for other pieces to match against.
    """
    texts = RaggedArray.of_binary(block["text"])
    segments = TextSegments(texts, length, anchor_length)
    _, unique_indices, inverse = np.unique(
        segments.digests, return_index=True, return_inverse=True
    )
    copies = np.bincount(inverse, block["copies"].to_numpy()[segments.owners]).astype(
        np.int64
    )
    is_duplicate = copies[inverse] > 1
    bounds = run_offsets(2 * segments.owners + is_duplicate)
    run_first, run_last = (
        ends[is_duplicate[bounds[:-1]]] for ends in (bounds[:-1], bounds[1:] - 1)
    )
    run_sizes = (
        segments.starts[run_last]
        + segments.sizes[run_last]
        - segments.starts[run_first]
    )

    output_indices = np.concatenate([unique_indices, run_first])
    nulls = [None] * len(run_first)
    parents = pa.array(
        segments.owners[output_indices],
        mask=np.append(copies > 1, np.zeros(len(run_first), bool)),
    )
    locations = zip(
        segments.owners[unique_indices],
        segments.starts[unique_indices],
        segments.sizes[unique_indices],
    )
    return {
        **{name: block[name].take(parents) for name in SEGMENT_KEYS},
        "offset": block["offset"].to_numpy()[segments.owners[output_indices]]
        + segments.starts[output_indices],
        "size": np.concatenate([segments.sizes[unique_indices], run_sizes]),
        "key": segments.anchors[unique_indices].view(np.int64).tolist() + nulls,
        "copies": copies.tolist() + nulls,
        "text": [
            texts[parent][start:][:size].tobytes() for parent, start, size in locations
        ]
        + nulls,
    }


def _find_segment_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Return the repeated byte ranges, from ``low`` to ``high``, relative to each segment."""

    def find_shard_repeats(shard: pa.RecordBatch) -> dict:
        texts = RaggedArray.of_binary(shard["text"])
        n_substrings = texts.lengths - length + 1
        suffixes = concat_ranges(texts.offsets[:-1], n_substrings)
        is_repeated = mark_repeated_starts(texts.values, suffixes, length)
        is_repeated[suffixes] |= np.repeat(shard["copies"].to_numpy() > 1, n_substrings)
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        piece_indices = np.searchsorted(texts.offsets, run_starts, "right") - 1
        shifts = (
            shard["offset"].to_numpy()[piece_indices] - texts.offsets[piece_indices]
        )
        spans = {"low": run_starts + shifts, "high": run_ends - 1 + length + shifts}
        return {name: shard[name].take(piece_indices) for name in SEGMENT_KEYS} | spans

    n_bytes = pieces.selectExpr("coalesce(sum(size), 0)").first()[0]
    n_shards = bucket_count(pieces.sparkSession, n_bytes, SHARD_BYTES)
    sharded = pieces.selectExpr("*", f"pmod(xxhash64(key), {n_shards}) AS bucket")
    return map_buckets(
        sharded, find_shard_repeats, "anchor bigint, digest bigint, low int, high int"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into maximal ranges."""
    preceding_window = """PARTITION BY id_key, text_key ORDER BY start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    return (
        spans.selectExpr("*", f"max(end) OVER ({preceding_window}) AS reach")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *named_exprs(
                starts="sort_array(collect_list(IF(start <= reach, NULL, start)))",
                ends="sort_array(collect_list(IF(start > reach, reach, NULL)) || array(max(end)))",
            )
        )
    )


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Return a struct of a document's merged ``removed`` ranges and remaining ``kept`` bytes."""

    @F.arrow_udf("removed array<struct<start: int, end: int>>, kept binary")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        removed = list(
            map(merge_intervals, starts.to_numpy(False), ends.to_numpy(False))
        )
        kept = []
        for text, intervals in zip(texts.to_pylist(), removed):
            parts = [text[gap] for gap in between(intervals)]
            if whole_characters:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            kept.append(b"".join(parts))
        columns = [pa.array(removed, pa.list_(SPAN_TYPE)), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["removed", "kept"])

    bounds = (F.coalesce(spans[name], F.array()) for name in ("starts", "ends"))
    return remove_spans_udf(F.expr(TEXT_BYTES), *bounds)
