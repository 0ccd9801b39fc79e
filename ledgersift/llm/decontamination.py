"""Detect documents that contain an exact or fuzzy match of a benchmark item."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    KEY_EXPRS,
    VALID_TEXT,
    anti_join_keys,
    total_text_bytes,
)
from ledgersift.llm.edit_search import FuzzyPatternIndex
from ledgersift.llm.tasks import MEGABYTE, map_blocks, share
from ledgersift.operators.joins import skew_join, union_all
from ledgersift.operators.lineage import materialize

# Approximate text size of a block of benchmark items. The corpus is scanned once per block.
ITEM_BLOCK_BYTES = 2 * MEGABYTE


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_percent: int = 10,
    min_length: int = 30,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return the document key, ``item_id`` and minimum edit ``distance`` for each match.

    Texts are compared character by character after lowercasing and collapsing whitespace. An item
    matches if its edit distance to a document substring is at most ``error_percent`` of its length.
    Items that are null or shorter than ``min_length`` characters are not evidence of contamination
    and never match. Duplicate rows on either side yield one match, and a null ``item_id`` is
    reported as null.
    """
    if not 0 <= error_percent < 100 or min_length < 1:
        raise ValueError("an item must be longer than its error budget")
    items = items.selectExpr(
        "item_id", f"{VALID_TEXT} AS text", "xxhash64(text) AS wording"
    )
    item_texts = materialize(items.select("wording", "text").distinct())
    doc_texts = docs.selectExpr(*KEY_EXPRS, f"{VALID_TEXT} AS text")
    n_blocks = max(1, math.ceil(total_text_bytes(item_texts) / block_bytes))
    blocks = (
        item_texts.where(f"pmod(wording, {n_blocks}) = {n}").toArrow()
        for n in range(n_blocks)
    )
    text_matches = union_all(
        _scan(doc_texts, block, error_percent, min_length) for block in blocks
    )
    matches = skew_join(
        text_matches, items.select("wording", "item_id").distinct(), ["wording"]
    )
    return matches.groupBy(*KEY_COLUMNS, "item_id").agg(
        *named_exprs(distance="min(distance)")
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_benchmark_matches`` for each document row.

    Returns ``doc_id``, a ``contaminated`` flag, the sorted matching ``item_ids`` and their
    ``min_distance``, which is null if nothing matches. Null or empty texts are never flagged. Rows
    with duplicate or null ids are evaluated on their own text. Empty input gives an empty result.
    """
    item_ids = "sort_array(collect_list(struct(item_id)).item_id)"
    summary = matches.groupBy(*KEY_COLUMNS).agg(
        *named_exprs(item_ids=item_ids, min_distance="min(distance)")
    )
    return skew_join(
        docs.selectExpr("doc_id", *KEY_EXPRS), summary, KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "min_distance IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "min_distance",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop documents that match any of the benchmark ``items``, preserving all columns."""
    return anti_join_keys(
        docs,
        materialize(
            find_benchmark_matches(docs, items).select(*KEY_COLUMNS).distinct()
        ),
    )


def _scan(
    doc_texts: DataFrame, item_block: pa.Table, error_percent: int, min_length: int
) -> DataFrame:
    """Search all documents for one block of items, then destroy the broadcast index."""
    patterns = pc.utf8_trim(_normalize_texts(item_block["text"]), " ")
    is_valid = pc.greater_equal(pc.utf8_length(patterns), min_length)
    patterns, text_hashes = patterns.filter(is_valid).to_pylist(), item_block[
        "wording"
    ].filter(is_valid)
    max_edits = [len(pattern) * error_percent // 100 for pattern in patterns]
    broadcast = share(
        doc_texts.sparkSession,
        (FuzzyPatternIndex(patterns, max_edits), text_hashes.to_pylist()),
    )

    def scan_batch(batch: pa.RecordBatch) -> dict:
        index, pattern_hashes = broadcast.value
        hits = list(index.search(_normalize_texts(batch["text"]).to_pylist()))
        return {
            **{name: [batch[name][row] for row, _, _ in hits] for name in KEY_COLUMNS},
            "wording": [pattern_hashes[pattern_id] for _, pattern_id, _ in hits],
            "distance": [distance for _, _, distance in hits],
        }

    matches = materialize(
        map_blocks(doc_texts, scan_batch, f"{KEY_SCHEMA}, wording long, distance int")
    )
    broadcast.destroy()
    return matches


def _normalize_texts(texts: pa.Array) -> pa.Array:
    whitespace = r"[\s\x0B\pZ]"
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"{whitespace}{{2,}}|[^\PZ ]|[\t-\r]", " "
    )
