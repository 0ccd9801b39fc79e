"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets collapse into one *node* with a b-bit MinHash signature.
2. A multi-index Hamming join finds the keys that nodes share. A close pair shares several keys, so
   each node can drop its most frequent ones (typically boilerplate) without losing a match.
3. Nodes that share keys are grouped into *tiles* of bounded size. Within a tile, signatures are
   compared, candidate pairs are verified on the full sets, and only a spanning forest is kept.
4. The first pass assigns each node to at most two tiles, which connects a group of any size in
   linear work. The second pass compares all nodes that share a key but are not yet connected.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import named_exprs
from ledgersift.graph.algorithms import propagate_min_labels
from ledgersift.llm.arrays import RaggedArray, run_start_mask
from ledgersift.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    KEY_EXPRS,
    TEXT_BYTES,
    semi_join_keys,
    anti_join_keys,
)
from ledgersift.llm.hamming import (
    SYMBOL_DTYPE,
    MultiIndex,
    max_hamming_distance,
    minhash_signatures,
)
from ledgersift.llm.scratch import ScratchSpace
from ledgersift.llm.sieve import Records, repeated_records
from ledgersift.llm.tasks import MEGABYTE, map_blocks, map_buckets, passthrough_columns
from ledgersift.llm.words import (
    GOLDEN,
    WordSpans,
    lower_ascii,
    mix_hash,
    compute_rolling_hashes,
)
from ledgersift.operators.joins import broadcast_if_small, skew_join
from ledgersift.operators.lineage import materialize

DIGEST_COLUMNS = ["digest_high", "digest_low"]
# Each side of a tile holds about TILE_NODES nodes, or fewer if they reach TILE_SHINGLES shingles.
TILE_NODES = 96
TILE_SHINGLES = 500_000
TILE_SHARE = f"greatest(1D / {TILE_NODES}, least(n_shingles / {TILE_SHINGLES}, 1))"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    ``miss_rate`` is the false negative rate of the signature filter for a pair exactly at
    ``min_percent``. The rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_chunks: int = 64
    chunk_symbols: int = 4
    miss_rate: float = 1e-7

    @cached_property
    def index(self) -> MultiIndex:
        """The multi-index for the Hamming distance threshold derived from these settings."""
        n_symbols = self.n_chunks * self.chunk_symbols
        max_distance = max_hamming_distance(
            n_symbols, self.min_percent / 100, self.miss_rate
        )
        return MultiIndex(self.n_chunks, self.chunk_symbols, max_distance)

    def sketch(self, texts: pa.Array) -> dict:
        """Return each text's shingle set with its size, 128-bit digest and MinHash signature."""
        word_hashes = WordSpans(lower_ascii(RaggedArray.of_binary(texts))).hashes()
        shingles = compute_rolling_hashes(
            word_hashes, self.shingle_words, keep_short=True
        )
        for i in range(len(shingles)):
            shingles[i].sort()
        shingle_sets = shingles.where(
            run_start_mask(shingles.values) | run_start_mask(shingles.owners())
        )
        signatures = minhash_signatures(shingle_sets, self.index.n_symbols)
        offsets = np.arange(len(shingle_sets) + 1) * self.index.n_symbols
        return {
            "n_shingles": shingle_sets.lengths,
            "shingles": shingle_sets.to_binary(),
            "signature": RaggedArray(signatures.ravel(), offsets).to_binary(),
            "digest_high": shingle_sets.with_values(mix_hash(shingle_sets.values))
            .sums()
            .view(np.int64),
            "digest_low": shingle_sets.with_values(
                mix_hash(shingle_sets.values + GOLDEN)
            )
            .sums()
            .view(np.int64),
        }

    def key_records(self, nodes: pa.RecordBatch) -> Records:
        """Return one record per multi-index key of each node."""
        keys = self.index.keys(self._signatures(nodes)).ravel()
        node_ids = np.repeat(nodes["node"].to_numpy(), self.index.n_keys)
        return {"fingerprint": keys, "route": keys, "node": node_ids}

    def spanning_links(self, tile: pa.RecordBatch) -> dict:
        """Return edges between the labels of similar nodes in a tile, skipping connected pairs."""
        signatures = self._signatures(tile)
        shingle_sets = RaggedArray.of_binary(tile["shingles"], np.uint64)
        encoded = pa.array(shingle_sets.values).dictionary_encode()
        shingle_sets = shingle_sets.with_values(encoded.indices.to_numpy())
        in_current_set = np.zeros(len(encoded.dictionary), bool)
        labels = tile["label"].to_numpy().copy()
        edges = {"src": [], "dst": []}
        for node in range(1, len(labels)):
            candidates = np.flatnonzero(labels[:node] != labels[node])
            candidates = candidates[
                self.index.is_close(signatures[node], signatures[candidates])
            ]
            if not len(candidates):
                continue
            candidate_sets = shingle_sets.take(candidates)
            in_current_set[shingle_sets[node]] = True
            n_common = candidate_sets.with_values(
                in_current_set[candidate_sets.values]
            ).sums()
            in_current_set[shingle_sets[node]] = False
            n_union = candidate_sets.lengths + shingle_sets.lengths[node] - n_common
            for label in np.unique(
                labels[candidates[100 * n_common >= self.min_percent * n_union]]
            ):
                edges["src"].append(labels[node])
                edges["dst"].append(label)
                labels[labels == label] = labels[node]
        return edges

    def _signatures(self, batch: pa.RecordBatch) -> np.ndarray:
        return RaggedArray.of_binary(batch["signature"], SYMBOL_DTYPE).values.reshape(
            len(batch), -1
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingles.

    Shingles are word n-grams with ASCII letters lowercased; a text with fewer than n words is a
    single shingle. Each output row has ``doc_id``, the key columns, ``n_shingles``,
    ``component_id`` (the smallest ID in the group) and ``kept`` (whether that equals ``doc_id``).
    ``is_keeper`` marks one key per group.

    Texts that are null or have no words never match. Rows that share an ID are compared by their
    own texts, so a group may have several ``kept`` rows. Null IDs are included, but become the
    ``component_id`` only if the group has no other ID. Empty input returns an empty DataFrame.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.table(_compute_sketches(docs, similarity))
        nodes = scratch.table(
            sketches.where("n_shingles > 0")
            .groupBy(*DIGEST_COLUMNS)
            .agg(*named_exprs(first="min(struct(id_key, text_key, doc_id, signature))"))
            .selectExpr(
                *DIGEST_COLUMNS, "first.*", "monotonically_increasing_id() AS node"
            )
        )
        candidates = scratch.table(_find_candidates(nodes, similarity, scratch))
        candidate_sets = scratch.table(
            _with_shingle_sets(docs, nodes, candidates, similarity)
        )
        labels = candidate_sets.selectExpr("node", "node AS label")
        labels = _merge_components(
            labels,
            _assign_initial_tiles(candidate_sets),
            candidate_sets,
            similarity,
            scratch,
        )
        tiles = _assign_remaining_tiles(
            candidate_sets.join(labels, "node"), candidates, scratch
        )
        labels = _merge_components(labels, tiles, candidate_sets, similarity, scratch)
        return materialize(_assign_group_ids(sketches, nodes, labels))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest ID is kept, with ties broken by text hash. Rows without words are
    always kept.
    """
    groups = near_duplicate_groups(docs, similarity).where("n_shingles > 0")
    key_counts = groups.groupBy(*KEY_COLUMNS, "is_keeper").count()
    duplicate_keys = materialize(key_counts.where("count > 1 OR NOT is_keeper"))
    unique_docs = anti_join_keys(docs, duplicate_keys)
    repeated_keys = duplicate_keys.where("is_keeper")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_keys(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return map_blocks(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", *KEY_EXPRS, f"{TEXT_BYTES} AS text"
        ),
        lambda block: passthrough_columns(block, "doc_id", *KEY_COLUMNS)
        | similarity.sketch(block["text"]),
        f"""doc_id bigint, {KEY_SCHEMA}, n_shingles bigint, digest_high bigint, digest_low bigint,
        signature binary""",
        block_bytes=MEGABYTE // 2,
    )


def _find_candidates(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the nodes that may have a near duplicate, with their blocking ``keys``.

    Uses prefix filtering: all nodes rank keys by global frequency, so the rarest key shared by a
    close pair is never among either node's ``min_shared - 1`` most frequent keys. A node's
    ``cluster`` is the smallest node ID under any of its retained keys.
    """
    index = similarity.index
    shared_keys = scratch.table(
        repeated_records(
            nodes.select("node", "signature"),
            similarity.key_records,
            "node bigint",
            expected_records=nodes.count() * index.n_keys,
            block_bytes=MEGABYTE,
            sized_by="signature",
        ).withColumnRenamed("fingerprint", "key")
    )
    key_stats = shared_keys.groupBy("key").agg(
        *named_exprs(n_nodes="count(*)", lowest="min(node)")
    )
    return (
        skew_join(shared_keys, key_stats, ["key"])
        .groupBy("node")
        .agg(
            *named_exprs(
                ranked="sort_array(collect_list(struct(n_nodes, key, lowest)))"
            )
        )
        .where(f"size(ranked) >= {index.min_shared}")
        .selectExpr(
            "node", f"slice(ranked, 1, size(ranked) - {index.min_shared - 1}) AS rarest"
        )
        .selectExpr("node", "rarest.key AS keys", "array_min(rarest.lowest) AS cluster")
    )


def _with_shingle_sets(
    docs: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Re-read one text per candidate node and recompute its sketch with the full shingle set."""
    candidate_keys = candidates.join(nodes, "node").select(
        *KEY_COLUMNS, "node", "cluster"
    )
    texts = docs.selectExpr(*KEY_EXPRS, f"{TEXT_BYTES} AS text")
    candidate_texts = skew_join(
        texts, broadcast_if_small(candidate_keys, candidates.count()), KEY_COLUMNS
    )
    return map_blocks(
        candidate_texts.select("node", "cluster", "text").dropDuplicates(["node"]),
        lambda block: passthrough_columns(block, "node", "cluster")
        | similarity.sketch(block["text"]),
        "node bigint, cluster bigint, n_shingles bigint, signature binary, shingles binary",
        block_bytes=MEGABYTE // 2,
    )


def _assign_initial_tiles(candidate_sets: DataFrame) -> DataFrame:
    """Partition each cluster into tiles with two independent hashes, so that the tiles overlap.

    Tile IDs are consecutive within a cluster, which distributes them across tasks.
    """
    split_counts = candidate_sets.groupBy("cluster").agg(
        *named_exprs(n_splits=f"ceil(sum({TILE_SHARE}))")
    )
    return skew_join(candidate_sets, split_counts, ["cluster"]).selectExpr(
        "node",
        """explode(transform(sequence(1, least(n_splits, 2)), way ->
            xxhash64(cluster) div 2 + 2 * pmod(xxhash64(node, way), n_splits) + way)) AS bucket""",
    )


def _assign_remaining_tiles(
    labelled_nodes: DataFrame, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign a common tile to every pair of nodes that share a key but have different labels.

    Tiles form a grid for each pair of ``family`` values. A large component is its own ``family``
    and needs no self-comparison; all other nodes use their cluster as their ``family``.
    """
    component_sizes = labelled_nodes.groupBy("label").agg(
        *named_exprs(is_large=f"count(*) > {TILE_NODES}")
    )
    node_families = skew_join(labelled_nodes, component_sizes, ["label"]).selectExpr(
        "node", "label", "n_shingles", "IF(is_large, -1 - label, cluster) AS family"
    )
    node_keys = scratch.table(
        node_families.join(candidates.drop("cluster"), "node")
    ).selectExpr("node", "label", "n_shingles", "family", "explode(keys) AS key")
    key_flags = node_keys.groupBy("key").agg(
        *named_exprs(is_mixed="min(label) < max(label)")
    )
    node_keys = scratch.table(
        skew_join(node_keys, key_flags.where("is_mixed"), ["key"], "left_semi")
    )
    key_families = node_keys.selectExpr("key", "family AS host").distinct()
    pairings = scratch.table(
        skew_join(node_keys, key_families, ["key"])
        .select("node", "n_shingles", "family", "host")
        .distinct()
    ).where("family != host OR family >= 0")

    split_counts = pairings.groupBy("family", "host").agg(
        *named_exprs(n_splits=f"ceil(sum({TILE_SHARE}))")
    )
    reverse_counts = split_counts.selectExpr(
        "host AS family", "family AS host", "n_splits AS n_host_splits"
    )
    grids = split_counts.join(reverse_counts, ["family", "host"])
    # Both sides of a pair must compute the same tile ID. IDs are consecutive within a grid.
    base_tile_id = "xxhash64(least(family, host), greatest(family, host)) div 2"
    tile_offset = """CASE WHEN family < host THEN own * n_host_splits + other
        WHEN family > host THEN other * n_splits + own
        ELSE greatest(own, other) * (greatest(own, other) + 1) div 2 + least(own, other) END"""
    return (
        skew_join(pairings, grids, ["family", "host"])
        .selectExpr("*", "pmod(xxhash64(node), n_splits) AS own")
        .selectExpr("*", "explode(sequence(0, n_host_splits - 1)) AS other")
        .selectExpr("node", f"{base_tile_id} + {tile_offset} AS bucket")
    )


def _merge_components(
    labels: DataFrame,
    tiles: DataFrame,
    candidate_sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find edges within ``tiles`` and return each node's updated component ``label``."""
    labelled_sets = candidate_sets.select("node", "signature", "shingles").join(
        labels, "node"
    )
    tile_rows = skew_join(tiles, labelled_sets, ["node"]).drop("node")
    edges = scratch.table(
        map_buckets(tile_rows, similarity.spanning_links, "src long, dst long")
    )
    label_mapping = propagate_min_labels(edges, symmetric=True).selectExpr(
        "node AS label", "label AS lowest"
    )
    relabelled = skew_join(labels, label_mapping, ["label"], "left")
    return scratch.table(
        relabelled.selectExpr("node", "coalesce(lowest, label) AS label")
    )


def _assign_group_ids(
    sketches: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    nodes = nodes.drop("signature").join(labels, "node", "left")
    nodes = nodes.withColumn("label", F.coalesce("label", "node"))
    canonical_docs = nodes.groupBy("label").agg(
        *named_exprs(keeper="min(struct(id_key, text_key, doc_id))")
    )
    canonical_by_digest = skew_join(nodes, canonical_docs, ["label"]).select(
        *DIGEST_COLUMNS, "keeper"
    )
    return skew_join(
        sketches.drop("signature"), canonical_by_digest, DIGEST_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        *KEY_COLUMNS,
        "n_shingles",
        "IF(n_shingles = 0, doc_id, keeper.doc_id) AS component_id",
        "n_shingles = 0 OR doc_id <=> keeper.doc_id AS kept",
        "n_shingles = 0 OR id_key = keeper.id_key AND text_key = keeper.text_key AS is_keeper",
    )
