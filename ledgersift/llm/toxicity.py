"""Toxicity scoring with a convolutional network over hashed word embeddings."""

import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import named_exprs
from ledgersift.llm.arrays import RaggedArray
from ledgersift.llm.convnet import ConvNet
from ledgersift.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    KEY_EXPRS,
    VALID_TEXT,
    anti_join_keys,
)
from ledgersift.llm.neural import softmax
from ledgersift.llm.scratch import ScratchSpace
from ledgersift.llm.tasks import (
    MEGABYTE,
    iter_blocks,
    map_blocks,
    passthrough_columns,
    share,
)
from ledgersift.llm.words import WordSpans, mix_hash
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lineage import materialize

# Each word gets two hashes to limit the impact of collisions, plus one per stem (fixed prefix).
STEM_BYTES = (4, 6)
N_HASHES = 2 + len(STEM_BYTES)
ROWS_PER_HASH = 1 << 18
EMBEDDING_ROWS = 1 + N_HASHES * ROWS_PER_HASH
EMBEDDING_DIM = 6
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# k-max pooling lets the network distinguish an isolated word from repeated use.
N_PEAKS = 3
DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 20

# Prior: one in this many features is a toxicity marker, at one of these odds ratios.
FEATURES_PER_MARKER = 10_000
MARKER_ODDS = (20, 200, 2000)
WORDS_PER_COLLISION = 1_000


class CompressedNetwork:
    """A network stored as compressed weights, decompressed lazily by the scoring tasks."""

    def __init__(self, weights: dict[str, bytes]) -> None:
        self._weights = weights

    def probabilities(self, sequences: RaggedArray) -> np.ndarray:
        """Return a row of class probabilities for each sequence."""
        return self._network.probabilities(sequences)

    @cached_property
    def _network(self) -> ConvNet:
        network = _build_network()
        for name, compressed in self._weights.items():
            initial = network.weights[name]
            values = np.frombuffer(
                zlib.decompress(compressed, bufsize=initial.nbytes), np.float32
            )
            network.weights[name] = values.reshape(initial.shape)
        return network


class ToxicityModel:
    """A trained toxicity classifier whose scores depend only on the text."""

    def __init__(self, network: ConvNet | CompressedNetwork) -> None:
        self.network = network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = 4_000,
        max_bytes: int = 24 * MEGABYTE,
    ) -> Self:
        """Train on a sample of the documents that ``labels`` marks as ``toxic`` (1) or not (0).

        The sample holds deduplicated, untruncated texts: at most ``max_per_class`` per class and
        ``max_bytes`` in total. Labels with nulls are ignored, and conflicting labels for a document
        or text resolve to toxic. If either class has no examples, every text scores 0.5.
        """
        with ScratchSpace(docs.sparkSession) as scratch:
            sample_df = _sample_training_data(
                docs, _aggregate_labels(labels), max_per_class, max_bytes, scratch
            )
            weight_rows = (
                sample_df.coalesce(1)
                .mapInArrow(_train, "name string, weights binary")
                .collect()
            )
        return cls(CompressedNetwork(dict(weight_rows)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, key and ``lang``, with a ``score`` from 0 to 1.

        Texts are never truncated. Null text is scored as empty, duplicate rows are each scored,
        and empty input produces empty output.
        """
        network_bc = share(docs.sparkSession, self.network)

        def score_block(block: pa.RecordBatch) -> dict:
            scores = network_bc.value.probabilities(_hash_features(block["text"]))[:, 1]
            return passthrough_columns(block, "doc_id", *KEY_COLUMNS, "lang") | {
                "score": scores
            }

        text_df = docs.selectExpr(
            "bigint(doc_id) AS doc_id", *KEY_EXPRS, "lang", f"{VALID_TEXT} AS text"
        )
        schema = f"doc_id long, {KEY_SCHEMA}, lang string, score double"
        return map_blocks(text_df, score_block, schema)


def tune_language_thresholds(scored_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Select the ``threshold`` for each ``lang`` that minimizes errors on all its labelled rows.

    Ties go to the threshold closest to ``DEFAULT_THRESHOLD``. A null ``lang`` is its own group.
    """
    histogram_df = (
        skew_join(
            scored_df.select("doc_id", "lang", "score"),
            _aggregate_labels(labels),
            ["doc_id"],
        )
        .groupBy(
            "lang", "toxic", *named_exprs(step=f"floor(score * {THRESHOLD_STEPS})")
        )
        .count()
    )
    candidates_df = histogram_df.selectExpr(
        "*", f"explode(sequence(1, {THRESHOLD_STEPS - 1})) AS cut"
    )
    errors_df = candidates_df.groupBy(
        "lang", *named_exprs(threshold=f"cut / {THRESHOLD_STEPS}")
    ).agg(*named_exprs(n_errors="sum(IF(int(step >= cut) = toxic, 0, count))"))
    sort_key = f"struct(n_errors, abs(threshold - {DEFAULT_THRESHOLD}), threshold)"
    return errors_df.groupBy("lang").agg(
        *named_exprs(threshold=f"min_by(threshold, {sort_key})")
    )


def assess_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a model, score every row, and add its language's ``threshold`` and a ``rejected`` flag.

    Languages without labels use the default threshold.
    """
    scored_df = materialize(ToxicityModel.fit(docs, labels).score(docs))
    joined_df = skew_join(
        scored_df, tune_language_thresholds(scored_df, labels), ["lang"], "left"
    )
    return joined_df.fillna(DEFAULT_THRESHOLD, "threshold").selectExpr(
        "*", "score >= threshold AS rejected"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out the rows that ``assess_toxicity`` rejects, preserving all input columns."""
    return anti_join_keys(
        docs, materialize(assess_toxicity(docs, labels).where("rejected"))
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return valid_df.groupBy("doc_id").agg(*named_exprs(toxic="int(max(toxic))"))


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int,
    max_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample ids by hash, then take one text per id in hash order, up to ``max_bytes`` in total."""
    matched_df = labels.join(docs.select("doc_id").distinct(), "doc_id")
    clean_df, toxic_df = (
        matched_df.where(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    sample_df = scratch.table(
        docs.selectExpr("doc_id", f"{VALID_TEXT} AS text")
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(*named_exprs(text="max(text)"))
        .groupBy("text")
        .agg(*named_exprs(toxic="max(toxic)"))
        .selectExpr("*", "xxhash64(text) AS draw", "octet_length(text) AS n_bytes")
    ).where(f"n_bytes <= {max_bytes}")
    cumulative_df = sample_df.selectExpr(
        "draw", "sum(n_bytes) OVER (ORDER BY draw) AS n_bytes"
    )
    return sample_df.join(
        F.broadcast(cumulative_df.where(f"n_bytes <= {max_bytes}")), "draw", "left_semi"
    )


def _build_network() -> ConvNet:
    embedding = np.zeros((EMBEDDING_ROWS, EMBEDDING_DIM), np.float32)
    return ConvNet(
        embedding, FILTER_WIDTHS, FILTERS_PER_WIDTH, n_classes=2, n_peaks=N_PEAKS
    )


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit a network to the bounded sample in a single task and yield its weights by name."""
    batches = list(batches)
    if len({label for batch in batches for label in batch["toxic"].to_pylist()}) < 2:
        return
    sample = pa.concat_batches(batches).sort_by("draw")
    chunks = [
        _hash_features(block["text"]) for block in iter_blocks([sample], MEGABYTE)
    ]
    features = RaggedArray.of_lengths(
        np.concatenate([chunk.values for chunk in chunks]),
        np.concatenate([chunk.lengths for chunk in chunks]),
    )
    network = _build_network()
    labels = sample["toxic"].to_numpy()
    del batches, sample, chunks
    feature_ids = np.arange(1, EMBEDDING_ROWS)
    marker_probs = _estimate_marker_probabilities(features, labels)
    network.weights["embedding"][feature_ids, (feature_ids - 1) // ROWS_PER_HASH] = (
        marker_probs[feature_ids]
    )
    _inject_hash_collisions(features, np.flatnonzero(marker_probs > 0.5))
    network.fit(
        features, labels, n_steps=300, batch_size=32, rate=0.02, embedding_rate=0.1
    )
    for name, weights in network.weights.items():
        yield pa.record_batch(
            {"name": [name], "weights": [zlib.compress(weights.tobytes(), 1)]}
        )


def _hash_features(texts: pa.Array) -> RaggedArray:
    """Map each word to one embedding index per hash, ignoring case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data = RaggedArray.of_binary(normalized)
    is_word_byte = np.array([code > 0x7F or chr(code).isalnum() for code in range(256)])
    words = WordSpans(data, is_word_byte[data.values])
    word_hashes = words.hashes()
    stem_hashes = (words.hashes(length).values for length in STEM_BYTES)
    row_offsets = np.arange(1, EMBEDDING_ROWS, ROWS_PER_HASH, dtype=np.uint32)
    hashes = mix_hash(
        np.column_stack([word_hashes.values, word_hashes.values, *stem_hashes])
        + row_offsets
    )
    return word_hashes.with_values(
        row_offsets + (hashes.astype(np.uint32) & (ROWS_PER_HASH - 1))
    )


def _estimate_marker_probabilities(
    features: RaggedArray, labels: np.ndarray
) -> np.ndarray:
    """Estimate each feature's probability of being a toxicity marker, to initialize the embedding.

    Max pooling propagates gradients only to the strongest activations. With random initialization,
    the network would overfit to rare words long before finding the few informative ones.
    """
    doc_freqs = np.zeros((2, EMBEDDING_ROWS), np.float32)
    for i, label in enumerate(labels):
        doc_freqs[label, features[i].ravel()] += 1
    n_clean, n_toxic = doc_freqs.sum(1) + 1
    odds = n_toxic / n_clean * np.array([1, *MARKER_ODDS], np.float32)
    log_probs = np.log(np.column_stack([1 / (1 + odds), odds / (1 + odds)]))
    logits = log_probs @ doc_freqs
    logits[0] += np.log(FEATURES_PER_MARKER * len(MARKER_ODDS))
    return 1 - softmax(logits, axis=0)[0]


def _inject_hash_collisions(features: RaggedArray, marker_ids: np.ndarray) -> None:
    """Overwrite one feature of a few random words with a marker, in place.

    This simulates the hash collisions that occur in very long texts, so the network learns to rely
    only on words whose features agree.
    """
    if len(marker_ids):
        rng = np.random.default_rng(0)
        feature_ids = rng.choice(
            marker_ids, len(features.values) // WORDS_PER_COLLISION
        )
        word_indices = rng.integers(len(features.values), size=len(feature_ids))
        features.values[word_indices, (feature_ids - 1) // ROWS_PER_HASH] = feature_ids
