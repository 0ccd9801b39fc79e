"""Document scoring with a recurrent language model trained on the full corpus.

Tokens are the words of a text, with ASCII letters lowercased, followed by an end token. They are
identified by 64-bit hashes. The network predicts *symbols*: each of the most frequent tokens has
its own symbol, and every other token maps to the symbol of its *shape*, a hash of its first and
last byte. Within a shape, probability is distributed by token count with add-one smoothing, and
one pseudo-count is reserved for unseen tokens.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import named_exprs
from ledgersift.llm.arrays import RaggedArray
from ledgersift.llm.corpus import TEXT_BYTES, total_text_bytes
from ledgersift.llm.gru import RecurrentModel
from ledgersift.llm.neural import Adam
from ledgersift.llm.scratch import ScratchSpace
from ledgersift.llm.tasks import (
    MEGABYTE,
    iter_blocks,
    bucket_count,
    pack_by_bucket,
    map_blocks,
    map_buckets,
    share,
)
from ledgersift.llm.words import WordSpans, lower_ascii
from ledgersift.operators.lineage import materialize

END_TOKEN = 0
N_WORD_SYMBOLS = 768
N_SHAPES = 251
# Broadcast counts only for tokens with a relative frequency above 1 / MAX_LISTED_TOKENS, which caps
# the vocabulary at this size. Counts for the remaining tokens are looked up with a join.
MAX_LISTED_TOKENS = 1 << 22
MIN_LISTED_COUNT = 4
TEXT_BYTES_PER_BUCKET = 32 * MEGABYTE
# (Share of documents in sixteenths, learning rate) per phase. Phases train on disjoint documents.
TRAINING_PHASES = ((1, 0.04), (2, 0.03), (5, 0.015), (8, 0.005))


class Vocabulary:
    """Counts of frequent tokens, and the mapping from any token to its network symbol."""

    def __init__(self, frequent_tokens: pa.Table, shape_masses: np.ndarray) -> None:
        """Build from tokens sorted by descending count and the per-shape sums of ``count + 1``."""
        tokens = frequent_tokens["token"].to_numpy()
        counts = frequent_tokens["count"].to_numpy()
        word_masses = counts[:N_WORD_SYMBOLS] + 1
        self._n_words = len(word_masses)
        word_mass_by_shape = np.bincount(
            frequent_tokens["shape"].to_numpy()[: self._n_words],
            word_masses,
            N_SHAPES + 1,
        )
        masses = np.concatenate([word_masses, shape_masses - word_mass_by_shape + 1])
        mass_order = np.argsort(-masses, kind="stable")
        self.masses = masses[mass_order]
        self._symbols = np.argsort(mass_order).astype(np.int16)

        # Hashes are uniformly distributed, so their top bits approximate their sorted position.
        hash_order = np.argsort(tokens)
        self._tokens = np.append(tokens[hash_order], np.iinfo(np.int64).max)
        self._ranks = np.append(hash_order, len(tokens)).astype(np.int32)
        self._counts = np.append(counts, 0)
        n_bits = len(tokens).bit_length() + 1
        self._shift = 64 - n_bits
        slots = np.arange(1 << n_bits) << self._shift
        self._first_places = np.searchsorted(self._tokens, slots).astype(np.int32)

    def look_up(
        self, tokens: np.ndarray, shapes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Out-of-vocabulary tokens have count 0."""
        positions = self._first_places[tokens >> self._shift]
        pending = np.flatnonzero(self._tokens[positions] < tokens)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._tokens[positions[pending]] < tokens[pending]]
        ranks = self._ranks[np.where(self._tokens[positions] == tokens, positions, -1)]
        symbols = self._symbols[
            np.where(ranks < self._n_words, ranks, self._n_words + shapes)
        ]
        return symbols, self._counts[ranks]


class LanguageModel:
    """A trained network with its vocabulary and full token count table."""

    def __init__(
        self, network: RecurrentModel, vocabulary: Vocabulary, counts: DataFrame
    ) -> None:
        self.network = network
        self.vocabulary = vocabulary
        self.counts = counts

    @classmethod
    def fit(cls, docs: DataFrame) -> Self:
        """Count the tokens in all documents and train for one epoch.

        In each phase, every task trains a replica of the network on its partition, and the
        replicas are averaged, weighted by token count. Null texts are treated as empty, and
        duplicate rows are counted separately. Empty input gives a uniform symbol distribution.
        """
        spark = docs.sparkSession
        texts = docs.selectExpr("doc_id", f"{TEXT_BYTES} AS text")
        with ScratchSpace(spark):
            counts = materialize(_compute_token_counts(texts.select("text")))
        vocabulary = _build_vocabulary(counts)
        (end_symbol,), _ = vocabulary.look_up(
            np.array([END_TOKEN]), np.array([N_SHAPES])
        )
        network = RecurrentModel(vocabulary.masses, end_symbol)
        broadcast_vocab = share(spark, vocabulary)
        bounds = [0, *accumulate(n_buckets for n_buckets, _ in TRAINING_PHASES)]
        for (low, high), (_, learning_rate) in zip(pairwise(bounds), TRAINING_PHASES):
            phase_filter = (
                f"pmod(xxhash64(doc_id), {bounds[-1]}) BETWEEN {low} AND {high - 1}"
            )
            _train_and_average(
                network,
                texts.where(phase_filter).select("text"),
                broadcast_vocab,
                learning_rate,
            )
        return cls(network, vocabulary, counts)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return the log10 probability of each row's full text as ``score``.

        The output also has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``train_tokens`` (the training corpus size) and ``base_score`` (the score under a unigram
        model with add-one smoothing). A null or empty text contains only the end token. IDs may be
        null or duplicated, and empty input returns an empty DataFrame.
        """
        spark = docs.sparkSession
        n_tokens, n_distinct = self.counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        broadcast_model = share(spark, (self.network, self.vocabulary))
        scored = map_blocks(
            docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS text"),
            lambda block: _score_block(block, *broadcast_model.value),
            """doc_id long, n_tokens long, n_unlisted long, unlisted array<long>,
            by_symbols double, by_counts double""",
            block_bytes=12 * MEGABYTE,
        )
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        oov_tokens = scored.selectExpr("row", "explode(unlisted) AS token")
        rare_token_stats = (
            oov_tokens.join(self.counts, "token")
            .groupBy("row")
            .agg(
                *named_exprs(n_rare="count(*)", by_rare_counts="sum(log10(count + 1))")
            )
        )
        log_counts = "by_counts + coalesce(by_rare_counts, 0)"
        return scored.join(rare_token_stats, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - n_unlisted + coalesce(n_rare, 0) AS n_known",
            f"{n_tokens}L AS train_tokens",
            f"{log_counts} - n_tokens * log10({n_tokens + n_distinct + 1}) AS base_score",
            f"{log_counts} + by_symbols AS score",
        )


def _tokens(block: pa.RecordBatch) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's tokens and each token's shape. The end token has a reserved shape."""
    tokens, shapes, lengths = [], [], []
    for sub_block in iter_blocks([block], MEGABYTE // 2):
        words = WordSpans(lower_ascii(RaggedArray.of_binary(sub_block["text"])))
        first_bytes = words.data[words.starts]
        last_bytes = words.data[words.starts + words.lengths - 1]
        hashes, ends = words.hashes(), words.offsets[1:]
        tokens.append(np.insert(hashes.values.view(np.int64), ends, END_TOKEN))
        shapes.append(
            np.insert(
                (np.int16(31) * first_bytes + last_bytes) % N_SHAPES, ends, N_SHAPES
            )
        )
        lengths.append(hashes.lengths + 1)
    tokens, shapes, lengths = map(np.concatenate, (tokens, shapes, lengths))
    return RaggedArray.of_lengths(tokens, lengths), shapes


def _compute_token_counts(texts: DataFrame) -> DataFrame:
    """Count tokens per block, then merge the partial counts by hash bucket."""
    n_buckets = bucket_count(
        texts.sparkSession, total_text_bytes(texts), TEXT_BYTES_PER_BUCKET
    )

    def count_block(block: pa.RecordBatch) -> dict:
        tokens, shapes = _tokens(block)
        counts = _sum_token_counts(pa.array(tokens.values), shapes)
        return pack_by_bucket(counts, counts["token"], n_buckets)

    def merge_counts(bucket: pa.RecordBatch) -> dict:
        tokens, shapes, counts = (
            bucket[name].flatten() for name in ("token", "shape", "count")
        )
        return _sum_token_counts(tokens, shapes.to_numpy(), counts.to_numpy())

    partial_schema = (
        "bucket int, token array<long>, shape array<short>, count array<long>"
    )
    partial_counts = map_blocks(texts, count_block, partial_schema, 8 * MEGABYTE)
    return map_buckets(
        partial_counts, merge_counts, "token long, shape short, count long"
    )


def _sum_token_counts(
    tokens: pa.Array, shapes: np.ndarray, counts: np.ndarray | None = None
) -> dict:
    encoded = tokens.dictionary_encode()
    indices = encoded.indices.to_numpy()
    distinct_tokens = encoded.dictionary.to_numpy()
    token_shapes = np.zeros(len(distinct_tokens), shapes.dtype)
    token_shapes[indices] = shapes
    return {
        "token": distinct_tokens,
        "shape": token_shapes,
        "count": np.bincount(indices, counts).astype(int),
    }


def _build_vocabulary(counts: DataFrame) -> Vocabulary:
    shape_totals = (
        counts.groupBy("shape").agg(*named_exprs(mass="sum(count + 1)")).toArrow()
    )
    masses = np.bincount(
        shape_totals["shape"].to_numpy(), shape_totals["mass"].to_numpy(), N_SHAPES + 1
    )
    min_count = max(MIN_LISTED_COUNT, math.ceil(masses.sum() / MAX_LISTED_TOKENS))
    frequent_tokens = counts.where(f"count >= {min_count}").toArrow()
    return Vocabulary(
        frequent_tokens.sort_by([("count", "descending"), ("token", "ascending")]),
        masses,
    )


def _train_and_average(
    network: RecurrentModel,
    texts: DataFrame,
    broadcast_vocab: Broadcast,
    learning_rate: float,
) -> None:
    """Train a replica per partition and update ``network`` with their token-weighted average."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer, n_tokens = Adam(network.weights), 0
        for block in iter_blocks(batches, 4 * MEGABYTE):
            tokens, shapes = _tokens(block)
            network.train(
                broadcast_vocab.value.look_up(tokens.values, shapes)[0],
                optimizer,
                learning_rate,
            )
            n_tokens += len(shapes)
        if n_tokens:
            values = np.concatenate(
                [weights.ravel() for weights in network.weights.values()]
            )
            indices = np.arange(len(values))
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": values,
                    "n_tokens": np.full_like(indices, n_tokens),
                }
            )

    replica_weights = texts.mapInArrow(
        train_partition, "place long, value float, n_tokens long"
    )
    weighted_mean = "sum(double(value) * n_tokens) / sum(n_tokens)"
    mean_weights = replica_weights.groupBy("place").agg(
        *named_exprs(value=weighted_mean)
    )
    if len(values := mean_weights.toArrow().sort_by("place")["value"].to_numpy()):
        for weights in network.weights.values():
            weights.flat, values = values[: weights.size], values[weights.size :]


def _score_block(
    block: pa.RecordBatch, network: RecurrentModel, vocabulary: Vocabulary
) -> dict:
    """Compute partial scores and list the out-of-vocabulary tokens whose counts require a join."""
    tokens, shapes = _tokens(block)
    symbols, counts = vocabulary.look_up(tokens.values, shapes)
    log_probs = network.log_likelihoods(tokens.with_values(symbols)) / math.log(10)
    oov_tokens = tokens.where(counts == 0)
    return {
        "doc_id": block["doc_id"],
        "n_tokens": tokens.lengths,
        "n_unlisted": oov_tokens.lengths,
        "by_symbols": log_probs
        - tokens.with_values(np.log10(vocabulary.masses)[symbols]).sums(),
        "by_counts": tokens.with_values(np.log10(counts + 1)).sums(),
        "unlisted": oov_tokens.to_lists(),
    }
