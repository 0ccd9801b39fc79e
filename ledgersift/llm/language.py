"""Language identification using a convolutional network over byte windows."""

from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.llm.arrays import RaggedArray, concat_ranges
from ledgersift.llm.convnet import ConvNet
from ledgersift.llm.corpus import VALID_TEXT
from ledgersift.llm.neural import init_weight_matrix
from ledgersift.llm.tasks import map_blocks, share
from ledgersift.operators.joins import broadcast_if_small, skew_join
from ledgersift.operators.lineage import keep_and_measure

UNDETERMINED = "und"
WINDOW_BYTES = 128
EMBEDDING_DIM = 8
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16


class LanguageIdentifier:
    """A trained classifier and its language labels. Predictions use only the text."""

    def __init__(self, network: ConvNet, languages: list[str]) -> None:
        self.network = network
        self.languages = languages

    @classmethod
    def fit(cls, docs: DataFrame, max_windows: int = 40_000) -> Self:
        """Train on up to ``max_windows`` windows sampled throughout the texts that have a ``lang``.

        The sample is stratified: each language gets an equal quota, or all its windows if it has
        fewer. Duplicate texts add no new samples, and null or empty texts are ignored.
        """
        sample = _sample_windows(docs, max_windows)
        languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        embedding = init_weight_matrix(np.random.default_rng(1), 257, EMBEDDING_DIM)
        network = ConvNet(
            embedding, FILTER_WIDTHS, FILTERS_PER_WIDTH, max(len(languages), 1)
        )
        if len(languages) > 1:
            windows = _to_byte_ids(
                RaggedArray.of_binary(sample["window"].combine_chunks())
            )
            network.fit(
                windows,
                class_ids,
                n_steps=600,
                batch_size=64,
                rate=0.02,
                embedding_rate=0.5,
            )
        return cls(network, languages.tolist())

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` and its ``score`` for each row.

        The score is the length-weighted mean probability over all windows of the text. Texts that
        are null or contain no letters get ``und`` with score 0, as do all texts if the model has
        no languages. Ties are broken alphabetically by language. Duplicate rows are scored
        independently, and empty input returns an empty DataFrame.
        """
        broadcast_model = share(docs.sparkSession, (self.network, self.languages))

        def predict_block(block: pa.RecordBatch) -> dict:
            network, languages = broadcast_model.value
            probs = _mean_over_windows(network, RaggedArray.of_binary(block["text"]))
            has_letter = pc.match_substring_regex(block["text"], r"\pL").to_numpy(False)
            is_classifiable = has_letter & bool(languages)
            class_ids = np.where(is_classifiable, probs.argmax(1), len(languages))
            return {
                "doc_id": block["doc_id"],
                "lang_pred": pa.array([*languages, UNDETERMINED]).take(class_ids),
                "score": np.where(is_classifiable, probs.max(1).clip(0, 1), 0),
            }

        texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{VALID_TEXT} AS text")
        return map_blocks(
            texts, predict_block, "doc_id bigint, lang_pred string, score double"
        )


def _sample_windows(docs: DataFrame, max_windows: int) -> pa.Table:
    """Sample windows deterministically, stratified by language, by hashing text and offset."""
    labelled_docs = docs.where("lang IS NOT NULL AND text != ''").selectExpr(
        "lang", "binary(text) AS text", "xxhash64(text) AS seed"
    )
    window_counts, n_languages = keep_and_measure(
        labelled_docs.groupBy("lang").agg(
            *named_exprs(n_windows=f"sum(ceil(length(text) / {WINDOW_BYTES}))")
        )
    )
    return (
        skew_join(
            labelled_docs, broadcast_if_small(window_counts, n_languages), ["lang"]
        )
        .selectExpr("*", f"explode(sequence(1, length(text), {WINDOW_BYTES})) AS start")
        .selectExpr(
            "*",
            "pmod(xxhash64(seed, start), 1L << 53) / (1L << 53) * n_windows AS draw",
        )
        .where(f"draw * {n_languages} < {max_windows}")
        .selectExpr("draw", "lang", f"substr(text, start, {WINDOW_BYTES}) AS window")
        .distinct()
        .orderBy("draw", "lang", "window")
        .limit(max_windows)
        .toArrow()
    )


def _mean_over_windows(network: ConvNet, texts: RaggedArray) -> np.ndarray:
    n_windows = np.maximum(-(-texts.lengths // WINDOW_BYTES), 1)
    starts = np.repeat(texts.offsets[:-1], n_windows) + WINDOW_BYTES * concat_ranges(
        0, n_windows
    )
    windows = RaggedArray(texts.values, np.append(starts, len(texts.values)))
    weighted_probs = (
        network.probabilities(_to_byte_ids(windows)) * windows.lengths[:, None]
    )
    totals = np.add.reduceat(weighted_probs, np.cumsum(n_windows) - n_windows)
    return totals / np.maximum(texts.lengths, 1)[:, None]


def _to_byte_ids(windows: RaggedArray) -> RaggedArray:
    return windows.with_values(windows.values[:, None] + np.uint16(1))
