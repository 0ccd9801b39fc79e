"""Tests for the three neural models: gradient checks, held-out accuracy, and edge cases."""

import math
import pickle
import random
import zlib

import numpy as np
import pytest

from ledgersift.llm import convnet, gru, queries, toxicity
from ledgersift.llm.arrays import RaggedArray
from ledgersift.llm.corpus import read_corpus_table
from ledgersift.llm.language import LanguageIdentifier
from ledgersift.llm.language_model import LanguageModel
from tests.helpers import row_multiset, make_df
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def randomize_weights(network):
    """Assign random weights, using float64 so that finite differences are accurate."""
    rng = np.random.default_rng(3)
    for name, values in network.weights.items():
        network.weights[name] = rng.normal(0, 0.5, values.shape)
    return network


def assert_gradients_match_finite_differences(weights, gradients, loss_fn):
    assert set(gradients) == set(weights)
    for name, values in weights.items():
        perturbation = np.random.default_rng(4).normal(0, 1e-6, values.shape)
        values += perturbation
        loss_plus = loss_fn()
        values -= 2 * perturbation
        loss_minus = loss_fn()
        values += perturbation
        predicted_delta = (gradients[name] * perturbation).sum()
        assert predicted_delta == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-3
        ), name


def make_tiny_recurrent_model():
    return randomize_weights(
        gru.RecurrentModel(np.arange(9.0, 0, -1) ** 3, end=2, size=4, n_classes=4)
    )


@pytest.mark.parametrize("n_peaks", [1, 3])
def test_convnet_gradients_and_batching_invariance(monkeypatch, n_peaks):
    network = randomize_weights(
        convnet.ConvNet(np.zeros((50, 4)), (1, 3), 5, 3, n_peaks)
    )
    sequences = RaggedArray.of_lengths(
        np.random.default_rng(5).integers(1, 50, (41, 2)), [30, 0, 1, 10]
    )
    labels = np.array([0, 1, 2, 1])
    expected_probs = network.probabilities(sequences)
    monkeypatch.setattr(convnet, "SLAB", 7)
    assert network.probabilities(sequences) == pytest.approx(expected_probs)
    assert network.probabilities(sequences.take(np.array([2, 0]))) == pytest.approx(
        expected_probs[[2, 0]]
    )

    gradients, embedding_rows, embedding_gradients = network.gradients(
        sequences, labels
    )
    gradients["embedding"] = np.zeros((50, 4))
    gradients["embedding"][embedding_rows] = embedding_gradients
    assert_gradients_match_finite_differences(
        network.weights,
        gradients,
        lambda: -np.log(network.probabilities(sequences)[np.arange(4), labels]).mean(),
    )


def test_gru_gradients_match_finite_differences():
    model = make_tiny_recurrent_model()
    sequences = RaggedArray.of_lengths(
        np.array([0, 8, 5, 2, 1, 2, 3, 7, 7, 4, 6, 2]), [4, 2, 6]
    )
    inputs, targets = (
        tokens.reshape(2, 6).T
        for tokens in (np.roll(sequences.values, 1), sequences.values)
    )
    gradients, _ = model.gradients(inputs, targets, np.ones((2, 4)))
    assert_gradients_match_finite_differences(
        model.weights, gradients, lambda: -model.log_likelihoods(sequences).sum() / 12
    )


def test_next_token_probabilities_sum_to_one():
    model = make_tiny_recurrent_model()
    sequences = [[5, 1], *([5, 1, token] for token in range(9))]
    prefix_log_prob, *extended_log_probs = (
        model.log_likelihoods(
            RaggedArray.of_lengths(np.array([*sequence, 2]), [len(sequence), 1])
        )[0]
        for sequence in sequences
    )
    assert np.exp(extended_log_probs).sum() == pytest.approx(np.exp(prefix_log_prob))


def test_hidden_state_persists_within_a_sequence_and_resets_between_sequences(
    monkeypatch,
):
    model = make_tiny_recurrent_model()
    rng = random.Random(6)
    sequences = [[*rng.choices([0, 1, 3, 8], k=length), 2] for length in (0, 90, 7, 90)]
    unbatched_scores = [
        model.log_likelihoods(RaggedArray.of_lengths(np.array(s), [len(s)]))[0]
        for s in sequences
    ]
    monkeypatch.setattr(gru, "SCORING_SLAB", 5)
    batch = RaggedArray.of_lengths(np.concatenate(sequences), list(map(len, sequences)))
    assert model.log_likelihoods(batch) == pytest.approx(unbatched_scores)


def test_unigram_baseline_is_exact_and_gru_outperforms_it_on_sample_data(
    spark, sample_dir, sample_texts
):
    is_held_out = {
        doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in sample_texts
    }
    train_texts = [
        text for doc_id, text in sample_texts.items() if not is_held_out[doc_id]
    ]
    expected = dict(
        zip(
            sample_texts, brute_force.unigram_scores(train_texts, sample_texts.values())
        )
    )
    rows = queries.text_likelihoods(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(is_held_out.items())
    assert all(
        row[2:6] == pytest.approx(expected[row.doc_id], rel=1e-10) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        0
        > sum(row.score for row in held_out_rows)
        > sum(row.base_score for row in held_out_rows)
    )


def test_language_model_learns_word_order_and_handles_edge_cases(spark):
    phrase = "one two three four five six "
    train_rows = [
        *enumerate([phrase * 40] * 300 + EDGE_CASE_TEXTS),
        (None, "Rare"),
        (None, "Rare"),
    ]
    texts = [
        phrase * 5_000,
        " ".join(phrase.split()[::-1] * 5_000),
        "rare unseen",
        *EDGE_CASE_TEXTS,
    ]
    model = LanguageModel.fit(documents(spark, train_rows))
    scored_df = model.score(
        documents(spark, [*enumerate(texts), (None, "x"), (None, "x")])
    )
    rows = scored_df.orderBy(scored_df.doc_id.asc_nulls_last()).collect()
    expected = brute_force.unigram_scores(
        [text for _, text in train_rows], [*texts, "x", "x"]
    )
    assert np.array([row[1:5] for row in rows]) == pytest.approx(np.array(expected))
    assert all(-math.inf < row.score < 0 for row in rows)
    assert rows[0].score > 0.5 * rows[1].score


def test_language_id_accuracy_on_held_out_documents(spark, larger_dir):
    docs_df = read_corpus_table(spark, larger_dir, "documents")
    true_langs = dict(docs_df.select("doc_id", "lang").collect())
    rows = queries.languages(spark, larger_dir).collect()
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(true_langs)
    ]
    assert sorted(row[:2] for row in rows) == expected_split
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_language_id_uses_full_text_and_returns_und_without_letters(spark):
    alphabets = {"latin": "abcdef", "greek": "αβγδεζ", None: "uvwxyz"}
    train_rows = [
        (None, generate_text(n, 60, alphabets[lang]), lang)
        for n in range(9)
        for lang in alphabets
    ]
    identifier = LanguageIdentifier.fit(
        documents(spark, [*train_rows, (1, None, "mute")]), 200
    )
    cases = {None: "und", "": "und", "12 + 3!": "und", "😀": "und", "βαδ ζεγα": "greek"}
    cases[
        f"{generate_text(0, 5_000, 'αβγδεζ')} {generate_text(0, 60_000, 'abcdef')}"
    ] = "latin"
    rows = identifier.predict(documents(spark, 2 * list(enumerate(cases)))).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        2 * list(enumerate(cases.values()))
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_toxicity_accuracy_on_held_out_documents(spark, larger_dir):
    labels = dict(
        read_corpus_table(spark, larger_dir, "labels").drop("quality").collect()
    )
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.03 and recall > 0.8


def test_drops_long_text_ending_in_insult_and_keeps_edge_case_rows(spark):
    # "zork" is a placeholder insult used for this test.
    train_rows = [
        (n, generate_text(n, 40) + " zork, zork" * (n % 4 == 0), "en")
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + 2 * [
        (300, generate_text(300, 50_000))
    ]
    toxic_rows = [
        (300, generate_text(300, 50_000) + " “ZORK!” Zork."),
        (None, "so zork zork"),
    ]
    docs_df = documents(spark, train_rows + edge_case_rows + toxic_rows)
    filtered_df = toxicity.drop_toxic(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert row_multiset(filtered_df) == row_multiset(
        documents(spark, [row for row in train_rows if row[0] % 4] + edge_case_rows)
    )


def test_trained_toxicity_model_stays_compact_on_the_driver(spark):
    # "zork" is a placeholder insult used for this test.
    docs_df = documents(
        spark, [(n, generate_text(n, 40) + " zork zork" * (n % 2)) for n in range(100)]
    )
    labels_df = make_df(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    model = toxicity.ToxicityModel.fit(docs_df, labels_df)
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in model.score(docs_df).collect()
    )
    assert len(pickle.dumps(model)) < 2**20


def test_single_class_training_data_yields_neutral_scores(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    model = toxicity.ToxicityModel.fit(docs_df, make_df(spark, [(1, 1)], LABELS_SCHEMA))
    assert row_multiset(model.score(docs_df), "score") == {(0.5,): 2}


def test_per_language_thresholds_separate_classes(spark):
    cases = [
        ("harsh", 0.82, 0.93),
        ("mild", 0.12, 0.32),
        ("plain", 0.0, 1.0),
        (None, 0.2, 0.51),
    ]
    scores = [(lang, score) for lang, *class_scores in cases for score in class_scores]
    rows = [(n, *row, n % 2) for n, row in enumerate(scores)]
    scored_df = make_df(
        spark, rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds_df = toxicity.tune_language_thresholds(
        scored_df, scored_df.select("doc_id", "toxic")
    )
    assert dict(thresholds_df.collect()) == {
        "harsh": 0.85,
        "mild": 0.3,
        "plain": 0.7,
        None: 0.5,
    }
