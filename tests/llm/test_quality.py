"""Tests for quality metrics, filtering policies, and rule ablations."""

import random
from collections import Counter

import pytest

from ledgersift.llm import quality, queries
from ledgersift.llm.corpus import read_corpus_table
from tests.helpers import row_multiset, make_df
from tests.llm.brute_force import quality_measures
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_brute_force_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a\n\na\n \n \na \na\r\na", "w " * 8, "w " * 9]
    texts += [generate_text(0, 90_000) + generate_text(0, 9)]
    texts += [" ".join(random.Random(n).choices("ab", k=n)) for n in range(60)]
    rows = [*enumerate(texts), (None, "x"), (3, "x")]
    actual = row_multiset(
        quality.compute_quality_metrics(documents(spark, rows)),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert actual == Counter((doc_id, *quality_measures(text)) for doc_id, text in rows)


def test_each_rule_sets_a_unique_failure_bit(spark):
    failing_texts = {
        "too_short": generate_text(0, 19),
        "repeated_passages": f"{generate_text(0, 15)} {generate_text(1, 69)} {generate_text(0, 15)}",
        "many_symbols": generate_text(0, 29) + "###",
        "repeated_lines": generate_text(0, 30) + "\nmenu" * 3,
        "odd_word_length": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "shouting": generate_text(0, 30).upper(),
        "few_letters": generate_text(0, 30, "a123"),
    }
    passing_texts = [
        generate_text(0, 20),
        f"{generate_text(0, 15)} {generate_text(1, 70)} {generate_text(0, 15)}",
        generate_text(0, 30) + "###",
    ]
    rows = [(1 << rule.bit, failing_texts[rule.name]) for rule in quality.RULES]
    metrics_df = quality.compute_quality_metrics(
        documents(spark, rows + [(0, text) for text in passing_texts])
    )
    assert metrics_df.where("doc_id != failure_bits").collect() == []
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(metrics_df, quality.RULES * 2)


def test_policies_and_ablations_require_only_failure_bits(spark):
    metrics_df = make_df(spark, zip([0, 1, 1, 3, 6, 7, 4, 8]), "failure_bits bigint")
    verdicts_df = quality.apply_policy(
        quality.apply_policy(metrics_df), quality.BASE_POLICY
    )
    assert row_multiset(verdicts_df.where("kept")) == Counter(
        (bits, 1, True) for bits in (0, 4, 8)
    )
    assert row_multiset(
        quality.rule_ablations(metrics_df, quality.QualityPolicy(9, quality.RULES[:3]))
    ) == Counter(
        [
            ("too_short", 4, 2, 4, 0, 6),
            ("repeated_passages", 3, 0, 2, 0, 5),
            ("many_symbols", 3, 1, 3, 0, 3),
        ]
    )
    assert quality.rule_ablations(metrics_df.limit(0)).isEmpty()


def test_filtered_plan_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    queries.quality_verdicts(spark, sample_dir).where("kept").explain()
    plan = capsys.readouterr().out
    assert plan.count("array_remove") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_verdicts_agree_with_labels_on_sample_data(spark, larger_dir):
    verdicts_df = queries.quality_verdicts(spark, larger_dir)
    labelled_df = verdicts_df.join(
        read_corpus_table(spark, larger_dir, "labels"), "doc_id"
    )
    rows = labelled_df.join(
        read_corpus_table(spark, larger_dir, "documents"), "doc_id"
    ).collect()
    for row in rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == quality_measures(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert sum(
        row.kept != row.quality for row in rows if not row.base_failed
    ) < 0.02 * len(rows)
