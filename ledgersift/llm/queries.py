"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.llm.chunks import load_tokenizer
from ledgersift.llm.corpus import in_fold, read_corpus_table
from ledgersift.llm.decontamination import find_benchmark_matches, flag_contaminated
from ledgersift.llm.language import LanguageIdentifier
from ledgersift.llm.language_model import LanguageModel
from ledgersift.llm.near_duplicates import near_duplicate_groups
from ledgersift.llm.packing import pack_documents
from ledgersift.llm.quality import BASE_POLICY, apply_policy, compute_quality_metrics
from ledgersift.llm.repeated_bytes import remove_repeated_bytes
from ledgersift.llm.repeated_windows import remove_repeated_windows
from ledgersift.llm.token_counts import count_tokens
from ledgersift.llm.toxicity import DEFAULT_THRESHOLD, assess_toxicity

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048

# Held-out folds, excluded from each model's training data so they can be used for evaluation.
TOXICITY_HELD_OUT = in_fold(3, 1)
LIKELIHOOD_HELD_OUT = in_fold(7, 2)
LANGUAGE_HELD_OUT = in_fold(4, 2)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 2,048-token context limit."""
    counts = count_tokens(
        _read_documents(spark, data_dir), load_tokenizer(tokenizer_file)
    )
    return counts.selectExpr("*", f"n_tokens > {TOKEN_LIMIT} AS over_limit")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and apply the default and per-language thresholds."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        f"NOT {TOXICITY_HELD_OUT}"
    )
    return assess_toxicity(_read_documents(spark, data_dir), labels).selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {DEFAULT_THRESHOLD}D) AS predicted",
        "threshold AS language_threshold",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 75% five-word-shingle Jaccard similarity; mark each first as kept."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent and a unigram language model."""
    docs = _read_documents(spark, data_dir)
    scores = LanguageModel.fit(docs.where(f"NOT {LIKELIHOOD_HELD_OUT}")).score(docs)
    return scores.selectExpr(
        "doc_id", f"{LIKELIHOOD_HELD_OUT} AS held_out", "* EXCEPT (doc_id)"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its bytes."""
    docs = _read_documents(spark, data_dir)
    predictions = LanguageIdentifier.fit(
        docs.where(f"NOT {LANGUAGE_HELD_OUT}")
    ).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus, and hash the remaining text."""
    return remove_repeated_windows(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and hash the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and failed rules, and apply the current policy."""
    return apply_policy(
        compute_quality_metrics(_read_documents(spark, data_dir))
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"failure_bits & {BASE_POLICY.mask} != 0 AS base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains, within a 10% edit distance."""
    docs = _read_documents(spark, data_dir)
    items = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(docs, find_benchmark_matches(docs, items))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and list each piece with a checksum."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), load_tokenizer(tokenizer_file)
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
