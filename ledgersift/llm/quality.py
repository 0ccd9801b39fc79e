"""Rule-based quality filtering: metrics are computed once, and policies read a failure bitmask.

Uses only built-in Spark functions, and computing the metrics requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs, quote_literal

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure predicate on the metrics. Its ``bit`` is persisted and must never be reused."""

    bit: int
    name: str
    fails: str


RULES = (
    QualityRule(0, "too_short", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        3, "repeated_lines", "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines"
    ),
    QualityRule(
        4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule(5, "shouting", "100 * n_capitals > 30 * word_chars"),
    QualityRule(6, "few_letters", "100 * n_non_letters > 40 * word_chars"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    enforced: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the enforced rules; failing any of them rejects a document."""
        return sum({1 << rule.bit for rule in self.enforced})


BASE_POLICY = QualityPolicy(1, RULES[:2])
CURRENT_POLICY = QualityPolicy(2, RULES)


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return ``doc_id``, the quality metrics and the ``failure_bits`` bitmask for each row.

    Words are split on ASCII whitespace. The metrics are ``n_words``; their code point count
    (``word_chars``), which includes ``n_symbols``, ``n_capitals`` and ``n_non_letters``; non-blank
    lines (``n_lines``); lines that duplicate an earlier one (``n_dup_lines``); and words covered by
    an eight-word window that occurs more than once in the text (``n_repeat_words``).

    Null or empty text gets 0 for every metric and fails ``too_short``. IDs may be null, duplicate
    rows are preserved, and empty input gives empty output. Takes O(n log n) time for n words.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    bitmask_expr = " | ".join(
        ["0L", *(f"IF({rule.fails}, {1 << rule.bit}L, 0)" for rule in rules)]
    )
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    # A generator is evaluated once per row, regardless of downstream filters and projections.
    metrics = texts.selectExpr("doc_id", f"inline(array({_metrics_expr()}))")
    return metrics.selectExpr("*", f"{bitmask_expr} AS failure_bits")


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``policy_version`` and a ``kept`` flag that is true for rows passing the policy."""
    policy_cols = named_exprs(
        policy_version=str(policy.version), kept=f"failure_bits & {policy.mask} = 0"
    )
    return metrics.drop("policy_version", "kept").select("*", *policy_cols)


def rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report the effect of disabling each enforced ``rule``, using only the failure bitmask.

    Returns the number of documents that fail the rule (``n_failed``), fail only that rule
    (``n_recovered``) and would pass without it (``n_kept_without``), plus bitmasks of the other
    rules that always (``always_with``) or at least once (``ever_with``) fail together with it.
    Empty input gives empty output.
    """
    bitmask_counts = metrics.groupBy(
        *named_exprs(bits=f"failure_bits & {policy.mask}")
    ).count()
    rule_structs = ", ".join(
        f"({quote_literal(rule.name)}, {1 << rule.bit}L)" for rule in policy.enforced
    )
    other_failures = "(bits & ~own) FILTER (WHERE bits & own != 0)"
    return (
        bitmask_counts.selectExpr("*", f"inline(array({rule_structs})) AS (rule, own)")
        .groupBy("rule")
        .agg(
            *named_exprs(
                n_failed="sum(IF(bits & own != 0, count, 0))",
                n_recovered="sum(IF(bits = own, count, 0))",
                n_kept_without="sum(IF(bits & ~own = 0, count, 0))",
                always_with=f"coalesce(bit_and{other_failures}, 0)",
                ever_with=f"coalesce(bit_or{other_failures}, 0)",
            )
        )
    )


def _metrics_expr() -> str:
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^\p{L}\s\p{M}]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_expr(),
    }
    fields = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in metric_exprs.items()
    )
    lines = r"filter(split(text, '\n'), line -> line RLIKE r'\S')"
    words = r"array_remove(split(text, r'\s'), '')"
    return _let("words", words, _let("lines", lines, f"struct({fields})"))


def _repeated_words_expr() -> str:
    """Build SQL to count words in repeated windows, comparing strings only if a hash repeats."""
    width = REPEAT_WINDOW
    starts = f"sequence(1, size(words) - {width - 1})"
    n_windows = f"size(words) - {width - 1}"
    hashes = f"transform({starts}, i -> xxhash64(slice(words, i, {width})))"
    windows = f"""sort_array(transform({starts},
        i -> struct(array_join(slice(words, i, {width}), ' ') AS content, i AS start)))"""
    repeated_starts = """sort_array(filter(windows, (window, i) ->
        window.content IN (get(windows, i - 1).content, get(windows, i + 1).content)).start)"""
    n_covered = f"""aggregate(transform(hits, (start, i) -> least(start - get(hits, i - 1), {width})),
        0, (total, more) -> total + more)"""
    return f"""CASE
        WHEN {n_windows} < 2 THEN 0
        WHEN size(array_distinct({hashes})) = {n_windows} THEN 0
        ELSE {_let("hits", _let("windows", windows, repeated_starts), n_covered)} END"""


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so Spark evaluates it once, not per lambda call."""
    return f"transform(array({value}), {name} -> {body})[0]"
