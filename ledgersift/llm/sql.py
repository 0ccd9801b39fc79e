"""DuckDB reference queries for three of the corpus jobs. Document IDs must be unique."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _window_ctes(text_expr: str, width: int) -> str:
    """Build the CTEs ``texts`` (documents split into ``words``) and ``windows`` (one per word)."""
    return f"""
    texts AS (SELECT doc_id, coalesce(text, '') AS body,
                     regexp_extract_all(coalesce({text_expr}, ''), {_WORD_PATTERN}) AS words FROM documents),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS content,
               count(*) OVER ahead = {width} AS whole
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM texts)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING))"""


NEAR_DUPLICATES = f"""
WITH RECURSIVE {_window_ctes(_LOWERCASE_TEXT, 5)},
shingles AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
             FROM (SELECT DISTINCT doc_id, content FROM windows WHERE whole OR place = 1)),
links AS (SELECT a.doc_id AS src, b.doc_id AS dst FROM shingles a JOIN shingles b USING (content)
          GROUP BY a.doc_id, b.doc_id, a.size, b.size
          HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach AS (SELECT doc_id, doc_id AS other FROM texts
          UNION SELECT doc_id, dst FROM reach JOIN links ON src = other)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reach GROUP BY doc_id
"""

REPEATED_WINDOWS = f"""
WITH {_window_ctes("text", 20)},
repeats AS (SELECT *, whole AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
                   AS is_repeat FROM windows),
marked AS (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
                  AS is_removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH {_window_ctes("text", 8)},
repeats AS (SELECT *, whole AND count(*) OVER (PARTITION BY doc_id, content) > 1 AS is_repeat
            FROM windows),
covered AS (SELECT doc_id FROM repeats
            QUALIFY bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING)),
measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) AS n_non_letters,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts),
judged AS (
    SELECT *, (n_words < 20)::BIGINT
              + 2 * (100 * n_repeat_words > 30 * n_words)::INT
              + 4 * (10 * n_symbols > n_words)::INT
              + 8 * (n_dup_lines > 1 AND 100 * n_dup_lines > 30 * len(lines))::INT
              + 16 * (word_chars < 2 * n_words OR word_chars > 15 * n_words)::INT
              + 32 * (100 * n_capitals > 30 * word_chars)::INT
              + 64 * (100 * n_non_letters > 40 * word_chars)::INT AS failure_bits
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits % 4 > 0 AS base_failed, failure_bits = 0 AS kept, failure_bits,
       2 AS policy_version
FROM judged
"""
