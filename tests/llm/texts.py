"""Synthetic test documents: random text generators and edge-case inputs."""

import random

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    """id_key text_key score bucket start node label kept words row toxic threshold
    n_tokens n_words failure_bits item_id note draw""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\0 \0\0 a\0",
    "12 345 6.7 #*$%&|<>",
    "ÉCOLE École İstanbul ΟΔΟΣ Straße e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    "no\xa0 \xa0break\N{IDEOGRAPHIC SPACE}  wide\x85 \n\x1c  next\N{EM DASH} x",
    "日本語のテキスト 😀😀 🇩🇪",
    "it's  we'll\n\n\n  I'M 'quoted'  ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>  <|endoftext|> c",
]


def generate_text(seed, n_words, alphabet="abcdefghijklmnop"):
    """Generate similar-looking random words from an alphabet; long n-grams are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def replace_random_words(text, n_changes, seed):
    """Replace ``n_changes`` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def documents(spark, rows):
    """Build a multi-partition ``(doc_id, text[, lang])`` DataFrame with conflicting extra columns."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return (
        make_df(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )
