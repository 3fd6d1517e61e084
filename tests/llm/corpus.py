"""Helpers for small test corpora. All texts are synthetic, including deliberate edge cases."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string"
WORD_REGEX = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "É é\u00a0no\u2003break \x00 \x1c 😀 漢字",
    "x" * 5000,
    "la " * 300,
    "a b\na b\n\n \na b\r\na b",
]


def words(text: str | None) -> list[str]:
    return WORD_REGEX.findall(text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(ASCII_LOWER)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def mutate_text(rng: random.Random, text: str, n_replacements: int) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_replacements):
        tokens[i] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key] or 0))
