"""Synthetic documents for tests."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = "ka lo mi ra tu sen vi po da ne ção ür".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "x",
    "  two  spaces  ",
    "one two three four",
    "line\nline\n\n \nline\r\nline",
    "no\u00a0break \u00a0 \u2003em \u3000 \x85 \x1c \x00nul",
    "É İ ß 漢字かな \U0001f642\U0001f9ff e\u0301 it's 'll 12 345",
    "#*$%&|<> a<|endoftext|>b <s> \u2581mark",
    "a" * 3000,
    " " * 700 + "b",
    "echo " * 400,
]


def generate_text(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def mutate_text(text: str, seed: int, n_replacements: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}"
    return " ".join(words)


def rude(seed: int, ending: str | None = None) -> str:
    """Generate toxic text containing variants of two made-up insults."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(20, 400)).split()
    for index in rng.sample(range(len(words)), 2 + len(words) // 100):
        words[index] = (
            rng.choice(["Grubb", "snarf"]) + (ending or rng.choice("aeiou")) + "!"
        )
    return " ".join(words)


def documents(spark, texts, lang="xx"):
    """Build a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(
        [(i, text, lang) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
