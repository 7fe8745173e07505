"""Synthetic text generators and edge-case inputs for testing text operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "1 2 3 ?!",
    "nul\0byte and no break",
    "霧 🎬 Ünï",
    "x" * 70_000,
]


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba ke lo mi nu ra si te vo zu"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def mutate(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with operators' internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("clash") for name in ("doc", "row_key", "a.b c", *names)}
    )
