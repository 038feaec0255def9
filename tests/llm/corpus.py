"""Small test corpora and related helpers. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "zé", "ba", "do", "fu")


def make_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed: int, count: int = 100) -> str:
    """Generate text with `count` random words, twelve per line."""
    words = make_words(seed, count)
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, count, 12)
    )


# Null, empty, blank and very long texts, duplicate rows and IDs, and special characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (None, make_text(1, 30)),
    (None, None),
    (5, make_text(2, 40)),
    (5, make_text(2, 40)),
    (6, make_text(3, 20)),
    (6, make_text(4, 20)),
    (-(2**63), "Ünï 語 😀 İ\u00a0\u2028\x00\x1c ΣΑΣ <|endoftext|>"),
    (2**63 - 1, make_text(5, 60_000)),
    (9, "x" * 70_000),
    (10, "again " * 5000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with three partitions."""
    return make_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns."""
    names = "row key size pool copies kept digest score judged token host content block salt a.b"
    return df.select("*", *(lit(name).alias(name) for name in names.split()))


def sort_null_safe(rows) -> list[tuple]:
    """Return rows as tuples, sorted by `repr` so that nulls are comparable."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def tokenize_ascii(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()
