"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, size string, key string, n int"


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """documents from (doc_id, text, source), with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, "x", "y", 3) for i, t, s in rows], SCHEMA)


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """NULL, empty, blank, one-word, non-ASCII, very long and repeated texts; NULL and common sources."""
    rng = random.Random(3)
    long = sentence(rng, 60_000)
    return [(1, None, "a"), (2, "", "a"), (3, " \t\n\x0b", None), (4, "one", None), (5, "É ñ 日本 𝕏 ü\x00", "b"),
            (6, long, "a"), (7, long, "a"), (8, "one", "b"), (8, "one", "b"), (9, "same words " * 40, "c"), (10, None, None)]
