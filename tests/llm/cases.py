"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, kept string, part int, size string, copies int"


def prose(seed: int, words: int) -> str:
    """Invented text of ordinary looks."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(words)).capitalize() + "."


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], sources: list[str | None] | None = None) -> DataFrame:
    """Documents with further columns whose names operators may use themselves."""
    rows = [(i, t, None, (sources or ["a"])[n % len(sources or ["a"])], None, 7, "x", 1, "s", 3) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Nulls, empty and white texts, repeated rows, a very long text, and ordinary ones."""
    plain = [(i, prose(i, 60 + i)) for i in range(10, 20)]
    return [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (None, prose(5, 70)), plain[0], plain[0], (30, prose(30, 60_000)), *plain]
