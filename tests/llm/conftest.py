"""Made-up documents with the oddities that every operator must take."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, score long, keys string, n string"


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Random words, near copies, repeated rows, nulls, empty texts and a long one; the last columns clash with names used inside."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(400)]

    def words(n: int) -> list[str]:
        return pick.choices(vocabulary, k=n)

    texts = []
    for i in range(40):
        base = words(pick.randint(30, 120))
        texts.append(" ".join(base))
        for _ in range(i % 4):
            copy = list(base)
            copy[pick.randrange(len(copy))] = "changed"
            texts.append("\n".join([" ".join(copy[:20]), " ".join(copy[20:])]))
    texts += [None, "", " \t\n", "one", "two words", "ONE", "Four words, no more", " ".join(words(30_000)), texts[0], "x\n\nx\nX\n x"]
    made = [(i, t, ["en", "fr", None][i % 3], ["a", "a", "b", None][i % 4], 1, "k", None) for i, t in enumerate(texts)]
    return made + [made[0], made[3], (None, texts[1], "en", "a", None, None, None), (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark: SparkSession, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(spark: SparkSession):
    return spark.createDataFrame([], SCHEMA)
