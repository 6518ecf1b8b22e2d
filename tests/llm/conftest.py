"""Rows for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "Sa", "vé", "ß", "on", "the", "12"]


def prose(rng: random.Random, words: int) -> str:
    """Random words with some punctuation and line ends."""
    text = []
    for _ in range(words):
        text.append("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(["", "", "", "", ",", "."]))
        text.append(rng.choice([" ", " ", " ", " ", " ", "\n", "  "]))
    return "".join(text)


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed" + str(rng.randrange(1000))
    return " ".join(words)


ODD = [None, "", " \n\t ", "one", "two words", "\x00\x1c odd \x0b signs   🙂🙂", "a" * 20_000, "x " * 5000]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Prose, copies, near copies and odd texts."""
    rng = random.Random(5)
    made = [prose(rng, rng.randint(5, 200)) for _ in range(60)]
    copies = [made[0]] * 5 + [edited(rng, made[k % 10], rng.randint(1, 6)) for k in range(60)]
    return made + copies + ODD + ODD


@pytest.fixture(scope="session")
def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts with ids, a hot source, and columns whose names operators use themselves."""
    rows = [(k, t, None if k % 7 == 0 else "hot", k, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, same string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents: DataFrame) -> DataFrame:
    return documents.where("false")
