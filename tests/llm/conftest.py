"""Small corpora made up for these tests, with copies, shared passages and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, id long, key string, text_a string, "
          "spans int, copy int, value string, label double")


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("abdeglnorst") for _ in range(draw.randint(2, 7))) for _ in range(n)]


def make_texts() -> list[str | None]:
    """Plain texts, exact and edited copies, a passage in many texts, repeats within one, and odd ones."""
    draw = random.Random(3)
    texts: list[str | None] = [" ".join(words(draw, draw.randint(1, 120))) for _ in range(40)]
    passage = words(draw, 60)
    for i in range(15):
        own = words(draw, 30)
        texts.append(" ".join(own[:i] + passage + own[i:]))
    base = words(draw, 200)
    for i in range(20):
        copy = list(base)
        for _ in range(i // 2):
            copy[draw.randrange(len(copy))] = "changed"
        texts.append("\n".join(" ".join(copy[k:k + 9]) for k in range(0, len(copy), 9)))
    texts += [texts[0], texts[0], texts[5], "one two three", "One  TWO\tthree", " ".join(["same"] * 300),
              "é" * 500, "x" * 5000 + " end", None, "", "   \n\t ", "!!! ??? 123", " ".join(base * 20)]
    return texts


@pytest.fixture(scope="session")
def texts():
    return make_texts()


def frame(spark, texts, parts: int = 5):
    """Documents numbered from 0, with further columns whose names operators use themselves."""
    rows = [(i, t, "xx" if i % 3 else None, f"s{i % 3}" if i % 7 else None, i, "k", "t", 1, 2, "v", 0.5)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


@pytest.fixture(scope="session")
def docs(spark, texts):
    return frame(spark, texts).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
