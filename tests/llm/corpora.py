"""Small texts made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeghilmnorstu", k=draw.randint(2, 7))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    """``n`` random words in sentences of 4 to 11."""
    draw, out = random.Random(-seed - 1), words(seed, n)
    at = draw.randint(4, 11)
    while at < n:
        out[at - 1] += "."
        at += draw.randint(4, 11)
    return " ".join(out) + "."


def edited(text: str, seed: int, changes: int) -> str:
    draw, out = random.Random(seed), text.split(" ")
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"new{draw.randrange(10**6)}"
    return " ".join(out)


ODD_TEXTS = [None, "", " \n\t ", "one", "one", "two words", "ONE", "é ü 日本 \U0001f600", "a " * 30_000, "x" * 20_000, "\x00\x01 b"]


def documents(spark, texts, first: int = 0):
    """A table like ``documents`` with these texts, numbered from ``first``."""
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)
