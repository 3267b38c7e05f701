"""Small documents made up for these tests, with NULLs, empty texts, ties and repeated rows."""

from __future__ import annotations

import random

import pytest


SCHEMA = "doc_id long, text string, lang string, source string, n_words string, items string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    parts = "an re ti on the sh er ing ou le é ñ".split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    notice = "This notice stands on every page of the site"
    shared = prose(1, 130)
    texts = [prose(k, 60 + k) for k in range(2, 20)]
    texts += [prose(30, 40) + " " + shared + " " + prose(31, 50), shared, shared + " " + prose(32, 9), shared]
    texts += [notice + "\n" + prose(33, 30), "\t" + notice.upper() + " \nx\n" + notice, notice, notice + "\r\n",
              None, "", " \n\n ", "one", "two words", "a a a a a a a a", "é" * 900, "\x1c \x85 x"]
    out = [(k, t, "en" if k % 3 else None, None if k % 5 else "site", "7", "x") for k, t in enumerate(texts)]
    return [*out, out[20], (None, texts[3], "en", "site", None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
