"""Small documents, made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, row STRING, kept INT"

LINE = "This line comes with every page."


def made_up_documents() -> list[tuple]:
    """Texts of random words with copies, near copies, shared lines, nulls, empty and very long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [f"{words(rng.randint(1, 60))}\n{LINE if n % 3 else LINE.upper() + '  '}\n{words(8)}" for n in range(60)]
    whole = words(120).split(" ")
    for n in range(12):
        copy = whole.copy()
        copy[rng.randrange(120)] = f"Edit{n}"
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3], texts[3], None, None, "", " ", "\n\n", "one two", "ONE two", "é É ß 漢字 \x1c\xa0 'll", words(30_000)]
    texts += ["<|endoftext|> ends  here\t\n", "a\r\n\r\nb   c"]
    rows = [(n * 7 % 101, t, "en", f"s{n % 4}" if n % 9 else None, len(t or ""), "clashing", n) for n, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The made-up documents, with extra columns named like some inside the operators."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    """A table without rows."""
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(rows) -> dict[int, str]:
    """Text by document id, null as empty."""
    return {r[0]: r[1] or "" for r in rows}
