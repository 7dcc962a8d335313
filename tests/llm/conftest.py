"""Small tables for the training-data operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, runs string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; its two extra columns have names the operators use inside."""

    def make(texts, sources=("a",), languages=("en",)):
        return spark.createDataFrame(
            [
                (i, t, languages[i % len(languages)], sources[i % len(sources)], len(t or ""), 7, "x")
                for i, t in enumerate(texts)
            ],
            DOCUMENTS,
        )

    return make


@pytest.fixture
def prose():
    """Random prose from a small vocabulary, the same on every run."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "mirtalonke" for b in ("and", "ost", "ilo", "ern", "uth")]

    def make(words):
        return " ".join(draw.choice(vocabulary) for _ in range(words))

    return make


# Made up for the tests: texts that are missing, empty, blank, tiny or repeated.
ODD_TEXTS = [None, "", " \t\n ", "one", "one", "ünï çödé", "!!! ???", "a b c", " wide space"]


@pytest.fixture
def odd_texts(prose):
    same = prose(120)
    return [*ODD_TEXTS, same, same, prose(20_000)]
