"""Common lines, against counting them one by one."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from atelier.llm import line_dedup
from atelier.llm.text import lower_ascii


def expected(texts, least_documents, least_chars):
    lines = [(t or "").split("\n") for t in texts]
    keys = [[lower_ascii(x.strip(" \t\n\v\f\r")) for x in rows] for rows in lines]
    found = Counter(k for row in keys for k in set(row))
    kept = [[x for x, k in zip(a, b) if len(k) < least_chars or found[k] < least_documents] for a, b in zip(lines, keys)]
    return [("\n".join(k), len(a), len(a) - len(k)) for a, k in zip(lines, kept)]


@pytest.mark.parametrize("least_documents, least_chars", [(10, 1), (2, 4)])
def test_same_lines_go_as_when_counted(documents, prose, odd_texts, monkeypatch, least_documents, least_chars):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    monkeypatch.setattr(line_dedup, "SHARD_TASKS", 3)
    draw = random.Random(1)
    pool = [prose(draw.randint(1, 5)) for _ in range(60)]
    # Made up for the test: lines that differ in case and outer spaces only, and others in inner or Unicode ones.
    odd_lines = ["", "  ", "Menu", " menu\t", "MENU\r", "me nu", "menu ", "É", "é", "x"]
    texts = [*odd_texts, *("\n".join(draw.choices(pool + odd_lines, k=draw.randint(1, 12))) for _ in range(150))]
    texts += ["menu\nmenu", "only this\n"]
    rows = line_dedup.drop_common_lines(documents(texts), least_documents, least_chars).collect()
    assert len(rows) == len(texts)
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows}
    assert [found[i] for i in range(len(texts))] == expected(texts, least_documents, least_chars)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "menu\na"), (None, "menu\nb"), (1, "menu\nc"), (1, "menu\nc"), (1, "d")]
    found = line_dedup.drop_common_lines(spark.createDataFrame(rows, "doc_id int, text string"), 4)
    assert sorted(r.text for r in found.collect()) == ["a", "b", "c", "c", "d"]
    assert found.schema["doc_id"].dataType.simpleString() == "int"


def test_no_documents_and_no_shared_lines(documents):
    assert line_dedup.drop_common_lines(documents([])).count() == 0
    assert [r.text for r in line_dedup.drop_common_lines(documents(["a\nb"])).collect()] == ["a\nb"]


def test_index_numbers_its_hashes_without_gaps():
    draw = np.random.default_rng(2)
    hashes = np.unique(draw.integers(-(2**63), 2**63 - 1, 20_000))
    known, others = hashes[::2], hashes[1::2]
    index = line_dedup.LineIndex.from_bytes(line_dedup.LineIndex.build(known, known % 1000).to_bytes())
    assert sorted(index._numbers(known)) == list(range(len(known)))
    assert (index.count(known) == known % 1000).all() and not index.count(others).any()
    assert len(index.bits) * 64 < 5 * len(known)
