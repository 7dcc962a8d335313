"""Source mixing, packing and the quality filter."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from atelier.llm import mixing, packing
from atelier.llm.text import words_of


LABELS = "doc_id bigint, quality int, toxic int"


def expected_targets(sizes, share=1.5, most=2.0, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        full = {s for s in free if rate * weight[s] > most * sizes[s]}
        for s in full or free:
            target[s] = most * sizes[s] if full else rate * weight[s]
            left -= target[s] if full else 0
        free = free - full if full else set()
    return target


def test_each_source_meets_its_target(spark, documents, prose, odd_texts, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 5)
    draw = random.Random(2)
    texts = [*odd_texts, *(prose(draw.randint(1, 200)) for _ in range(80))]
    docs = documents(texts, sources=("b", None, "a", "Z", "b", "b"))
    labels = spark.createDataFrame([(1, 0), (12, 1), (12, None), (None, 1)], "doc_id bigint, quality int")
    mixed = mixing.mix_sources(mixing.sized_documents(docs, labels)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    assert len(mixed) == len(texts)
    for source, target in expected_targets(sizes).items():
        assert taken[source] == pytest.approx(target, abs=1)
    result = mixing.mixed_documents(docs, labels)
    assert result.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in result.collect()) == pytest.approx(sum(taken.values()), abs=3)
    assert mixing.mixed_documents(documents([]), labels).count() == 0


@pytest.mark.parametrize("shard_pieces", [packing.SHARD_PIECES, 50])
def test_bins_hold_every_word_and_no_conflict(documents, prose, odd_texts, monkeypatch, shard_pieces):
    monkeypatch.setattr(packing, "SHARD_PIECES", shard_pieces)
    draw = random.Random(4)
    same = prose(30)
    texts = [*odd_texts, *(prose(draw.randint(1, 90)) for _ in range(150)), *[same] * 40]
    rows = packing.pack_documents(documents(texts, sources=("a", "a", "b", None)), capacity=100, source_slots=3).collect()
    words, clusters, sources, covered = defaultdict(int), defaultdict(list), defaultdict(list), defaultdict(int)
    for r in rows:
        covered[r.doc_id] += r.n_words
        if r.bin_id is None:
            assert r.n_words == 0
            continue
        words[r.bin_id] += r.n_words
        clusters[r.bin_id].append(r.cluster)
        sources[r.bin_id].append(r.source)
    assert {d: n for d, n in covered.items()} == {i: len(words_of(t)) for i, t in enumerate(texts)}
    assert max(words.values()) <= 100
    assert all(len(set(c)) == len(c) for c in clusters.values())
    assert all(s.count(x) <= 3 for s in sources.values() for x in s)
    assert packing.pack_documents(documents([])).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    sizes = np.array([8, 7, 6, 3, 2])
    clusters = np.array([1, 2, 3, 2, 9])
    # 3 fits best beside 7, whose cluster it shares, so it joins 6; then 2 fits best beside 8.
    assert packing.pack_shard(sizes, np.zeros(5, int), clusters, 10, 5).tolist() == [0, 1, 2, 2, 0]


def test_near_copies_go_to_different_sequences(documents, prose):
    long = prose(3000)
    texts = [long, long + " end", "start " + long, *(prose(300) for _ in range(6)), long]
    rows = packing.pack_documents(documents(texts, sources=range(10)), capacity=20_000).collect()
    bins = {r.doc_id: r.bin_id for r in rows}
    assert len({bins[i] for i in (0, 1, 2, 9)}) == 4
    assert len(set(bins.values())) == 4


def test_every_piece_goes_where_a_plain_best_fit_puts_it():
    draw = np.random.default_rng(7)
    sizes = np.sort(draw.integers(1, 60, 400))[::-1]
    sources, clusters = draw.integers(0, 4, 400), np.where(draw.random(400) < 0.3, 1, draw.integers(0, 150, 400))
    bins, expected = [], []
    for size, source, cluster in zip(sizes, sources, clusters):
        fitting = [
            (100 - sum(p[0] for p in b), k)
            for k, b in enumerate(bins)
            if sum(p[0] for p in b) + size <= 100
            and all(p[2] != cluster for p in b)
            and sum(p[1] == source for p in b) < 2
        ]
        k = min(fitting)[1] if fitting else len(bins)
        if not fitting:
            bins.append([])
        bins[k].append((size, source, cluster))
        expected.append(k)
    assert packing.pack_shard(sizes, sources, clusters, 100, 2).tolist() == expected
