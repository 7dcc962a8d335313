"""Near duplicates and repeated passages against brute force over all pairs and windows."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from atelier.llm import components, simhash, substring_dedup
from atelier.llm.text import lower_ascii


def reachable(pairs, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(least[a], least[b])
            if least[a] != m or least[b] != m:
                least[a] = least[b] = m
                changed = True
    return least


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    expected = reachable(links, {n for link in links for n in link})
    assert {(r.node, r.component) for r in found.collect()} == set(expected.items())


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat\tsat the cat sat the end"
    w = words(text.lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(len(w) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_trie_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(3)
    keys = []
    for base in draw.integers(0, 2**63, 30, dtype=np.uint64):
        for _ in range(15):
            key = int(base)
            for bit in draw.integers(0, 64, draw.integers(0, 5)):
                key ^= 1 << int(bit)
            keys.append(key)
    keys = np.unique(np.array(keys, np.uint64))
    same_start = (keys[:, None] >> np.uint64(60)) == (keys[None, :] >> np.uint64(60))
    near = (np.bitwise_count(keys[:, None] ^ keys[None, :]) <= 3) & same_start
    i, j = simhash.trie_links(keys, 4, 3)
    nodes = range(len(keys))
    assert reachable(list(zip(i.tolist(), j.tolist())), nodes) == reachable(list(zip(*np.nonzero(near))), nodes)


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_many_texts_at_once_have_the_same_fingerprints(prose, odd_texts, monkeypatch, shingle_words):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 1000)
    sizes = [" ".join("é" * n if n % 2 else "W" * n for _ in range(4)) for n in range(1, 40)]
    texts = [t or "" for t in [*odd_texts, *sizes, "a\x0bB\x1cc\r\nd e", *(prose(n) for n in range(300))]]
    expected = []
    for text in texts:
        w = words(lower_ascii(text))
        runs = [" ".join(w[i : i + shingle_words]) for i in range(max(len(w) - shingle_words + 1, min(len(w), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(r, 42) for r in runs], np.uint64)
        ones = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)]
        expected.append(sum(1 << b for b in range(64) if 2 * ones[b] > len(runs)))
    assert simhash.simhashes([t.encode() for t in texts], shingle_words).tolist() == expected


@pytest.mark.parametrize("hot_fingerprints", [simhash.HOT_FINGERPRINTS, 12])
def test_near_duplicate_groups_match_brute_force(documents, prose, odd_texts, monkeypatch, hot_fingerprints):
    monkeypatch.setattr(simhash, "HOT_FINGERPRINTS", hot_fingerprints)
    long = prose(3000)
    texts = [*odd_texts, long, long + " end", "start " + long, *(prose(300) for _ in range(10))]
    prints = [simhash.fingerprint(t) for t in texts]
    near = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3]
    expected = reachable(near, range(len(texts)))
    found = simhash.near_duplicates(documents(texts))
    assert {r.doc_id: r.component_id for r in found.collect()} == expected
    kept = simhash.keep_first_of_each_group(documents(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash.near_duplicates(documents([])).count() == 0


def removed_words(texts, window):
    seen, kept = {}, []
    for i, text in enumerate(texts):
        own = words(text)
        gone = set()
        for at in range(len(own) - window + 1):
            if seen.setdefault(tuple(own[at : at + window]), i) < i:
                gone.update(range(at, at + window))
        kept.append([w for k, w in enumerate(own) if k not in gone])
    return kept


@pytest.mark.parametrize("limits", [{}, {"SHARD_SOURCES": 3, "SHARD_SUSPECTS": 2}, {"SHARD_CHARS": 2000}])
def test_repeated_passages_match_brute_force(documents, prose, odd_texts, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(substring_dedup, name, value)
    shared, other = prose(60), prose(80)
    texts = [*odd_texts]
    for k in range(12):
        texts.append(f"{prose(30)} {shared}  {prose(40)}")
        texts.append(f"{prose(10)} {other if k % 2 else shared}\n{prose(5)}")
    # Later documents that share what their passage's first document lacks.
    texts += [texts[-1] + " " + texts[-4], texts[-1], texts[-6] + " tail"]
    expected = removed_words(texts, 50)
    found = {r.document.doc_id: r for r in substring_dedup.without_passages(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, (text, kept) in enumerate(zip(texts, expected)):
        assert (found[i].n_words, found[i].n_removed) == (len(words(text)), len(words(text)) - len(kept))
        assert words(found[i].kept) == kept
    cut = substring_dedup.cut_passages(documents(texts))
    assert cut.columns == documents(texts).columns
    assert {r.doc_id for r in cut.collect()} == {i for i, k in enumerate(expected) if k or not words(texts[i])}
    assert substring_dedup.cut_passages(documents([])).count() == 0


def test_one_row_is_left_of_a_repeated_document(documents, prose):
    docs = documents([prose(60) for _ in range(6)])
    nameless = docs.limit(2).withColumn("doc_id", F.lit(None).cast("bigint"))
    kept = simhash.keep_first_of_each_group(docs.union(docs.where("doc_id < 3")).union(docs).union(nameless))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == list(range(6))
    assert kept.where("doc_id is null").count() == 2
