"""Filters in every order, against removing documents one filter at a time."""

from __future__ import annotations

import random
from itertools import permutations

from atelier.llm.filter_audit import FILTERS, audit_filters, failed_filters
from atelier.llm.text import words_of


def failures(doc_id, text, earlier):
    """The filters that a text fails, judged one by one."""
    text = text or ""
    words = words_of(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": any(t == text and i < doc_id for i, t in earlier),
    }


def test_steps_equal_filtering_in_that_order(spark, documents, prose, odd_texts):
    draw = random.Random(3)
    # Made up for the test: texts that fail several filters at once.
    same = prose(210)
    varied = " ".join(str(i) for i in range(300))
    texts = [*odd_texts, same, same, same.upper(), f"{varied} #", varied, varied, varied + " AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA"]
    texts += [" ".join(draw.choice(["ab", "CD", "|", str(i)]) for i in range(draw.randint(150, 400))) for _ in range(30)]
    docs = documents(texts, languages=("en", None, "", "fr"))
    marks = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, len(texts), 2)]
    labels = spark.createDataFrame([*marks, marks[0], (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = audit_filters(failed_filters(docs, labels), list(FILTERS))
    assert found.count() == 3 * 600
    rows = {(r.part, r.filter_order, r.step): r for r in found.collect()}

    all_rows = docs.select("doc_id", "text", "lang").collect()
    ids = [(r.doc_id, r.text or "") for r in all_rows]
    good = {i for i, q, _ in marks if q == 1}
    toxic = {i for i, _, t in marks if t == 1}
    fails = {r.doc_id: failures(r.doc_id, r.text, ids) for r in all_rows}
    assert {f for x in fails.values() for f in x if x[f]} == set(FILTERS)
    for part in ("", "en", "fr"):
        members = [r.doc_id for r in all_rows if (r.lang or "") == part]
        shares = dict.fromkeys(FILTERS, 0)
        for order in permutations(FILTERS):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if fails[i][f]}
                failing = {i for i in members if fails[i][f]}
                shares[f] += len(gone)
                r = rows[part, "".join(order), step]
                alone = sum(sum(fails[i].values()) == 1 for i in failing)
                left -= gone
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == (
                    len(left), len(gone), len(failing - gone), alone, len(gone & good), len(gone & toxic)
                )
        for (p, order, step), r in rows.items():
            if p == part:
                assert r.shapley == shares[order[step - 1]]


def test_no_documents_no_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_filters(failed_filters(documents([]), labels), list(FILTERS)).count() == 0
