"""The whole way from documents to training sequences."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline
from atelier.llm.text import words_of


def test_documents_become_sequences(spark, documents, prose, tmp_path):
    passage, long = prose(70), prose(3000)
    good = [*(prose(200) for _ in range(40)), f"{prose(90)} {passage} {prose(60)}", f"{prose(80)} {passage} {prose(90)}"]
    copies = [long, long + " end", long, good[0]]
    # Made up for the test: table debris stands for a junk page.
    junk = [" | ".join(prose(80).split()) + "%%% ###", "", None]
    texts = [*good, *copies, *junk]
    documents(texts, sources=("a", "b")).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    first_copy = len(good)
    assert {r.doc_id for r in rows} <= set(range(first_copy + 1))
    words, clusters, taken = Counter(), defaultdict(list), Counter()
    for r in rows:
        words[r.bin_id] += r.n_words
        clusters[r.bin_id].append(r.cluster)
        taken[r.doc_id] += r.n_words
    assert max(words.values()) <= 2048
    assert all(len(set(c)) == len(c) for c in clusters.values())
    # One of the passage's two documents has lost it; no document comes more than twice.
    sizes = {i: len(words_of(texts[i])) for i in taken}
    sizes[first_copy - 1] -= 70
    assert all(n <= 2 * sizes[i] for i, n in taken.items())
    assert sum(taken.values()) > 1.2 * sum(sizes.values())
