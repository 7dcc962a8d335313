"""Vector search, language identification, text likelihoods, fingerprints and page extraction."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from atelier.llm import hidden_markov, html_extraction, language_id, spot_signatures, vector_search
from atelier.llm.text import words_of


def test_search_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    draw = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(200, 40)).astype(np.float32))]
    rows += [(200 + k, rows[10][1]) for k in range(12)]
    odd = [(300, None), (310, [float("nan")] * 40), (320, [None] * 40), (330, [float("inf")] * 40), (340, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = vector_search.top_k(table, table.where("vec_id % 10 = 0")).where("query_id < 300").collect()
    whole = np.floor(np.array([v for _, v in rows], float) * 256).astype(int)
    expected = []
    for q in range(0, len(rows), 10):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(len(rows)), -scores)) if k != q][:5]
        expected += [(q, rank, k, scores[k]) for rank, k in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_language_of_held_out_texts(documents):
    # Made up for the test: three languages with letters of their own.
    draw = random.Random(1)
    kinds = {"aa": "abcde", "bb": "cdefg", "cc": "ßüöäz"}
    write = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(30))
    names = list(kinds)
    texts = [write(kinds[names[i % 3]]) for i in range(150)] + [None, "", "123 !!", "½ ² Ⅷ ①"]
    docs = documents(texts, languages=names)
    model = language_id.fit(language_id.training_sample(docs, F.col("doc_id") < 90))
    found = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert all(found[i].lang_pred == names[i % 3] and 0 <= found[i].score <= 1 for i in range(90, 150))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in range(150, 154))


def test_language_weights_equal_ridge_regression_on_the_kernel(documents, prose, monkeypatch):
    monkeypatch.setattr(language_id, "LANDMARKS", 12)
    texts = [prose(n) if n % 3 else prose(n).replace("o", "ö") for n in range(5, 65)]
    docs = documents(texts, languages=("aa", "bb", "cc"))
    sample = language_id.training_sample(docs, F.lit(True))
    model = language_id.fit(sample)
    rows = sample.orderBy("order", "lang", "slots").collect()
    sets = [set(np.frombuffer(r.slots, np.int16).tolist()) for r in rows]
    kernel = np.array([[len(a & b) / math.sqrt(len(a) * len(b)) for b in sets[:12]] for a in sets])
    values, vectors = np.linalg.eigh(kernel[:12])
    features = kernel @ vectors / np.sqrt(values)
    design = np.vstack([features - features.mean(axis=0), np.sqrt(language_id.RIDGE * len(rows)) * np.eye(12)])
    for k, name in enumerate(("aa", "bb", "cc")):
        target = np.array([1.0 if r.lang == name else -1.0 for r in rows])
        beta = np.linalg.lstsq(design, np.concatenate([target - target.mean(), np.zeros(12)]), rcond=None)[0]
        expected = (features - features.mean(axis=0)) @ beta + target.mean()
        found = language_id.presence([np.array(sorted(s)) for s in sets]) @ model.weights[:, k] + model.offset[k]
        assert np.allclose(found, expected, atol=1e-3)
    assert language_id.fit(sample.limit(0)) is None
    assert language_id.predict(docs.limit(0), None).count() == 0


def test_forward_recursion_sums_over_all_state_paths():
    draw = np.random.default_rng(2)
    start, move = draw.dirichlet(np.ones(3)), draw.dirichlet(np.ones(3), 3)
    emit = draw.dirichlet(np.ones(hidden_markov.CLASSES), 3).T
    model = hidden_markov.Model(start, move, emit)
    texts = [np.array(t, np.uint16) for t in ([4, 9, 4, 0], [0], [7, 0])]
    for text, score in zip(texts, hidden_markov.log10_likelihoods(model, texts)):
        total = sum(
            start[p[0]] * math.prod(move[a, b] for a, b in itertools.pairwise(p)) * math.prod(emit[w, s] for w, s in zip(text, p))
            for p in itertools.product(range(3), repeat=len(text))
        )
        assert score == pytest.approx(math.log10(total))


def test_scores_count_every_token_and_beat_word_frequencies(documents, prose, odd_texts):
    draw = random.Random(3)
    other = lambda: " ".join(draw.choice(["zug", "zag", "zog", "zeg", "zig"]) for _ in range(60))
    texts = [*odd_texts, *(prose(60) if i % 2 else other() for i in range(80))]
    docs = documents(texts).select("doc_id", "text", (F.col("doc_id") % 4 == 1).alias("held_out"))
    found = {r.doc_id: r for r in hidden_markov.score_texts(docs).collect()}
    tokens = [[*words_of((t or "").lower()), "\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert found[i].base_score == pytest.approx(base)
    held_out = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_fingerprints_of_lists_without_common_words_survive_edits(documents):
    lists = [" | ".join(f"item{k}x{n}" for n in range(200)) for k in range(3)]  # made up for the test
    for row in spot_signatures.fingerprint_edits(documents(lists)).collect():
        assert row.near_edited > 0.5 and row.near_next == 0


def test_fingerprints_survive_edits_and_tell_texts_apart(documents, monkeypatch):
    monkeypatch.setattr(spot_signatures, "RANGE_ROWS", 7)
    draw = random.Random(6)
    letters = "bcdfgklmnprst"
    word = lambda: draw.choice(("the", "of", "and", "in")) if draw.random() < 0.3 else "".join(draw.choices(letters, k=6))
    texts = [" ".join(word() for _ in range(200)) for _ in range(40)] + [None, "", "one", "…"]
    found = {r.doc_id: r for r in spot_signatures.fingerprint_edits(documents(texts)).collect()}
    whole = [t or "" for t in texts]
    for i, text in enumerate(whole):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + whole[(i + 1) % len(whole)][:quarter]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert all(found[i].near_edited > 0.4 and found[i].near_next < 0.1 for i in range(39))
    assert spot_signatures.fingerprint_edits(documents([])).count() == 0


def page(body):
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_without_its_surroundings(spark):
    frame = (
        "<nav><a href='/'>Home</a></nav><div class='ad-7'>Buy now and save a lot of money today</div>"
        "<div class='post-{i}'><h1>Title {i}</h1><p>First &amp; <b>bold</b>\n text<p>Second&nbsp;one<script>x('</p>')</script></div>"
        "<div id='comments'><p>I disagree with all that was said above</p></div><footer>Imprint</footer>"
    )
    short = "<div class='post-9'><p>Hi</p></div><div class='links'><p>A much longer list of other things to read</p></div>"
    rows = [(i, "http://Example.org/x", page(frame.format(i=i))) for i in range(5)]
    rows += [(5, "https://example.org:80/y", page(short)), (6, None, None), (7, "bad", ""), (8, "bad", "plain <text")]
    found = html_extraction.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    texts = {r.page_id: (r.text, r.n_chars) for r in found.collect()}
    for i in range(5):
        assert texts[i] == (f"Title {i}\nFirst & bold text\nSecond one", len(f"Title {i}\nFirst & bold text\nSecond one"))
    assert texts[5][0] == "Hi"  # the host's other pages decide, not the longest block
    assert texts[6] == texts[7] == ("", 0)
    assert texts[8][0] == "plain <text"


# Made up for the tests.
BODY = "<h1>Title</h1><p>The first of two long paragraphs.</p><p>The second of two long paragraphs.</p>"
BODY_LINES = ["Title", "The first of two long paragraphs.", "The second of two long paragraphs."]


@pytest.mark.parametrize(
    "around",
    [
        "<main class='has-sidebar'>{}</main>",
        "<main class='social'>{}</main>",
        "<div class='layout no-sidebar'><article>{}</article></div>",
        "<div class='layout no-sidebar'><div class='text'>{}</div></div>",
        "<div id='widget'><article>{}</article></div><section class='related'><article>Also read</article></section>",
        "<article class='post ad-free'>{}</article>",
        "<main><article class='sponsored'>{}</article></main>",
        "<article><div class='social-text'>{}</div><div class='share'>Tell your friends</div></article>",
        "<article>{}<p class='ad'>Buy now</p><ol id='comments'><li><article class='comment'>" + "I disagree. " * 40 + "</article></ol></article>",
        "<article>{}</article><ol id='comments'><li><article class='comment'>" + "I disagree. " * 40 + "</article></ol>",
    ],
)
def test_words_of_a_class_never_drop_the_article(around):
    assert [b.text for b in html_extraction.read_blocks(page(around.format(BODY)))] == BODY_LINES


LONG = "A long part of the same article. " * 20


@pytest.mark.parametrize(
    "article",
    [
        "<article><h1>Title</h1><p>Lead</p><div class='content'><p>{}</p></div><p>End</p></article>",
        "<main><h1>Title</h1><article><p>Lead</p><div><p>{}</p></div></article><p>End</p></main>",
        "<div class='post'><h1>Title</h1><p>Lead</p><div class='content'><p>{}</p></div><p>End</p></div>",
        "<div class='post'><section class='a'>Title</section><section class='b'>Lead</section>"
        "<section class='c'>{}</section><section class='d'>End</section></div>",
        "<div class='post'><h1>Title</h1><p>Lead</p><table><tr><td>{}</td></tr></table><p>End</p></div>",
    ],
)
def test_a_long_part_does_not_replace_its_article(spark, article):
    other = "<div class='partners'><p>Other things to read</p></div>"
    rows = [(i, "http://example.org/", page(article.format(LONG) + other)) for i in range(2)]
    found = html_extraction.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Title\nLead\n{LONG.strip()}\nEnd"}


@pytest.mark.parametrize(
    "around",
    [
        "<form id='aspnet'><header>Shop name</header><div class='text'>{}<form>Search here</form></div></form>",
        "<form><article>{}</article></form>",
        "<div class='post'>{}</div><form><label>Your name</label><p>Send</p></form>",
        "<div id='page'><header><h1>Site</h1></header><div class='post'>{}</div></div>",
        "<header><p>Site</p></header>{}",
    ],
)
def test_forms_and_site_headers(around):
    assert [b.text for b in html_extraction.read_blocks(page(around.format(BODY)))] == BODY_LINES


def test_headers_and_subjects_of_a_post_stay():
    post = "<div class='post'><header><h1>Title</h1></header><div class='share-price'>Up by 3</div><p>Text</p><div class='share'>Tell all</div></div>"
    assert [b.text for b in html_extraction.read_blocks(page(post))] == ["Title", "Up by 3", "Text"]


def test_cells_and_items_without_end_tags_do_not_nest():
    rows = "".join(f"<tr><td>a{i}<td>b{i}" for i in range(5000))
    start = time.perf_counter()
    blocks = html_extraction.read_blocks(page(f"<table>{rows}</table><ul><li>x<li>y<ul><li>z</ul><li>w</ul><p>u<p>v"))
    assert time.perf_counter() - start < 1
    assert [b.text for b in blocks] == [f"{c}{i}" for i in range(5000) for c in "ab"] + list("xyzwuv")
    assert len({b.path for b in blocks}) == 2


def test_search_is_exact_for_very_large_components(spark):
    draw = np.random.default_rng(5)
    rows = [(i, (v * 10.0**size).tolist()) for i, (v, size) in enumerate(zip(draw.normal(size=(90, 20)), [0, 4, 12] * 30))]
    table = spark.createDataFrame([*rows, (500, [5000.0] * 20), (510, [float("inf")] * 20)], "vec_id bigint, embedding array<double>")
    whole = {i: [math.floor(x * 256) for x in v] for i, v in [*rows, (500, [5000.0] * 20)]}
    found = vector_search.top_k(table, table.where("vec_id % 10 = 0")).collect()
    expected = []
    for q in [i for i in whole if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        expected += [(q, rank, i, max(-(2**63), min(-s, 2**63 - 1))) for rank, (s, i) in enumerate(scores[:5], 1)]
    fits = lambda rows: sorted(r for r in rows if abs(r[3]) < 2**63 - 1)
    assert fits(map(tuple, found)) == fits(expected) and len(found) == len(expected)


def test_likeness_is_the_sets_jaccard(spark, documents, prose):
    same = prose(60)
    unlike = [" ".join(["shared", *(f"{letter}{i}" for i in range(80))]) for letter in "vw"]
    docs = documents([same, same + " " + prose(60), prose(35) + " more", prose(39), prose(42), "", None, "x", *unlike])
    signed = spot_signatures.with_signatures(docs, "text", "s").select("doc_id", "s")
    pairs = signed.alias("a").join(signed.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    found = pairs.select("a.s", F.col("b.s").alias("t"), spot_signatures.likeness(F.col("a.s"), F.col("b.s")).alias("x")).collect()
    jaccard = [len({*r.s} & {*r.t}) / len({*r.s} | {*r.t}) if r.s or r.t else 1.0 for r in found]
    assert np.allclose([r.x for r in found], jaccard) and any(0 < x < 0.05 for x in jaccard)


def test_a_word_more_changes_few_signatures(documents, prose):
    words = prose(60).split()
    rows = spot_signatures.with_signatures(documents([" ".join(words[:n]) for n in range(30, 60)]), "text", "s").orderBy("doc_id").collect()
    for a, b in itertools.pairwise(rows):
        assert len({*a.s} ^ {*b.s}) <= 8


def test_empty_tables_give_no_rows(spark, documents):
    empty = documents([]).withColumn("held_out", F.lit(False))
    assert hidden_markov.score_texts(empty.select("doc_id", "text", "held_out")).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_search.top_k(vectors, vectors).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert html_extraction.extract_pages(pages).count() == 0
