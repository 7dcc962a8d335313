"""Remove passages that an earlier document already has, word for word.

A window is a run of 50 words of one document. Every word goes that lies in a window which a
document with a smaller id has too. The work has three steps, each sharded by content:

1. Every window has an anchor, the smallest hash of the short word runs in it. Equal windows
   have equal anchors, so only documents that share an anchor with an earlier one are suspects,
   and the earliest document with each anchor is a source.
2. Sources are dealt into shards, each with an FM-index. Suspects are streamed against the
   shards that hold their sources: backward search finds matching windows and skips ahead past
   what cannot match, and a match is followed word by word as far as it goes.
3. A window may be missing from its anchor's source but shared by two later documents. What
   the search leaves of the suspect windows is compared by hash over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.fm_index import FmIndex
from atelier.llm.text import read_table, words_of
from atelier.session import materialize

WINDOW = 50
ANCHOR_WORDS = 30
# Source documents in a shard, and suspects streamed against one copy of it; fewer if their texts are long.
SHARD_SOURCES, SHARD_SUSPECTS = 2000, 4000
# Characters of all sources in a shard, and of all its suspects, beyond one text of any length.
SHARD_CHARS = 1 << 25
# Windows that one search covers; longer runs are searched in pieces side by side.
_STRETCH = 256
# Texts are hashed together up to this many bytes.
_HASHED_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * _HASHED_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps)
        if n <= 2 * _HASHED_BYTES:
            _powers[base] = known
    return known[:n]


def _stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of ``values``, equal for equal stretches wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts])


def word_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """A 64-bit hash of each word of each whole text."""
    out: list[np.ndarray] = []
    held: list[bytes] = []
    size = 0

    def flush() -> None:
        data = np.frombuffer(b"\n".join(held) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
        starts, ends = edges[::2], edges[1::2]
        hashes = _stretch_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
        after = np.cumsum([len(h) + 1 for h in held])
        out.extend(np.split(hashes, np.searchsorted(starts, after[:-1])))

    for text in texts:
        encoded = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(encoded) > _HASHED_BYTES:
            flush()
            held, size = [], 0
        held.append(encoded)
        size += len(encoded)
    if held:
        flush()
    return out


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, from the words' own hashes."""
    starts = np.arange(max(len(words) - length + 1, 0))
    return _stretch_hashes(words, starts, starts + length)


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the runs of ``ANCHOR_WORDS`` words in it."""
    if len(words) < window:
        return np.zeros(0, np.uint64)
    run = min(ANCHOR_WORDS, window)
    least = run_hashes(words, run)
    wide, width = window - run + 1, 1
    while width < wide:
        step = min(width, wide - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def anchors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, anchor``: the anchors of each document's windows, once per run of windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in word_hashes(batch.column("text").to_pylist()):
                own = window_anchors(words, window)
                found.append(own[np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))] if len(own) else own)
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(f) for f in found])
            values = np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values)], ["doc_id", "anchor"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, anchor bigint")


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one positions of each run of True."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], marks, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def earlier_windows(
    sources: list[tuple[int, np.ndarray, np.ndarray]], suspects: list[tuple[int, np.ndarray, np.ndarray]], window: int
) -> list[np.ndarray]:
    """For each suspect, which of its marked windows occur in a source with a smaller id.

    Both lists hold a document's id, its words' hashes and marks of the windows in question;
    only marked parts are indexed and searched. All searches take a step at a time together.
    Each looks backward from the end of a window. Where the words no longer occur, no window
    that holds them can match, so the next one tried starts after that place. A whole
    window's occurrence is followed to the right.
    """
    found = [np.zeros(len(marks), bool) for _, _, marks in suspects]
    parts, owner = [], []
    for doc, words, marks in sources:
        for first, end in zip(*_runs(marks)):
            parts.append(words[first : end + window - 1])
            owner.append(np.full(end - first + window, doc))
    lanes = [
        (k, at, words[at : min(at + _STRETCH, end) + window - 1])
        for k, (_, words, marks) in enumerate(suspects)
        for first, end in zip(*_runs(marks))
        for at in range(first, end, _STRETCH)
    ]
    if not parts or not lanes:
        return found
    known, numbers = np.unique(np.concatenate(parts), return_inverse=True)
    joined = np.ones(len(numbers) + len(parts), np.int64)  # 1 ends each part
    lengths = np.array([len(p) for p in parts])
    joined[np.arange(len(numbers)) + np.repeat(np.arange(len(parts)), lengths)] = numbers + 2
    owner = np.concatenate(owner)
    index = FmIndex(joined, window)
    least = np.minimum.reduceat(owner[index.order], np.flatnonzero(np.diff(index.kind[index.order], prepend=0)))
    earliest = least[index.kind - 1]  # smallest id among the documents with the words that start here

    words = np.concatenate([w for _, _, w in lanes])
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    asked = np.where(known[place] == words, place + 2, 0)
    size = np.array([len(w) for _, _, w in lanes])
    offset, lane = np.cumsum(size) - size, np.arange(len(lanes))
    end = np.full(len(lanes), window)
    at, low, high = end.copy(), np.zeros(len(lanes), np.int64), np.full(len(lanes), len(joined))
    while len(lane):
        word = asked[offset + at - 1]
        low, high = index.extend(word, low, high)
        at = at - 1
        gone = (word == 0) | (low >= high)
        whole = ~gone & (end - at == window)
        end = np.where(gone, at + 1 + window, end)
        for k in np.flatnonzero(whole).tolist():
            suspect, first, _ = lanes[lane[k]]
            start, spot = int(at[k]), int(index.order[low[k]])
            mine = asked[offset[k] + start + window : offset[k] + size[k]]
            theirs = joined[spot + window : spot + window + len(mine)]
            apart = np.flatnonzero(mine[: len(theirs)] != theirs)
            more = int(apart[0]) if len(apart) else len(theirs)
            mine = slice(first + start, first + start + more + 1)
            found[suspect][mine] |= earliest[spot : spot + more + 1] < suspects[suspect][0]
            end[k] = start + window + more + 1
        again = gone | whole
        at = np.where(again, end, at)
        low, high = np.where(again, 0, low), np.where(again, len(joined), high)
        going = end <= size
        if not going.all():
            lane, offset, size, end, at, low, high = (x[going] for x in (lane, offset, size, end, at, low, high))
    return found


def _parts(documents: int) -> Column:
    """How many parts a group of texts needs to hold about ``documents`` and SHARD_CHARS characters each."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / documents, F.sum("chars") / SHARD_CHARS)).cast("int")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, first_word, end_word``: runs of words that an earlier document has too.

    Runs of one document may overlap. Documents without an id take no part.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marked = materialize(anchors(docs, window), "substring_dedup")
    first = marked.groupBy("anchor").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where(
        "source < last"
    )
    hits = marked.join(first, "anchor").where("source < doc_id")
    hits = materialize(hits.select("doc_id", "source", "anchor"), "substring_dedup")
    sources = hits.groupBy("source").agg(F.collect_set("anchor").alias("anchors"))
    sizes = docs.groupBy("doc_id").agg(F.sum(F.length("text")).alias("chars"))
    sizes = materialize(sizes.join(hits.select("doc_id").union(hits.select("source")).distinct(), "doc_id"), "substring_dedup")
    own_sizes = hits.select(F.col("source").alias("doc_id")).distinct().join(sizes, "doc_id")
    shards = own_sizes.agg(_parts(SHARD_SOURCES)).first()[0] or 1
    shard = lambda c: F.pmod(F.xxhash64(c), F.lit(shards))
    suspects = hits.groupBy("doc_id", shard("source").alias("shard")).agg(F.collect_set("anchor").alias("anchors"))
    # A shard whose sources very many documents repeat is copied, and its suspects are split.
    dealt = hits.select("doc_id", shard("source").alias("shard")).distinct().join(sizes, "doc_id")
    copies = dealt.groupBy("shard").agg(_parts(SHARD_SUSPECTS).alias("copies"))
    copies = materialize(copies, "substring_dedup")
    asked = suspects.join(copies, "shard").select(
        "doc_id", "shard", F.pmod(F.xxhash64("doc_id"), F.col("copies")).cast("int").alias("copy"), "anchors",
        F.lit(False).alias("is_source"),
    )
    indexed = sources.select(F.col("source").alias("doc_id"), shard("source").alias("shard"), "anchors").join(
        copies, "shard"
    ).select(
        "doc_id", "shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), "anchors",
        F.lit(True).alias("is_source"),
    )
    routed = docs.join(asked.union(indexed), "doc_id")

    def run(group: pa.Table) -> pa.Table:
        sources, suspects = [], []
        for doc, words, wanted, is_source in zip(
            group.column("doc_id").to_pylist(), word_hashes(group.column("text").to_pylist()),
            group.column("anchors"), group.column("is_source").to_pylist(),
        ):
            wanted = wanted.values.to_numpy().view(np.uint64)
            (sources if is_source else suspects).append((doc, words, np.isin(window_anchors(words, window), wanted)))
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 5]
        for (doc, words, marks), found in zip(suspects, earlier_windows(sources, suspects, window)):
            first, end = _runs(found)
            left = np.flatnonzero(marks & ~found)
            hashes = run_hashes(words, window)[left].view(np.int64)
            out.append((np.full(len(first), doc), first, end + window - 1, np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)))
            out.append((np.full(len(left), doc), left, left + window, hashes, np.ones(len(left), np.int64)))
        doc, first, end, hashes, is_open = (np.concatenate(column).astype(np.int64) for column in zip(*out))
        return pa.table({"doc_id": doc, "first_word": first, "end_word": end, "open": pa.array(hashes, mask=is_open == 0)})

    found = routed.groupBy("shard", "copy").applyInArrow(
        run, "doc_id bigint, first_word bigint, end_word bigint, open bigint"
    )
    found = materialize(found, "substring_dedup")
    # What is left: windows whose anchor has an earlier source, but which that source lacks.
    left = found.where("open is not null")
    earliest = left.groupBy("open").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where(
        "earliest < latest"
    )
    late = left.join(earliest, "open").where("earliest < doc_id")
    columns = ["doc_id", "first_word", "end_word"]
    return found.where("open is null").select(columns).union(late.select(columns))


def without_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``document`` (the row as it was), ``n_words``, ``n_removed`` and ``kept`` of every document.

    ``kept`` is the whole text where nothing goes; otherwise the words left, joined by single
    spaces. A null text has no words and stays null. Windows are judged on the input, not on
    what is left of other documents.
    """
    runs = repeated_passages(docs, window).groupBy("doc_id").agg(
        F.collect_set(F.struct("first_word", "end_word")).alias("runs")
    )
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    joined = docs.select("doc_id", "text", document).join(runs, "doc_id", "left").drop("doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                text = text.as_py()
                words = words_of(text)
                counts.append(len(words))
                if not runs.is_valid:
                    kept.append(text)
                    removed.append(0)
                    continue
                change = np.zeros(len(words) + 1, np.int64)
                for r in runs.as_py():
                    change[r["first_word"]] += 1
                    change[r["end_word"]] -= 1
                stays = np.cumsum(change[:-1]) == 0
                kept.append(" ".join([w for w, s in zip(words, stays.tolist()) if s]))
                removed.append(len(words) - int(stays.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["document", "n_words", "n_removed", "kept"],
            )

    kind = joined.schema["document"].dataType.simpleString()
    return joined.mapInArrow(run, f"document {kind}, n_words bigint, n_removed bigint, kept string")


def cut_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents that lose all words go."""
    cut = without_passages(docs, window).where("n_removed < n_words or n_words = 0")
    own = lambda c: F.col("document").getField(c)
    length = F.when(F.col("n_removed") > 0, F.length("kept").cast("bigint"))
    return cut.select(*[
        (F.col("kept") if c == "text" else length.otherwise(own(c)) if c == "n_chars" else own(c)).alias(c)
        for c in docs.columns
    ])


def repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = F.array_join(F.regexp_extract_all("kept", F.lit(r"([^\x20\x09-\x0D]+)"), 1), " ")
    return without_passages(docs).select(
        "document.doc_id", "n_words", "n_removed", F.sha2(F.coalesce(kept, F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
