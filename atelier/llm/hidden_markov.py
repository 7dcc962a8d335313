"""Exact text likelihoods under a hidden Markov language model trained on the corpus.

A latent state follows each word and ends the text with an end mark. A state emits a class of
words and the class emits the word: the most frequent words are classes of their own, others
share a class by their last letters. The word's share of its class comes from counts over the
whole training text, so the vocabulary can grow with the corpus while the states' tables stay
small. Baum-Welch rounds add up expected counts over all partitions of the training text.

The corpus is read once into groups of documents, each with a dictionary of its own words.
Only the dictionaries meet the corpus-wide counts, never a row per word of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.text import lower_ascii, read_table, text_groups, words_of
from atelier.session import checkpoint_root, materialize

STATES = 8
ROUNDS = 3
# The end mark, the most frequent words, and classes by the last three characters.
FREQUENT, ENDINGS = 1000, 1000
CLASSES = 1 + FREQUENT + ENDINGS
END = "\n"  # no word holds a line end, so the mark is never confused with one
GROUP_CHARS = 16_000_000
# Training reads texts in stretches of this many tokens; scoring reads them whole.
STRETCH = 256
# The first guess of the states comes from about this many training texts, drawn by hashed id.
SEED_TEXTS = 2000


class Model(NamedTuple):
    start: np.ndarray  # state
    move: np.ndarray  # state, next state
    emit: np.ndarray  # class, state


def _grouped(docs: DataFrame) -> DataFrame:
    """Texts as positions in their group's dictionary, and the dictionaries, in one table.

    Document rows have ``doc_id, held_out, tokens``; dictionary rows have ``word, at`` and ``n``,
    the word's count in the group's training texts. ``block`` names the group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for k, table in enumerate(text_groups(batches, GROUP_CHARS)):
            block = (part << 32) + k
            places: dict[str, int] = {END: 0}
            tokens, training = [], []
            held_out = table.column("held_out").to_pylist()
            for text, held in zip(table.column("text"), held_out):
                words = words_of(lower_ascii(text.as_py() or ""))
                own = np.fromiter((places.setdefault(w, len(places)) for w in words), np.int32, len(words))
                own = np.append(own, np.int32(0))
                tokens.append(_packed(own))
                if not held:
                    training.append(own)
            n = np.bincount(np.concatenate(training), minlength=len(places)) if training else np.zeros(len(places), int)
            yield _rows(block, doc_id=table.column("doc_id").combine_chunks(), held_out=table.column("held_out").combine_chunks(), tokens=pa.array(tokens, pa.binary()))
            words = list(places)
            for s in range(0, len(words), 1 << 17):
                part_of = slice(s, s + (1 << 17))
                yield _rows(
                    block, word=pa.array(words[part_of]), at=pa.array(np.arange(len(words))[part_of], pa.int32()), n=pa.array(n[part_of], pa.int64())
                )

    return docs.mapInArrow(run, ", ".join(f"{f.name} {_SQL[str(f.type)]}" for f in _GROUPED))


def _packed(places: np.ndarray) -> bytes:
    """Places as one run of bytes for each of their four bytes, which compresses well."""
    return places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<i4").ravel()


_GROUPED = pa.schema(
    {"block": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "tokens": pa.binary(), "word": pa.string(), "at": pa.int32(), "n": pa.int64()}
)
_SQL = {"int64": "bigint", "bool": "boolean", "binary": "binary", "string": "string", "int32": "int"}


def _rows(block: int, **columns: pa.Array) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(rows, block), pa.int64()) if f.name == "block" else columns.get(f.name, pa.nulls(rows, f.type)) for f in _GROUPED],
        schema=_GROUPED,
    )


def _word_classes(words: DataFrame) -> Column:
    """Class of each row of ``word, c``: the end mark, a frequent word's own, or one by ending."""
    frequent = words.where((F.col("c") > 0) & (F.col("word") != END)).orderBy(F.desc("c"), "word").limit(FREQUENT).collect()
    ending = 1 + FREQUENT + F.pmod(F.crc32(F.right("word", F.lit(3)).cast("binary")), F.lit(ENDINGS))
    own = F.create_map(*[F.lit(x) for pair in [(END, 0), *((r["word"], k) for k, r in enumerate(frequent, 1))] for x in pair])
    return F.coalesce(F.try_element_at(own, F.col("word")), ending).cast("int")


def encode(docs: DataFrame) -> DataFrame:
    """Each document as classes, with what its score takes from counts alone.

    ``docs`` has ``doc_id, text, held_out``. Returns ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score``, ``inner_score`` (log10 of each word's share of its class) and
    ``classes``. Words never seen in training count as one more word of their class.
    """
    grouped = materialize(_grouped(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "held_out")), "hidden_markov")
    entries = grouped.where("word is not null").select("block", "word", "at", "n")
    words = materialize(entries.groupBy("word").agg(F.sum("n").alias("c")), "hidden_markov")
    words = words.withColumn("class", _word_classes(words))
    sums = words.where("c > 0").groupBy("class").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect()
    total, distinct = sum(r["c"] for r in sums), sum(r["v"] for r in sums)
    size = np.zeros(CLASSES)
    kinds = np.zeros(CLASSES)
    for r in sums:
        size[r["class"]], kinds[r["class"]] = r["c"], r["v"]
    looked_up = entries.join(words, "word").select(F.col("block").alias("of_block"), "at", "c", "class")

    def run(texts: pa.Table, entries: pa.Table) -> pa.Table:
        at = entries.column("at").to_numpy()
        c, kind = np.zeros(len(at), np.int64), np.zeros(len(at), np.uint16)
        c[at], kind[at] = entries.column("c").to_numpy(), entries.column("class").to_numpy()
        base = np.log10((c + 0.5) / (total + 0.5 * (distinct + 1)))
        # A class that is one known word gives it all its weight.
        inner = np.where((kind <= FREQUENT) & (c > 0), 0.0, np.log10((c + 0.5) / (size[kind] + 0.5 * (kinds[kind] + 1))))
        own = [_unpacked(t.as_py()) for t in texts.column("tokens")]
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "held_out": texts.column("held_out"),
                "n_tokens": pa.array(map(len, own), pa.int64()),
                "n_known": pa.array([int((c[t] > 0).sum()) for t in own], pa.int64()),
                "train_tokens": pa.array([total] * len(own), pa.int64()),
                "base_score": pa.array([float(base[t].sum()) for t in own], pa.float64()),
                "inner_score": pa.array([float(inner[t].sum()) for t in own], pa.float64()),
                "classes": pa.array([kind[t].tobytes() for t in own], pa.binary()),
            }
        )

    texts = grouped.where("tokens is not null").select("block", "doc_id", "held_out", "tokens")
    return texts.groupBy("block").cogroup(looked_up.groupBy("of_block")).applyInArrow(
        run,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, inner_score double, classes binary",
    )


def first_guess(encoded: DataFrame, states: int) -> Model:
    """States that start from groups of texts with like words, found in a bounded sample."""
    training = encoded.where(~F.col("held_out"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("states")), F.lit(1 << 40))
    few = training.where(draw < (SEED_TEXTS << 40) // max(training.count(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.frombuffer(t.as_py(), np.uint16), return_counts=True) for t in batch.column("classes")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([f[k].astype(np.int64) for f in found], pa.list_(pa.int64())) for k in (0, 1))],
                ["doc_id", "class", "n"],
            )

    # At most CLASSES counts for each text, however long it is.
    counted = few.select("doc_id", "classes").mapInArrow(run, "doc_id bigint, class array<bigint>, n array<bigint>")
    rows = sorted(counted.collect(), key=str)
    counts = np.zeros((max(len(rows), 1), CLASSES))
    for row, r in zip(counts, rows):
        row[r["class"]] = r["n"]
    overall = counts.sum(axis=0) + 0.1
    overall /= overall.sum()
    # Each further seed is the text that the seeds so far explain worst, among longer texts.
    lengths = counts.sum(axis=1)
    smooth = lambda c: (c + 50 * overall) / (c.sum(axis=-1, keepdims=True) + 50)
    emit = [smooth(counts[lengths.argmax()])]
    usable = lengths >= min(100, np.median(lengths))
    while len(emit) < states:
        gain = (counts * np.log(smooth(counts))).sum(axis=1) - np.max(counts @ np.log(np.array(emit)).T, axis=1)
        emit.append(smooth(counts[np.where(usable, gain, -np.inf).argmax()]))
    emit, share = np.array(emit), np.full(states, 1 / states)
    for _ in range(12):
        fit = counts @ np.log(emit).T + np.log(share)
        fit = np.exp(fit - fit.max(axis=1, keepdims=True))
        fit /= fit.sum(axis=1, keepdims=True)
        share = (fit.sum(axis=0) + 1) / (len(counts) + states)
        emit = smooth(fit.T @ counts)
    move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return Model(share, move / move.sum(axis=1, keepdims=True), emit.T.copy())


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over short sequences, all sequences a step at a time."""
    texts = sorted((t for t in texts if len(t)), key=len, reverse=True)
    states = len(model.start)
    starts, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states))
    if not texts:
        return starts, moves, emits
    lengths = np.array([len(t) for t in texts])
    steps = lengths[0]
    alive = (lengths[:, None] > np.arange(steps)).sum(axis=0)
    seen = np.zeros((steps, len(texts)), np.uint16)
    for k, t in enumerate(texts):
        seen[: len(t), k] = t
    ahead = np.zeros((steps, len(texts), states))
    weight = np.ones((steps, len(texts)))
    state = np.broadcast_to(model.start, (len(texts), states))
    for t in range(steps):
        n = alive[t]
        state = (state[:n] @ model.move if t else state) * model.emit[seen[t, :n]]
        weight[t, :n] = state.sum(axis=1)
        state /= weight[t, :n, None]
        ahead[t, :n] = state
    behind = np.ones((len(texts), states))
    for t in range(steps - 1, -1, -1):
        n = alive[t]
        both = ahead[t, :n] * behind[:n]
        both /= both.sum(axis=1, keepdims=True)
        for s in range(states):
            emits[:, s] += np.bincount(seen[t, :n], both[:, s], CLASSES) if n > CLASSES else 0
        if n <= CLASSES:
            np.add.at(emits, seen[t, :n], both)
        if t:
            next_ = model.emit[seen[t, :n]] * behind[:n] / weight[t, :n, None]
            moves += model.move * (ahead[t - 1, :n].T @ next_)
            behind[:n] = next_ @ model.move.T
        else:
            starts += both.sum(axis=0)
    return starts, moves, emits


def improve(model: Model, encoded: DataFrame) -> Model:
    """One Baum-Welch round over all training texts."""
    states = len(model.start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + states + CLASSES, states))
        held, size = [], 0
        for batch in batches:
            for row in batch.column("classes"):
                own = np.frombuffer(row.as_py(), np.uint16)
                held.extend(own[s : s + STRETCH] for s in range(0, len(own), STRETCH))
                size += len(own)
                if size >= STRETCH * 2048:
                    sums += np.vstack(expected_counts(model, held))
                    held, size = [], 0
        sums += np.vstack(expected_counts(model, held))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size), pa.int64()), pa.array(sums.ravel())], ["at", "n"])

    found = encoded.where(~F.col("held_out")).select("classes").mapInArrow(run, "at bigint, n double")
    sums = np.zeros((1 + states + CLASSES) * states)
    for r in found.groupBy("at").agg(F.sum("n").alias("n")).collect():
        sums[r["at"]] = r["n"]
    start, move, emit = np.split(sums.reshape(-1, states), [1, 1 + states])
    overall = emit.sum(axis=1, keepdims=True) + 0.5
    emit = emit + 20 * overall / overall.sum()
    move = move + 0.1
    return Model((start[0] + 1) / (start[0] + 1).sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def log10_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each whole class sequence, by the scaled forward recursion."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    lengths = np.array([len(texts[k]) for k in order])
    starts = np.cumsum(lengths) - lengths
    joined = np.concatenate([texts[k] for k in order]) if order else np.zeros(0, np.uint16)
    scores = np.zeros(len(texts))
    state = np.broadcast_to(model.start, (len(texts), len(model.start)))
    n = len(texts)
    for t in range(lengths[0] if n else 0):
        while lengths[n - 1] <= t:
            n -= 1
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[joined[starts[:n] + t]]
        weight = state.sum(axis=1)
        state /= weight[:, None]
        scores[:n] += np.log10(weight)
    out = np.empty(len(texts))
    out[order] = scores
    return out


def score_texts(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Score every whole text under a model learned from those not ``held_out``.

    ``docs`` has ``doc_id, text, held_out``. Words are lower-cased (A-Z only) and every text
    ends with an end mark that counts as a token, so a null or empty text is one token.
    ``score`` is the model's log10 probability; ``base_score`` that of a smoothed word
    frequency model over the same tokens. Without training texts the tables are uniform.
    """
    checkpoint_root(docs.sparkSession)  # without a folder, every round of training would encode all texts again
    encoded = materialize(encode(docs), "hidden_markov")
    model = first_guess(encoded, states)
    for _ in range(rounds):
        model = improve(model, encoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(t.as_py(), np.uint16) for t in batch.column("classes")]
            scores = log10_likelihoods(model, texts) + batch.column("inner_score").to_numpy()
            names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(scores)], [*names, "score"])

    return encoded.mapInArrow(
        run,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document under a model that a fifth of the documents is kept from."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")))
