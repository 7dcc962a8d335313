"""Language of a text by a string kernel and one-versus-rest kernel ridge regression.

Two texts are alike by the share of character n-grams of one to three letters that occur in
both, however often (a blended-spectrum presence kernel). The kernel is approximated from
landmark texts (Nyström), a ridge regression per language is fitted on a bounded sample, and
batches of documents are scored by matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.text import read_table
from atelier.session import materialize

UNDETERMINED = "und"
# The fit uses about this many documents of each language, drawn by hashed id, or all if there are fewer.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
SUM_TASKS = 8
RIDGE = 1e-3
_SLOTS = 1 << 13
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_MIX = [np.uint32(m) for m in (2654435761, 2246822519, 3266489917)]
_BATCH = 256


def ngram_slots(text: str | None) -> np.ndarray:
    """Hashed slots of the n-grams that occur in a whole text; none if it has no letters."""
    letters = _NOT_LETTERS.sub(" ", text).strip() if text else ""
    if not letters.replace(" ", "").isalpha():  # fractions and Roman or circled numerals pass the pattern
        letters = " ".join("".join(c if c.isalpha() else " " for c in letters).split())
    letters = letters.lower()
    if not letters:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    present = np.zeros(_SLOTS, bool)
    gram = np.zeros(len(codes), np.uint32)
    for n, mix in enumerate(_MIX):
        gram = (gram[: len(codes) - n] + codes[n:]) * mix
        present[(gram ^ (gram >> np.uint32(15))) >> np.uint32(3) & np.uint32(_SLOTS - 1)] = True
    return np.flatnonzero(present)


def presence(slots: list[np.ndarray]) -> np.ndarray:
    """A row per text of unit length: the product of two rows is their kernel."""
    rows = np.zeros((len(slots), _SLOTS), np.float32)
    for row, own in zip(rows, slots):
        if len(own):
            row[own] = 1 / np.sqrt(len(own))
    return rows


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # a row per slot, a column per language
    offset: np.ndarray


def training_sample(docs: DataFrame, allowed: Column) -> DataFrame:
    """``order``, ``lang`` and n-gram ``slots`` of a bounded sample of the labelled documents ``allowed``.

    Each language's count sets the share of it that is drawn, so no task orders a language. Texts
    are reduced to slots where they lie; those without letters are left out.
    """
    order = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 40))
    labelled = docs.where(allowed & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = labelled.groupBy("lang").count().collect()  # a row per language
    # A map in the plan, since a join would shuffle whole texts by their language.
    below = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], (SAMPLE_PER_LANGUAGE << 40) // row["count"])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [ngram_slots(t.as_py()).astype(np.int16) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("order"), batch.column("lang"), pa.array([s.tobytes() for s in slots], pa.binary())],
                ["order", "lang", "slots"],
            )

    drawn = F.col("order") < F.try_element_at(below, F.col("lang")) if sizes else F.lit(False)
    sample = labelled.select(order.alias("order"), "lang", "text").where(drawn)
    return sample.mapInArrow(run, "order bigint, lang string, slots binary").where("length(slots) > 0")


def _rows(slots: pa.Array) -> np.ndarray:
    return presence([np.frombuffer(s, np.int16).astype(np.int64) for s in slots.to_pylist()])


def fit(sample: DataFrame) -> Model | None:
    """Fit a regression per language to the texts of ``training_sample``; None if there are none.

    The regressions need the texts only in sums: products of features, and features by language.
    Tasks add these up, so the driver holds the landmarks and a row per language, not the sample.
    The landmark step is linear in a text's row, so landmarks and regression weights multiply
    into one matrix, and scoring needs a single product.
    """
    sample = materialize(sample, "language_id")
    first = sample.orderBy("order", "lang", "slots").limit(LANDMARKS).toArrow()
    if not first.num_rows:
        return None
    marks = first.column("slots").combine_chunks()
    landmarks = _rows(marks)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    sound = values > 1e-6 * values.max()
    root = vectors[:, sound] / np.sqrt(values[sound])
    size = root.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _rows(marks)
        products, by_language = np.zeros((size, size)), {}
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                features = (_rows(part.column("slots")) @ known.T).astype(np.float64) @ root
                products += features.T @ features
                for name, row in zip(part.column("lang").to_pylist(), features):
                    by_language.setdefault(name, np.zeros(size + 1))[:] += (*row, 1.0)
        names = [None, *by_language]
        sums = [products.tobytes(), *(v.tobytes() for v in by_language.values())]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sums, pa.binary())], ["lang", "sums"])

    products, by_language = np.zeros((size, size)), {}
    for row in sample.repartition(SUM_TASKS, "order").mapInArrow(add_up, "lang string, sums binary").toLocalIterator():
        found = np.frombuffer(row["sums"])
        if row["lang"] is None:
            products += found.reshape(size, size)
        else:
            by_language[row["lang"]] = by_language.get(row["lang"], 0) + found
    names = sorted(by_language)
    own = np.array([by_language[n] for n in names])
    total = own.sum(axis=0)
    count, mean = total[-1], total[:-1] / total[-1]
    offset = 2 * own[:, -1] / count - 1  # targets are 1 for the language and -1 for others
    centred = products - count * np.outer(mean, mean)
    answers = (2 * own[:, :-1] - total[:-1]).T - count * np.outer(mean, offset)
    beta = np.linalg.solve(centred + RIDGE * count * np.eye(size), answers)
    return Model(names, (landmarks.T @ (root @ beta)).astype(np.float32), offset - mean @ beta)


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score`` from each whole text.

    The score is the regression's answer for the language, put on a scale from 0 to 1. A text
    that is null or has no letters is ``und`` with score 0, as is every text without a model.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                slots = [ngram_slots(t.as_py()) for t in part.column("text")]
                names, scores = [UNDETERMINED] * len(slots), np.zeros(len(slots))
                if model:
                    answers = presence(slots) @ model.weights + model.offset
                    best = answers.argmax(axis=1)
                    known = np.array([len(s) > 0 for s in slots])
                    scores = np.where(known, np.clip((answers.max(axis=1) + 1) / 2, 0, 1), 0.0)
                    names = [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned without the quarter held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict(docs, fit(training_sample(docs, ~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
