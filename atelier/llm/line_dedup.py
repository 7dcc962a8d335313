"""Lines that many documents have, such as menus and notices, dropped from all of them.

Every line becomes a 64-bit hash of its key (trimmed, lower case). The hashes that documents
share are dealt to shards. Each shard is a minimal perfect hash function over its hashes: it
numbers them without gaps, and two plain arrays hold the fingerprint and the number of
documents at each number. The hashes of the documents' lines are then looked up in those
arrays in passing, batch after batch, without a join or a sort of the lines themselves. A
shard's arrays go to several tasks, so a line that most documents have does not fill one task.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.text import read_table
from atelier.session import materialize

SPACES = b" \t\n\x0b\x0c\r"
LEAST_DOCUMENTS = 10
LEAST_CHARS = 1
# Hashes in the arrays of one shard, and tasks that look lines up in each shard.
SHARD_LINES = 1 << 20
SHARD_TASKS = 32
_SLOTS_PER_LINE = 2


def line_hashes(lines: list[bytes], least_chars: int = LEAST_CHARS) -> list[int | None]:
    """The hash of each line's key, as a signed 64-bit number; None for keys below ``least_chars``.

    Lines are UTF-8, in which lower-casing and stripping bytes touches ASCII characters only.
    """
    found = []
    for key in (line.strip(SPACES).lower() for line in lines):
        # A code point has at most four bytes, so most keys need no decoding to be long enough.
        if len(key) < 4 * least_chars and len(key.decode("utf-8", "replace")) < least_chars:
            found.append(None)
        else:
            digest = xxhash.xxh3_64_intdigest(key)
            found.append(digest - (1 << 64) if digest >> 63 else digest)
    return found


def _texts(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """The lines of each text of a batch as UTF-8; one empty line for null."""
    for text in batch.column("text").cast(pa.binary()):
        yield (text.as_py() or b"").split(b"\n")


class LineIndex:
    """Counts of distinct 64-bit hashes, found through a minimal perfect hash function.

    Each level is a bit array in which a hash that met no other holds a set bit; those that met
    others go on to the next level. A hash's number is the count of set bits before its own. The
    fingerprint at that number is the hash itself, so a hash outside the index is never mistaken.
    """

    def __init__(self, bits: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray):
        self.bits, self.starts, self.fingerprints, self.counts = bits, starts, fingerprints, counts
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))

    @classmethod
    def build(cls, hashes: np.ndarray, counts: np.ndarray) -> LineIndex:
        left, levels, starts = hashes.view(np.uint64), [], [0]
        while len(left):
            size = -(-_SLOTS_PER_LINE * len(left) // 64) * 64
            slot = cls._slots(left, len(levels), size)
            alone = np.bincount(slot, minlength=size) == 1
            levels.append(alone)
            starts.append(starts[-1] + size)
            left = left[~alone[slot]]
        packed = np.packbits(np.concatenate([np.zeros(0, bool), *levels]), bitorder="little").view(np.uint64)
        empty = np.zeros(len(hashes), np.int64)
        index = cls(packed, np.array(starts), empty, empty.copy())
        order = index._numbers(hashes)
        index.fingerprints[order], index.counts[order] = hashes, counts
        return index

    @staticmethod
    def _slots(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)  # the golden ratio in 64 bits
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash; any number for a hash that is not in the index, or -1."""
        hashes, found = hashes.view(np.uint64), np.full(len(hashes), -1)
        for level, (start, end) in enumerate(pairwise(self.starts.tolist())):
            open_ = np.flatnonzero(found < 0)
            slot = start + self._slots(hashes[open_], level, end - start)
            word, bit = self.bits[slot >> 6], np.uint64(1) << (slot & 63).astype(np.uint64)
            hit = (word & bit) != 0
            rank = self.before[slot >> 6] + np.bitwise_count(word & (bit - np.uint64(1)))
            found[open_[hit]] = rank[hit]
        return found

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """The count of each hash, 0 for those that are not in the index."""
        number = self._numbers(hashes)
        known = number >= 0
        known[known] = self.fingerprints[number[known]] == hashes[known]
        return np.where(known, self.counts[np.where(known, number, 0)] if len(self.counts) else 0, 0)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, bits=self.bits, starts=self.starts, fingerprints=self.fingerprints, counts=self.counts)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LineIndex:
        return cls(**np.load(io.BytesIO(data)))


def _document_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """A row for each distinct line of each document: ``key`` of the document and ``line`` hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [list({h for h in line_hashes(t, least_chars) if h is not None}) for t in _texts(batch)]
            sizes = np.fromiter(map(len, lines), np.int64, len(lines))
            keys = np.repeat(batch.column("key").to_numpy(), sizes)
            flat = np.fromiter((h for row in lines for h in row), np.int64, sizes.sum())
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(flat)], ["key", "line"])

    return docs.mapInArrow(run, "key bigint, line bigint")


def _indexes(shared: DataFrame) -> DataFrame:
    """One row per ``shard`` of the counted lines, with the bytes of its index."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        index = LineIndex.build(table.column("line").to_numpy(), table.column("documents").to_numpy())
        yield pa.RecordBatch.from_pydict({"shard": table.column("shard")[:1].combine_chunks(), "index": [index.to_bytes()]})

    return shared.groupBy("shard").applyInArrow(build, "shard int, index binary")


def common_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per ``key`` of ``docs`` (columns ``key``, ``text``), the hashes of its lines that many documents have.

    Documents without such lines have no row.
    """
    lines = materialize(_document_lines(docs, least_chars), "line_dedup")
    counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
    shared = materialize(counts.where("documents > 1"), "line_dedup")  # all others occur once
    shards = shared.count() // SHARD_LINES + 1
    shard, task = F.pmod("line", F.lit(shards)).cast("int"), F.pmod(F.hash("key"), F.lit(SHARD_TASKS))
    indexes = materialize(_indexes(shared.withColumn("shard", shard)), "line_dedup")
    tasks = F.explode(F.sequence(F.lit(0), F.lit(SHARD_TASKS - 1)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex.build(np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            keys, hashes = (batch.column(c).fill_null(0).to_numpy() for c in ("key", "line"))
            arrivals = np.flatnonzero(batch.column("index").is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in pairwise([0, *arrivals, len(keys)]):
                if start in arrivals:
                    index = LineIndex.from_bytes(batch.column("index")[start].as_py())
                    start += 1
                many = index.count(hashes[start:end]) >= least_documents
                yield pa.RecordBatch.from_arrays([pa.array(keys[start:end][many]), pa.array(hashes[start:end][many])], ["key", "line"])

    dealt = (
        lines.select("key", "line", shard.alias("shard"), task.alias("task"))
        .unionByName(indexes.withColumn("task", tasks), allowMissingColumns=True)
        .repartition("shard", "task")
        .sortWithinPartitions("shard", "task", F.col("index").isNull())  # a shard's index comes before its lines
    )
    found = dealt.select("key", "line", "index").mapInArrow(look_up, "key bigint, line bigint")
    return found.groupBy("key").agg(F.collect_set("line").alias("common"))


def drop_common_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS
) -> DataFrame:
    """``doc_id`` and ``text`` of every document without the lines that many documents have.

    Also gives ``n_lines``, the lines before dropping, and ``n_dropped``. Two lines are the same if they
    are equal without outer spaces and regardless of the case of A-Z. One found in at least
    ``least_documents`` documents goes from all of them, every time it occurs; keys shorter than
    ``least_chars`` code points stay. A null or empty text is one empty line, and so is what is left
    of a text that loses every line. Rows that repeat an id count as documents of their own.
    """
    # A row without an id goes by its text: which lines are common does not depend on the document.
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    keyed = docs.select("doc_id", "text", key.alias("key"))
    common = common_lines(keyed.select("key", "text"), least_documents, least_chars)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, dropped = [], [], []
            for lines, many in zip(_texts(batch), batch.column("common")):
                many = set(many.as_py() or ())
                kept = [x for x, h in zip(lines, line_hashes(lines, least_chars)) if h not in many] if many else lines
                texts.append(b"\n".join(kept))
                sizes.append(len(lines))
                dropped.append(len(lines) - len(kept))
            columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(sizes), pa.array(dropped)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        keyed.join(common, "key", "left")
        .select("doc_id", "text", "common")
        .mapInArrow(cut, f"doc_id {id_type}, text string, n_lines bigint, n_dropped bigint")
    )


def documents_without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document under ``root``."""
    found = drop_common_lines(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
