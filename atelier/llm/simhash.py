"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A document's fingerprint is the bitwise majority of the hashes of its word shingles, so
small edits flip few bits. Fingerprints at most ``max_bits`` apart are linked, and each
document gets the smallest id it can reach over such links.

The pairs come from self-joins of binary tries. With at most k differing bits, one of
k + 1 blocks of the fingerprint is equal in both, so every block in turn moves to the
front and shards the fingerprints. In a shard, sorted fingerprints are the leaves of a
trie whose nodes are ranges. Pairs of nodes go down together, one bit a level; their
differing bits add up, and a pair beyond the budget is dropped with all that is below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.components import connected_components
from atelier.llm.text import read_table, text_groups
from atelier.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
# A fingerprint of more than this share of all documents is a hot one; there are fewer than as many.
HOT_FINGERPRINTS = 1000
HASH_SEED = 42
_BITS = 64
# Pairs of trie nodes expanded at once; more wait on a stack, which bounds memory.
_FRONT = 1 << 20
# Bytes of text and shingles worked on at once; a longer text is read whole, its shingles in turns.
_CHARS_AT_ONCE, _SHINGLES_AT_ONCE = 1 << 22, 1 << 17

# The five primes of XXH64.
_PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
)
_BLANK = ord(" ")
# Every byte of UTF-8 text with A-Z in lower case and blanks and line ends alike.
_FOLDED = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")), np.uint8)
# The eight bits of every byte as the eight bytes of a number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).reshape(-1)


def _short_hashes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """XXH64 of the ``size`` bytes from each start on, for sizes below 32; ``data`` has 8 bytes more."""

    def turned(x: np.ndarray, by: int) -> np.ndarray:
        return (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    found, at = np.full(len(starts), HASH_SEED + size, np.uint64) + _PRIMES[4], 0
    while size - at >= 8:
        found ^= turned(lanes[starts + at] * _PRIMES[1], 31) * _PRIMES[0]
        found = turned(found, 27) * _PRIMES[0] + _PRIMES[3]
        at += 8
    if size - at >= 4:
        found ^= (lanes[starts + at] & np.uint64(0xFFFFFFFF)) * _PRIMES[0]
        found = turned(found, 23) * _PRIMES[1] + _PRIMES[2]
        at += 4
    for at in range(at, size):
        found = turned(found ^ data[starts + at] * _PRIMES[4], 11) * _PRIMES[0]
    found = (found ^ found >> np.uint64(33)) * _PRIMES[1]
    found = (found ^ found >> np.uint64(29)) * _PRIMES[2]
    return found ^ found >> np.uint64(32)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of each stretch of ``data``. Stretches of the same length below 32 bytes are hashed at once."""
    sizes = np.minimum(ends - starts, 32).astype(np.uint8)
    order = np.argsort(sizes, kind="stable")
    cuts = np.searchsorted(sizes[order], np.arange(34))
    found = np.empty(len(starts), np.uint64)
    for size in range(1, 32):
        rows = order[cuts[size] : cuts[size + 1]]
        if len(rows):
            found[rows] = _short_hashes(data, starts[rows], size)
    whole, digest = memoryview(data), xxhash.xxh64_intdigest
    for row in order[cuts[32] :].tolist():
        found[row] = digest(whole[starts[row] : ends[row]], HASH_SEED)
    return found


def _bit_counts(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each run of hashes, given by its first one, how many set each of the 64 bits."""
    # Eight counters of a byte each share one number, so at most 255 hashes are added before they are taken apart.
    cuts = np.union1d(firsts, np.arange(0, len(hashes), 255))
    sums = np.add.reduceat(_SPREAD[hashes.astype(">u8").view(np.uint8).reshape(-1, 8)], cuts, axis=0)
    return np.add.reduceat(sums.view(np.uint8), np.searchsorted(cuts, firsts), axis=0, dtype=np.int64)


def simhashes(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each UTF-8 text: a bit is 1 if more than half of its shingles' hashes set it.

    Shingles repeat as they do in the text. A text with fewer words than a shingle
    hashes its whole word sequence; one without words gives 0.
    """
    data = _FOLDED[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    blank = data == _BLANK
    after_blank = np.concatenate(([True], blank[:-1]))
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    firsts = np.searchsorted(np.flatnonzero(~blank & after_blank), text_starts)
    n_words, firsts = np.diff(firsts), firsts[:-1]
    data = data[~(blank & after_blank)]  # one blank after each word
    ends = np.flatnonzero(data == _BLANK)
    starts = np.concatenate(([0], ends + 1))
    data = np.concatenate((data, np.zeros(8, np.uint8)))

    n = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    before = np.cumsum(n) - n
    ones = np.zeros((len(texts), _BITS), np.int64)
    for low in range(0, int(n.sum()), _SHINGLES_AT_ONCE):
        shingle = np.arange(low, min(low + _SHINGLES_AT_ONCE, int(n.sum())))
        text = np.searchsorted(before + n, shingle, side="right")
        word = firsts[text] + shingle - before[text]
        hashes = _hashes(data, starts[word], ends[word + np.minimum(n_words, shingle_words)[text] - 1])
        runs = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
        ones[text[runs]] += _bit_counts(hashes, runs)
    return np.packbits(2 * ones > n[:, None], axis=1).view(">u8").reshape(-1).astype(np.uint64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; 0 for null."""
    return int(simhashes([(text or "").encode("utf-8", "surrogatepass")], shingle_words)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed bigint, for every document. A null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_groups(batches, _CHARS_AT_ONCE):
            texts = [t or b"" for t in table.column("text").cast(pa.binary()).to_pylist()]
            bits = pa.array(simhashes(texts, shingle_words).view(np.int64))
            yield pa.RecordBatch.from_arrays([table.column("doc_id").combine_chunks(), bits], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, bits bigint"
    )


def trie_links(keys: np.ndarray, shared_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among sorted distinct 64-bit ``keys`` that agree in their first ``shared_bits``.

    Returns positions (i, j) so that two keys are connected over the links exactly if
    they are connected over pairs at most ``max_bits`` apart. Where the bits left
    cannot exceed the budget, all leaves of both nodes join one leaf instead of each other.
    """
    if len(keys) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    top = keys >> np.uint64(_BITS - shared_bits)
    cut = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1], [True])))
    lo, hi = cut[:-1], cut[1:]
    real = hi - lo > 1
    lo, hi = lo[real], hi[real]
    stack = [(shared_bits, lo, hi, lo, hi, np.zeros(len(lo), np.int8))]
    left, right = [], []
    while stack:
        depth, al, ah, bl, bh, off = stack.pop()
        if len(al) > _FRONT:
            half = len(al) // 2
            stack.append((depth, al[half:], ah[half:], bl[half:], bh[half:], off[half:]))
            al, ah, bl, bh, off = al[:half], ah[:half], bl[:half], bh[:half], off[:half]
        single = (ah - al == 1) & (bh - bl == 1)
        if single.any():  # two leaves: count the rest at once
            i, j = al[single], bl[single]
            ok = (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits) & (i != j)
            left.append(i[ok])
            right.append(j[ok])
            al, ah, bl, bh, off = (x[~single] for x in (al, ah, bl, bh, off))
        sure = off + (_BITS - depth) <= max_bits
        if sure.any():
            for a, b, c, d in zip(al[sure], ah[sure], bl[sure], bh[sure]):
                members = np.concatenate((np.arange(a + 1, b), np.arange(c, d)))
                left.append(np.full(len(members), a))
                right.append(members)
            al, ah, bl, bh, off = (x[~sure] for x in (al, ah, bl, bh, off))
        if not len(al):
            continue
        bit = np.uint64(1) << np.uint64(_BITS - 1 - depth)
        am, bm = _split(keys, al, ah, bit), _split(keys, bl, bh, bit)
        same = al == bl
        parts = [
            (al, am, bl, bm, off, None),
            (am, ah, bm, bh, off, None),
            (al, am, bm, bh, off + 1, None),
            (am, ah, bl, bm, off + 1, ~same),  # for a node with itself this is the same pair again
        ]
        new = []
        for pal, pah, pbl, pbh, poff, also in parts:
            keep = (pah > pal) & (pbh > pbl) & (poff <= max_bits)
            keep &= ~((pal == pbl) & (pah - pal == 1))
            if also is not None:
                keep &= also
            new.append([x[keep] for x in (pal, pah, pbl, pbh, poff.astype(np.int8))])
        joined = [np.concatenate(x) for x in zip(*new)]
        if len(joined[0]):
            stack.append((depth + 1, *joined))
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def _split(keys: np.ndarray, lo: np.ndarray, hi: np.ndarray, bit: np.uint64) -> np.ndarray:
    """For each node, the first leaf with ``bit`` set, by binary search in all nodes at once."""
    a, b = lo.copy(), hi.copy()
    for _ in range(int((hi - lo).max()).bit_length()):
        mid = (a + b) >> 1
        open_ = a < b
        low = open_ & ((keys[np.minimum(mid, len(keys) - 1)] & bit) == 0)
        a = np.where(low, mid + 1, a)
        b = np.where(open_ & ~low, mid, b)
    return a


def _forest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position connected to each of n positions over links (i, j)."""
    root = np.arange(n)
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            break
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most
    ``max_bits`` apart, the document itself included. Documents without words share
    fingerprint 0 and link like any others. Equal fingerprints are one leaf, however
    many documents have them. A null doc_id keeps its row and takes part in no link.
    """
    marked = materialize(fingerprints(docs, shingle_words), "simhash")
    leaves = marked.where("doc_id is not null").groupBy("bits").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    )
    leaves = materialize(leaves, "simhash")
    components = connected_components(_links(leaves, max_bits))
    roots = leaves.join(components, leaves.first_id == components.node, "left").select(
        "bits", "copies", F.coalesce("component", "first_id").alias("component_id")
    )
    roots = materialize(roots, "simhash")
    # Very common fingerprints go to every task, so that their documents do not meet in one.
    hot = F.col("copies") * HOT_FINGERPRINTS > marked.count()
    found = marked.join(F.broadcast(roots.where(hot).drop("copies")), "bits", "left")
    rest = found.where("component_id is null").drop("component_id").join(roots.where(~hot).drop("copies"), "bits", "left")
    return found.where("component_id is not null").unionByName(rest).select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def _links(leaves: DataFrame, max_bits: int) -> DataFrame:
    blocks = max_bits + 1
    edges = [_BITS * k // blocks for k in range(blocks + 1)]
    shared = min(b - a for a, b in zip(edges, edges[1:]))
    turned = [
        (F.shiftleft("bits", a).bitwiseOR(F.shiftrightunsigned("bits", _BITS - a)) if a else F.col("bits"))
        for a in edges[:-1]
    ]
    sharded = leaves.select(
        "first_id", F.posexplode(F.array(*turned)).alias("block", "turned")
    ).withColumn("shard", F.shiftrightunsigned("turned", _BITS - shared))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids, keys, block = (table.column(c).to_numpy() for c in ("first_id", "turned", "block"))
        keys = keys.view(np.uint64)
        for k in np.unique(block):
            own = np.flatnonzero(block == k)
            own = own[np.argsort(keys[own])]
            i, j = trie_links(keys[own], shared, max_bits)
            root = _forest(len(own), i, j)
            linked = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[own[linked]]), pa.array(ids[own[root[linked]]])], ["a", "b"]
            )

    return sharded.repartition("block", "shard").select("first_id", "turned", "block").mapInArrow(
        run, "a bigint, b bigint"
    )


def keep_first_of_each_group(docs: DataFrame, **options: int) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller id.

    Of rows with the same doc_id one is left, that whose text sorts first. Rows without an id all stay.
    """
    found = near_duplicates(docs, **options)
    rest = docs.where("doc_id is not null").join(
        found.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti"
    )
    order = Window.partitionBy("doc_id").orderBy(F.col("text").asc_nulls_last())
    first = rest.withColumn("__row", F.row_number().over(order)).where("__row = 1")
    return first.select(docs.columns).union(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
