"""Pack documents into training sequences of fixed length by conflict-constrained best fit.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are spread over
shards by hash and packed there, longest first: each goes to the bin it leaves the least room
in, among bins that hold no piece of the same duplicate cluster and have a slot left for its
source. Shards pack on their own, so no task ever holds more than one shard, whatever the
size of a source or a cluster.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.simhash import near_duplicates
from atelier.llm.text import read_table, word_count
from atelier.session import materialize

CAPACITY = 2048
# Pieces of one source that a bin may hold.
SOURCE_SLOTS = 4
SHARD_PIECES = 16_384


def pack_shard(
    sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int, source_slots: int
) -> np.ndarray:
    """Bin number of each piece, pieces coming in descending size.

    Bins are ordered by the room left: one bitmap of bins for each amount, and one of the
    amounts in use. Each cluster and source has a bitmap of the bins closed to it. The
    search starts at the smallest amount that fits and moves on to the next one in use
    until a bin is compatible; if none is, a new bin opens.
    """
    room: dict[int, int] = defaultdict(int)
    in_use = 0  # bit r is set if a bin has room for exactly r words
    all_bins = 0  # bins with room left
    cluster_bins: dict[object, int] = defaultdict(int)
    source_bins: dict[object, list[int]] = defaultdict(lambda: [0] * source_slots)
    out = np.empty(len(sizes), np.int64)
    opened = 0
    for k, (size, source, cluster) in enumerate(zip(sizes.tolist(), sources.tolist(), clusters.tolist())):
        slots = source_bins[source]
        free = ~(cluster_bins[cluster] | slots[-1])
        chosen = 0
        if all_bins & free:
            above = in_use >> size
            at = size
            while above:
                step = (above & -above).bit_length() - 1
                at += step
                fitting = room[at] & free
                if fitting:
                    chosen = fitting & -fitting
                    break
                above >>= step + 1
                at += 1
        if chosen:
            left = at - size
            room[at] ^= chosen
            if not room[at]:
                in_use ^= 1 << at
        else:
            chosen, left = 1 << opened, capacity - size
            opened += 1
        if left:
            room[left] |= chosen
            in_use |= 1 << left
            all_bins |= chosen
        else:
            all_bins &= ~chosen
        cluster_bins[cluster] |= chosen
        for i in range(source_slots):
            if not slots[i] & chosen:
                slots[i] |= chosen
                break
        out[k] = chosen.bit_length() - 1
    return out


def pack(items: DataFrame, capacity: int = CAPACITY, source_slots: int = SOURCE_SLOTS) -> DataFrame:
    """Assign every piece of ``items`` (``doc_id, source, cluster, size``) to a bin.

    Returns ``doc_id, piece, first_word, n_words, source, cluster, bin_id``, one row per
    piece; the pieces of a document cover all its words. A document without words needs
    no room: it keeps one row with a null bin. Null sources or clusters count as one value
    each. Repeated rows are packed each, and a cluster keeps them in different bins.
    """
    last = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0))
    pieces = items.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.col("cluster").cast("bigint").alias("cluster"),
        F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
    ).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"))).alias("piece"))
    pieces = pieces.select(
        "doc_id",
        "piece",
        (F.col("piece") * capacity).alias("first_word"),
        F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity).cast("bigint").alias("n_words"),
        "source",
        "cluster",
    )
    pieces = materialize(pieces, "packing")
    shards = -(-pieces.where("n_words > 0").count() // SHARD_PIECES) or 1

    def run(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["n_words", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins = pack_shard(
            shard["n_words"].to_numpy(), shard["source"].fillna("\0").to_numpy(object),
            shard["cluster"].astype(object).where(shard["cluster"].notna(), None).to_numpy(object),
            capacity, source_slots,
        )
        return shard.assign(bin_id=shard["shard"].to_numpy(np.int64) * (1 << 32) + bins).drop(columns="shard")

    columns = "doc_id bigint, piece bigint, first_word bigint, n_words bigint, source string, cluster bigint"
    shard = F.pmod(F.xxhash64("doc_id", "piece", "first_word", "cluster", F.lit("pack")), F.lit(shards))
    packed = pieces.where("n_words > 0").withColumn("shard", shard).groupBy("shard").applyInPandas(
        run, f"{columns}, bin_id bigint"
    )
    return packed.union(pieces.where("n_words <= 0").withColumn("bin_id", F.lit(None).cast("bigint")))


def pack_documents(docs: DataFrame, **options: int) -> DataFrame:
    """Pack whole documents; near duplicates, exact copies among them, form a duplicate cluster.

    Rows that repeat a doc_id share its cluster. A row without an id belongs with those of the same text.
    """
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    sized = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "source",
        F.xxhash64("text").alias("text_hash"),
        word_count(F.col("text")).alias("size"),
    )
    return pack(sized.join(groups, "doc_id", "left").withColumn("cluster", F.coalesce("cluster", "text_hash")), **options)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence that each piece of each document goes to."""
    return pack_documents(read_table(spark, root, "documents"))
