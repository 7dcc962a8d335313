"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a sequence of turns with which at least one conversation starts. Comparing every
conversation turn by turn would shuffle one row per turn, so turns are cut into blocks of fixed
length. A running digest names every prefix, and the digest at the end of a block names the
whole block with all that came before. Conversations are grouped by these block digests first.
Only where several different blocks follow the same prefix are their turns compared one by one.

What a node says of everything below it needs no walk through the tree. Each node belongs to
its smallest conversation, and a conversation owns all of its path from some depth on. The
words it shares with smaller conversations and the leaf it may own are therefore two numbers
per conversation, and a node's totals are sums of them over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.text import word_count
from atelier.session import materialize

BLOCK_TURNS = 4
# A parent with more than this share of all nodes as children is sent to every task; there are at most as many.
HOT_PARENTS = 1000
_ROOT = b""
_DIGEST_BYTES = 16
_BLOCKS = (
    "conv_id bigint, depth bigint, parent binary, nodes array<struct<node: binary, before: bigint>>, "
    "words bigint, ended boolean"
)


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Each conversation cut into blocks of nodes, from the root on.

    ``parent`` is the node before the block (null for the root's), ``before`` the words that come
    before each node's own turn, ``words`` those up to the end of the block, and ``ended`` says
    whether the conversation ends with it. Turns stream through in order, so memory holds one
    block, however long a conversation is.
    """
    arrow = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct({"node": pa.binary(), "before": pa.int64()})), pa.int64(), pa.bool_()]
    names = ["conv_id", "depth", "parent", "nodes", "words", "ended"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, conv, depth, parent, nodes, words = [], None, 0, None, [], 0
        for batch in batches:
            for new, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
                if new != conv:
                    if nodes:
                        rows.append((conv, depth, parent, nodes, words, True))
                    conv, depth, parent, nodes, words = new, 0, None, [{"node": _ROOT, "before": 0}], 0
                if digest is None:
                    continue
                last = nodes[-1]["node"]
                if len(nodes) == block_turns:
                    rows.append((conv, depth, parent, nodes, words, False))
                    depth, parent, nodes = depth + block_turns, last, []
                node = hashlib.blake2b(last + digest, digest_size=_DIGEST_BYTES).digest()
                nodes.append({"node": node, "before": words})
                words += size
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow)], names)
                rows = []
        if nodes:
            rows = [(conv, depth, parent, nodes, words, True)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow)], names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return ordered.select("conv_id", "digest", "words").mapInArrow(cut, _BLOCKS)


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row per node, with sums over its members of their ``shared`` words and owned ``leaf``.

    ``first`` is the smallest member with its shared words, ``ends`` the members that end there.
    """
    groups = blocks.groupBy(F.element_at("nodes", -1)["node"].alias("block")).agg(
        F.count(F.lit(1)).alias("n_convs"),
        F.min(F.struct("conv_id", "shared")).alias("first"),
        F.sum("shared").alias("shared"),
        F.sum("leaf").alias("leaves"),
        F.count_if("ended").alias("ends"),
        *[F.any_value(c).alias(c) for c in ("depth", "parent", "nodes")],
    )
    groups = materialize(groups, "conversation_trie")
    alone = groups.groupBy("parent").agg(F.count(F.lit(1)).alias("siblings"), F.max("block").alias("block"))
    marked = groups.join(alone.where("siblings = 1").select("block", F.lit(True).alias("alone")), "block", "left")
    last = F.col("at") == F.size("nodes") - 1
    turns = marked.select("*", F.posexplode("nodes").alias("at", "own")).select(
        F.col("own.node").alias("node"),
        F.when(F.col("at") == 0, F.col("parent")).otherwise(F.get("nodes", F.col("at") - 1)["node"]).alias("parent"),
        (F.col("depth") + F.col("at")).alias("depth"),
        F.col("own.before").alias("before"),
        "n_convs",
        "first",
        "shared",
        "leaves",
        F.when(last, F.col("ends")).otherwise(0).alias("ends"),
        "alone",
    )
    merged = turns.where("alone is null").groupBy("node").agg(
        *[F.any_value(c).alias(c) for c in ("parent", "depth", "before")],
        F.sum("n_convs").alias("n_convs"),
        F.min("first").alias("first"),
        *[F.sum(c).alias(c) for c in ("shared", "leaves", "ends")],
    )
    return merged.unionByName(turns.where("alone").drop("alone"))


def _with_shared(blocks: DataFrame) -> DataFrame:
    """Blocks with the words that their conversation shares with smaller ones, and 1 if it owns a leaf."""
    nodes = _nodes(blocks.withColumn("shared", F.lit(0).cast("bigint")).withColumn("leaf", F.lit(0)))
    owned = nodes.groupBy(F.col("first.conv_id").alias("conv_id")).agg(
        F.min(F.struct("depth", "before"))["before"].alias("before"),
        F.max((F.col("n_convs") == F.col("ends")).cast("int")).alias("leaf"),
    )
    totals = blocks.groupBy("conv_id").agg(F.max("words").alias("total"))
    known = totals.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("before", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    return blocks.join(known, "conv_id")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with their number of children and the smallest conversation of their parent."""
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = materialize(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "conversation_trie"
    )
    parents = counted.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("first.conv_id").alias("parent_conv_id"), "n_children"
    )
    hot = F.col("n_children") * HOT_PARENTS > counted.count()
    crowd = counted.join(F.broadcast(parents.where(hot).drop("n_children")), "parent", "left")
    rest = crowd.where("parent_conv_id is null and parent is not null").drop("parent_conv_id")
    return (
        crowd.where("parent_conv_id is not null or parent is null")
        .unionByName(rest.join(parents.where(~hot).drop("n_children"), "parent"))
    )


def _end_digests(ended: DataFrame) -> DataFrame:
    """Per ``node``, the SHA-256 of the comma-joined ids of the conversations that end there.

    Ids are sorted over all tasks and joined in pieces first, since a digest must read them in
    one go: the task that does so for a node of very many conversations then reads few rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
            runs = [(node, [c for _, c in run]) for node, run in groupby(pairs, lambda p: p[0])]
            yield pa.RecordBatch.from_pydict(
                {
                    "node": pa.array([n for n, _ in runs], pa.binary()),
                    "start": pa.array([ids[0] for _, ids in runs], pa.int64()),
                    "ids": pa.array([",".join(map(str, ids)) for _, ids in runs], pa.string()),
                }
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, seen = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if seen is None or new != node:
                    if seen is not None:
                        done.append((node, seen.hexdigest()))
                    node, seen = new, hashlib.sha256(ids.encode())
                else:
                    seen.update(b"," + ids.encode())
            yield _digests(done)
        if seen is not None:
            yield _digests([(node, seen.hexdigest())])

    packed = ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = packed.mapInArrow(pack, "node binary, start bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "start").mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"node": pa.array([n for n, _ in rows], pa.binary()), "ends_sha256": pa.array([d for _, d in rows], pa.string())}
    )


def prefix_trie(turns: DataFrame, others: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), a row per node.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``depth`` their
    number, ``parent_conv_id`` that of the node one turn shorter (null for the root), ``n_convs`` all
    conversations that start so, ``n_children`` the nodes one turn longer, ``n_leaves`` the childless
    nodes from this one down, and ``saved_tokens`` the words that need not be processed again below and
    in this node when each node's last text is processed once. ``ends_sha256`` digests the ids of the
    conversations that end with the node.

    Turns are ordered by ``turn``, null first; those with the same number, by a digest of their content.
    They are equal if role and text are; null counts as empty. ``others`` names conversations (``conv_id``)
    that may have no turns and then end at the root. Rows without a conversation are left out. There
    is no root without conversations.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        word_count(text).alias("words"),
    )
    if others is not None:
        narrow = narrow.unionByName(others.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    blocks = materialize(_blocks(narrow.where("conv_id is not null"), block_turns), "conversation_trie")
    nodes = _with_parents(materialize(_nodes(_with_shared(blocks)), "conversation_trie"))
    ends = _end_digests(blocks.where("ended").select(F.element_at("nodes", -1)["node"].alias("node"), "conv_id"))
    saved = F.col("shared") - F.col("first.shared") - (F.col("n_convs") - 1) * F.col("before")
    return nodes.join(ends, "node", "left").select(
        F.col("first.conv_id").alias("conv_id"),
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
