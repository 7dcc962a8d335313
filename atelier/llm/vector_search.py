"""Exact top-k search by inner product over vectors in columnar blocks, by branch and bound.

Candidates lie in blocks with one run of values per dimension. Scores add up over
groups of dimensions. After each group, the lengths of what is left of the query and of the
candidate bound the rest of the score, so candidates that cannot reach the k-th best are
dropped and the others move together before the next group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.text import read_table

K = 5
SCALE = 256
QUERY_STEP = 50
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 4096
GROUP_DIMENSIONS = 16


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, ids and scores of a block's k best candidates (ties to smaller ids).

    ``queries`` has a row per query, ``columns`` a row per dimension. Values are whole
    numbers of a type in which every sum is exact (see ``exact_types``).
    """
    dims = len(columns)
    cuts = [*range(0, dims, GROUP_DIMENSIONS), dims]
    # Length of each candidate and query beyond every cut, rounded up a little.
    lengths, query_lengths = columns.astype(np.float64), queries.astype(np.float64)
    mass = [np.sqrt((lengths[c:] ** 2).sum(axis=0)) * (1 + 1e-12) for c in cuts]
    query_mass = [np.sqrt((query_lengths[:, c:] ** 2).sum(axis=1)) * (1 + 1e-12) for c in cuts]
    first = queries[:, : cuts[1]] @ columns[: cuts[1]] if dims else np.zeros((len(queries), len(ids)))
    for q in range(len(queries)):
        alive = np.flatnonzero(ids != query_ids[q])
        score = first[q, alive]
        for g in range(1, len(cuts)):
            if g > 1:
                score = score + queries[q, cuts[g - 1] : cuts[g]] @ columns[cuts[g - 1] : cuts[g], alive]
            if len(alive) > k and g < len(cuts) - 1:
                rest, so_far = mass[g][alive] * query_mass[g][q], score.astype(np.float64)
                # Scores beyond 2**53 lose their last digits as doubles.
                slack = 0.0 if score.dtype == np.float64 else 1e-12 * np.abs(so_far).max()
                least = np.partition(so_far - rest, len(alive) - k)[len(alive) - k]
                keep = so_far + rest >= least - slack
                alive, score = alive[keep], score[keep]
        best = np.lexsort((ids[alive], -score))[:k]
        yield int(query_ids[q]), ids[alive[best]], score[best]


def exact_types(queries: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays of whole numbers in the fastest type in which no inner product is rounded.

    That is double for all usual embeddings, then 64-bit integers, then Python's own.
    """
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(rows.shape[1], 1)
    if most < 2**53:
        return queries, rows
    if most < 2**62:
        return queries.astype(np.int64), rows.astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return whole(queries), whole(rows)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, scale: int = SCALE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both have ``vec_id`` and ``embedding``. Each component x counts as floor(scale * x).
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller vec_id and a query is
    no candidate of its own. Rows that are null, hold a null or non-finite component or
    have no id take no part. Vectors meet those of their own length only. Scores are exact; one
    that no bigint can hold is given as the bigint nearest to it.

    Candidates and queries are dealt into blocks by hash, and every block of one meets every
    block of the other in a task of its own. A pair of blocks gives at most k rows per query.
    """
    candidates, asked = sound_vectors(vectors), sound_vectors(queries)
    parts = -(-candidates.count() // BLOCK_VECTORS) or 1
    query_parts = -(-asked.count() // BLOCK_QUERIES) or 1
    each_part, each_query_part = (
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, query_parts)
    )
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    query_dealt = F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int")
    left = candidates.select("*", dealt.alias("part"), each_query_part.alias("query_part"))
    right = asked.select("*", query_dealt.alias("query_part"), each_part.alias("part"))

    def run(block: pa.Table, questions: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and questions.num_rows:
            ids, rows = _matrix(block, scale)
            query_ids, query_rows = _matrix(questions, scale)
            query_rows, rows = exact_types(query_rows, rows)
            columns = np.ascontiguousarray(rows.T)
            for start in range(0, len(query_ids), 64):
                part = slice(start, start + 64)
                found.extend(search_block(query_rows[part], query_ids[part], columns, ids, k))
        return pa.table(
            {
                "query_id": pa.array([q for q, i, _ in found for _ in i], pa.int64()),
                "vec_id": pa.array([v for _, i, _ in found for v in i.tolist()], pa.int64()),
                "score": pa.array([max(-(2**63), min(int(v), 2**63 - 1)) for _, _, s in found for v in s.tolist()], pa.int64()),
            }
        )

    keys = ("dims", "part", "query_part")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        run, "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _matrix(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and a row of scaled whole numbers per vector, all of one length, as doubles."""
    vectors = table.column("vector").combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return table.column("vec_id").to_numpy(), np.floor(values * scale).reshape(table.num_rows, -1)


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` and its length ``dims``, for the vectors that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").alias("vector"), F.size("embedding").alias("dims")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every 50th vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
