"""How a chain of text filters interacts: what each removes in every order, and its fair share.

Filters overlap, so what one removes depends on those before it. Every document becomes a set
of failed filters; the documents that a coalition of filters removes are those whose set meets
it. With the removals of all coalitions tabulated, each step of each order is the difference
of two of them. A filter's fair share (its Shapley value, its removals averaged over all
orders) is the solution of a least-squares fit to the coalitions' removals, weighted by
coalition size, in which the shares add up to what all filters remove together. The fit is
solved in fractions, so it is exact.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.text import read_table
from atelier.session import materialize

SPACES = " \t\n\x0b\x0c\r"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
MARKUP = "[#$%&*|]"
FILTERS = {
    "A": "few words",
    "B": "few distinct words",
    "C": "many capitals",
    "D": "markup characters",
    "E": "copy of a document with a smaller id",
}
_COUNTS = ("removed", "good", "toxic")


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``part`` (its language), a boolean for each of FILTERS, ``good`` and ``toxic``.

    A null text is empty, a null language the empty string. An empty text has too few words and
    fails no other filter but E, if an earlier document is empty too. Rows that repeat an id are
    no copies of each other, and rows without an id are nobody's. A label row counts if any of
    its document's rows says so; unlabelled documents are neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(SPACES))
    split = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        text.alias("text"),
        F.when(inner != "", F.split(inner, f"[{SPACES}]+")).otherwise(F.array().cast("array<string>")).alias("words"),
    )
    narrow = split.select(
        "doc_id",
        "part",
        (F.size("words") < LEAST_WORDS).alias("A"),
        (100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length("text")).alias("C"),
        F.col("text").rlike(MARKUP).alias("D"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    narrow = materialize(narrow, "filter_audit")
    # The join on digest and id spreads the copies of one text over all tasks.
    firsts = narrow.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    found = narrow.join(firsts.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return found.join(marks, "doc_id", "left").select(
        "part",
        *"ABCD",
        (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"),
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def share_weights(players: int) -> list[list[int]]:
    """For each player, the weight of every coalition's value in the player's share times players!.

    Coalitions are bit sets from 0 to 2**players - 1. The shares minimise the squared error of
    each coalition's value against the sum of its players' shares, weighted by the Shapley
    kernel, and add up to the value of all players. The system is the same for all values, so
    it is solved once, with the coalitions' values as unknowns on its right-hand side.
    """
    everyone = 2**players - 1
    rows = [[Fraction(0)] * (players + 1 + everyone + 1) for _ in range(players + 1)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if coalition >> i & 1]
        for i in members:
            rows[i][players + 1 + coalition] += weight
            for j in members:
                rows[i][j] += weight
    for i in range(players):  # the multiplier that holds the sum of all shares
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][players + 1 + everyone] = Fraction(1)
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                factor = rows[r][i]
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(players)) for x in rows[i][players + 1 :]] for i in range(players)]


def _steps(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per order and step: the coalitions before and after it, and the filter's weights."""
    weights, rows = share_weights(len(names)), []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            label = "".join(names[j] for j in order)
            rows.append((len(rows), label, step, before, before | 1 << i, 1 << i, weights[i]))
            before |= 1 << i
    return spark.createDataFrame(
        rows, "k int, filter_order string, step int, before int, after int, own int, weights array<bigint>"
    )


def audit_filters(flags: DataFrame, names: list[str]) -> DataFrame:
    """Every step of every order of the filters ``names``, for each ``part`` of ``flags``.

    ``flags`` has one row per document: ``part``, ``good``, ``toxic`` and a boolean per filter,
    true where the document fails it. Counts are of documents of the part: ``kept`` after the step,
    ``removed`` in it, ``redundant`` (failing the step's filter but removed earlier), ``unique_fails``
    (failing this filter alone), ``good_lost`` and ``toxic_lost`` (removed in the step), and
    ``shapley``, the filter's removals summed over all orders. No rows without documents. The number
    of orders is the factorial of the number of filters, so a handful of filters is the limit.
    """
    everyone = 2 ** len(names) - 1
    failed = sum((F.col(n).cast("int") * (1 << i) for i, n in enumerate(names)), F.lit(0))
    sets = flags.groupBy("part", failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("removed"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    met = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    coalitions = (
        sets.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(everyone))))
        .groupBy("part", "coalition")
        .agg(F.sum("removed").alias("total"), *[F.sum(F.when(met, F.col(c)).otherwise(0)).alias(c) for c in _COUNTS])
    )
    parts = coalitions.groupBy("part").agg(
        F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("coalition", *_COUNTS))).alias("value")
    )

    def value(coalition: Column, count: str = "removed") -> Column:
        return F.col("value")[coalition][count]

    def gained(count: str) -> Column:
        return value(F.col("after"), count) - value(F.col("before"), count)

    share = F.aggregate(
        F.zip_with("value", "weights", lambda v, w: v["removed"] * w), F.lit(0).cast("bigint"), lambda a, b: a + b
    )
    steps = _steps(flags.sparkSession, names)
    rows = parts.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(len(names) * factorial(len(names)) - 1))))
    return rows.join(F.broadcast(steps), "k").select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - value(F.col("after"))).alias("kept"),
        gained("removed").alias("removed"),
        (value(F.col("own")) - gained("removed")).alias("redundant"),
        (value(F.lit(everyone)) - value(everyone - F.col("own"))).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        share.alias("shapley"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """The five text filters in all their orders, for each language of the documents under ``root``."""
    flags = failed_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return audit_filters(flags, list(FILTERS))
