"""Mix the sources of a corpus to target weights by weighted sampling without a sampler's bias.

Every source gets a budget of words. While a source's budget covers its whole text, the mix
takes complete passes over it; what remains is filled by Efraimidis-Spirakis sampling:
each document draws an exponential key divided by its quality weight, documents enter in key
order, and a running total of words stops at the budget. The draw is a hash of the document's
id, so reruns agree. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.text import WORD_PATTERN, read_table, word_count
from atelier.session import materialize

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MOST_PASSES = 2.0
# Sampling weight by the label's quality; unlabelled documents weigh 1.
GOOD_WEIGHT, POOR_WEIGHT = 2.0, 0.5
# A source's documents are ordered in ranges of about this many, so no task sorts a whole source.
RANGE_ROWS = 20_000


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    most_passes: float = MOST_PASSES,
) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``n_docs`` and ``target``.

    Sources in code-point order, null last, get the weights in turn and share ``share``
    of all words by weight. None exceeds ``most_passes`` times its own words; what one
    leaves goes to the others by weight. Taking sources by cap per weight, the rate of
    words per weight rises while sources fill up and falls afterwards, so the largest is
    the final one. The windows here run over one row per source.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(order) - 1) % len(weights)).cast("int")
    capped = (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("cap", F.lit(most_passes) * F.col("source_size"))
        .withColumn("budget", F.lit(share) * F.sum("source_size").over(Window.partitionBy()))
    )
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return capped.withColumn("rate", rate).withColumn("final", F.max("rate").over(Window.partitionBy())).select(
        "source",
        "source_size",
        "n_docs",
        F.least(F.col("cap"), F.col("final") * F.col("weight")).alias("target"),
    )


def sampling_key(doc_id: Column, weight: Column) -> Column:
    """Exponential draw over the weight: -ln(u) / weight with u in (0, 1) hashed from the id."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(u) / weight


def even_place(key: Column) -> Column:
    """Place of a key between 0 and 1, rising with it and spread evenly.

    It is the mean of the keys' distributions under each of the three weights. So whatever weights
    a source's documents have, no stretch of places gets over three times its share of them.
    """
    weights = (POOR_WEIGHT, 1.0, GOOD_WEIGHT)
    return sum((1 - F.exp(-key * w) for w in weights), F.lit(0.0)) / len(weights)


def mix_sources(sized: DataFrame, **options) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows of ``doc_id, source, size, key``.

    ``taken`` counts the words the mix takes from a document, repeats included: the
    complete passes, then the document's part of the sampled rest. The document at which
    the budget runs out gives only its first words, so each source meets its target to
    the word. A null source is a source; rows without words take none.

    A source's rows are split into ranges of their keys. Ranges are summed first, and
    each row adds its place within the range, so a source with a third of all rows
    spreads over many tasks.
    """
    sized = materialize(sized, "mixing")
    targets = materialize(source_targets(sized, **options), "mixing").withColumn(
        "ranges", F.ceil(F.col("n_docs") / RANGE_ROWS)
    )
    same = sized.source.eqNullSafe(targets.source)
    rows = sized.join(targets, same).drop(targets.source)
    rows = rows.withColumn("range", F.floor(F.col("ranges") * even_place(F.col("key"))).cast("bigint"))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("of"), F.col("range").alias("at"),
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"),
    )
    place = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(place), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))
    )
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("bigint")
    rest = budget - passes * F.col("source_size") - F.col("offset") - F.col("ahead")
    return placed.withColumn(
        "taken", passes * F.col("size") + F.greatest(F.lit(0).cast("bigint"), F.least("size", rest))
    ).drop("of", "at", "offset", "ahead", "range", "ranges", "n_docs", "key")


def sized_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, source, size, key`` of every document, sampling weights taken from the labels."""
    quality = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max("quality").alias("quality")
    )
    weight = F.when(F.col("quality") > 0, GOOD_WEIGHT).when(F.col("quality") <= 0, POOR_WEIGHT).otherwise(1.0)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return sizes.join(quality, F.col("doc_id") == F.col("labelled"), "left").select(
        "doc_id", "source", "size", sampling_key(F.col("doc_id"), weight).alias("key")
    )


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix itself: one row for each time a document is taken, with the columns of ``docs``.

    The last document of a source's budget is cut after its last word taken. Ids are
    expected to be unique; rows without an id are left out.
    """
    mixed = mix_sources(sized_documents(docs, labels)).where("taken > 0").select("doc_id", "size", "taken")
    whole = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    passes = F.ceil(F.col("taken") / F.col("size"))
    taken = whole.join(mixed, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), passes)))
    words = F.least("size", F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    partial = words < F.col("size")
    start = F.array_join(
        F.slice(F.regexp_extract_all("document.text", F.lit(f"({WORD_PATTERN})"), 1), F.lit(1), words), " "
    )
    changed = {"text": start, "n_chars": F.length(start).cast("bigint")}
    own = lambda c: F.col("document").getField(c)
    return taken.select(*[
        (F.when(partial, changed[c]).otherwise(own(c)) if c in changed else own(c)).alias(c) for c in docs.columns
    ])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document contributes when all sources are mixed to their target weights."""
    return mix_sources(
        sized_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    ).select("doc_id", "size", "source_size", "target", "taken")
