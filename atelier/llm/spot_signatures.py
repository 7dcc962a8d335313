"""Document fingerprints from spot signatures: short chains of content words after common words.

Common words such as articles and prepositions anchor the chains. Navigation, tables and lists
have few of them, so a fingerprint follows a document's prose where it has any. Two fingerprints are compared as
sets (Jaccard likeness), and only if their sizes lie close enough for the least likeness asked
for. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.text import read_table

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au dans de du elle est et il la le les par pas pour que qui sur un une "
    "con del el en las los no para por se su y"
).split()
CHAIN = 3
# Where no common word stands among this many words, every further content word is an anchor, so
# lists and tables have signatures of their own.
GAP = 8
# Among its first so many words, a text's single content words count too. They tell short texts apart.
FIRST_WORDS = 40
# Set sizes in one length class differ by less than this factor.
LENGTH_STEP = 1.25
# Neighbouring documents are found in ranges of ids of about this many rows, and at most this many ranges.
RANGE_ROWS, MOST_RANGES = 10_000, 4096


def with_signatures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the sorted set of hashed spot signatures of the column ``text``.

    A signature is an anchor with the next three content words, less at the end of the text.
    Anchors are the common words, and the content words more than GAP words after the last common
    one or before the first. The single content words of its beginning are signatures too. Letters and
    digits make words; case does not count. A text without words has no signatures.
    """
    words, content, spots = (f"__{name}_{c}" for c in ("words", "content", "spots"))
    common = lambda word: word.isin(ANCHORS)
    tokens = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    split = docs.withColumn(words, F.filter(tokens, lambda w: w != ""))
    split = split.withColumn(content, F.filter(words, lambda w: ~common(w)))
    places = F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), lambda i: common(F.get(words, i)))
    # The first entry stands for a common word so far ahead of the text that its gap begins with the text.
    split = split.withColumn(spots, F.concat(F.array(F.lit(-GAP - 1)), places))

    def chain(place: Column, following: Column) -> Column:
        return F.hash(F.get(words, place), *[F.get(content, following + k) for k in range(CHAIN)])

    def in_gap(place: Column, before: Column) -> Column:
        """Chains of the content words far behind the common word at ``place``; ``before`` stand ahead of them."""
        first = place + GAP + 1
        end = F.coalesce(F.get(spots, before + 1), F.size(words))
        return F.when(first < end, F.transform(F.sequence(first, end - 1), lambda i: chain(i, i - before + 1))).otherwise(
            F.array().cast("array<int>")
        )

    # Ahead of common word j, counted from 0, at place p stand p - j content words.
    at_common = F.transform(F.slice(spots, 2, F.size(spots)), lambda p, j: chain(p, p - j))
    chains = F.concat(at_common, F.flatten(F.transform(spots, in_gap)))
    single = F.transform(F.filter(F.slice(words, 1, FIRST_WORDS), lambda w: ~common(w)), lambda w: F.hash(w))
    return split.withColumn(name, F.array_sort(F.array_distinct(F.concat(chains, single)))).drop(words, content, spots)


def length_class(signatures: Column) -> Column:
    """Partition of a set by its size; sets of a least likeness s lie within log(1/s) classes."""
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1)).cast("double")) / F.log(F.lit(LENGTH_STEP))).cast("int")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets, 0 where it cannot or does not reach ``least``.

    The smaller size over the larger bounds the likeness, so sets of distant length classes
    are never intersected. Two empty sets are alike.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (F.size(a) + F.size(b) - shared)
    return (
        F.when(large == 0, 1.0)
        .when(small < least * large, 0.0)
        .otherwise(F.when(jaccard >= least, jaccard).otherwise(0.0))
    )


def fingerprint_text(signatures: Column) -> Column:
    """A signature set as text, equal for equal sets."""
    return F.array_join(signatures.cast("array<string>"), " ")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger doc_id; the last takes the first's.

    Rows are split into ranges of ids, so no task orders them all. The first row of each range
    is also sent to the range before it. A null doc_id comes first.
    """
    ids = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63)))
    ranges = min(-(-docs.count() // RANGE_ROWS), MOST_RANGES)
    cuts = [k / ranges for k in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx(ids, cuts, 100_000)).first()[0] if cuts else []
    bounds = sorted(set(bounds or []))
    at = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= ids)) if bounds else F.lit(0)
    heads = sorted(docs.groupBy(at.alias("at")).agg(F.min(ids).alias("id")).collect())  # a row per range
    if not heads:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    before = F.create_map(*[F.lit(x) for k, r in enumerate(heads) for x in (r["id"], heads[k - 1]["at"])])
    copied = F.when(ids.isin([r["id"] for r in heads]), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    sent = docs.select("*", at.alias("__at"), F.explode(copied).alias("__copy"))
    sent = sent.withColumn("__at", F.when(F.col("__copy"), F.try_element_at(before, ids)).otherwise(F.col("__at")))
    order = Window.partitionBy("__at").orderBy("__copy", F.col("doc_id").asc_nulls_first())
    return sent.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where(~F.col("__copy")).drop(
        "__at", "__copy"
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter is the next document's beginning.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next`` and ``length_class``. The likeness to the copy shows how far a fingerprint
    survives an edit, that to the next document how well it tells texts apart. A null text
    counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    signed = with_next(with_signatures(texts, "text", "signatures"), ["text", "signatures"])
    n = F.length("text")
    edited = F.concat(
        F.substring("text", F.lit(1), n - F.floor(n / 4).cast("int")),
        F.substring("next_text", F.lit(1), F.floor(n / 4).cast("int")),
    )
    edits = with_signatures(
        signed.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "signatures", "next_signatures"),
        "edited", "edited_signatures",
    )
    own = F.col("signatures")
    return edits.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(own).alias("fingerprint"),
        fingerprint_text(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_signatures")).alias("near_edited"),
        likeness(own, F.col("next_signatures")).alias("near_next"),
        length_class(own).alias("length_class"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to an edited copy and to the next document."""
    return fingerprint_edits(read_table(spark, root, "documents"))
