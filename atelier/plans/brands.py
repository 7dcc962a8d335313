"""The different spellings of each brand, gathered under one name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import materialize

# Texts equal under this collation differ in case and accents only.
LOOSE = "UNICODE_CI_AI"
# Steps from a spelling to a more common one that are followed.
MOST_STEPS = 3


def brand_name_groups(products: DataFrame) -> DataFrame:
    """Every distinct brand text with its number of products and the name of its group.

    Texts that differ only in case, accents or outer spaces are one name. A name with one
    character more or less than a more common name is a misspelling of it, and of the most
    common such name if there are several. Names are matched through the texts left after
    taking out one character, so no pairs of all names are made. The group's name is its text with the
    most products, on ties the first by character code. Null brands are left out.
    """
    texts = products.where("brand is not null").groupBy("brand").agg(F.count_distinct("product_id").alias("products"))
    name = F.collate(F.trim("brand"), LOOSE)
    texts = materialize(texts, "brand_names").withColumn("name", name)
    names = texts.groupBy("name").agg(F.sum("products").alias("products"), F.min(F.trim("brand")).alias("text"))
    size = F.length("text")
    shorter = F.transform(
        F.sequence(F.lit(1), size), lambda i: F.concat(F.substring("text", F.lit(1), i - 1), F.substring("text", i + 1, size))
    )
    cut = names.where(size > 2).select("text", "products", F.explode(F.array_distinct(shorter)).alias("cut"))
    left = cut.select(F.col("text").alias("long"), F.col("products").alias("long_products"), F.collate("cut", LOOSE).alias("name"))
    near = left.join(names, "name").select("long", "long_products", "text", "products").distinct()
    links = near.select(F.col("long").alias("a"), F.col("long_products").alias("n"), F.col("text").alias("b"), F.col("products").alias("m"))
    links = links.union(links.select("b", "m", "a", "n"))
    commoner = F.struct(F.col("m"), F.col("b")) > F.struct(F.col("n"), F.col("a"))
    better = links.where(commoner).groupBy("a").agg(F.max(F.struct("m", "b"))["b"].alias("b"))
    better = materialize(better, "brand_names")
    found = names.select("name", F.col("text").alias("root"))
    for _ in range(MOST_STEPS):
        found = found.join(better, found.root == better.a, "left").select("name", F.coalesce("b", "root").alias("root"))
    rooted = texts.join(found, "name").select("brand", "products", "root")
    best = rooted.groupBy("root").agg(F.min(F.struct((-F.col("products")).alias("n"), "brand"))["brand"].alias("group_name"))
    return rooted.join(best, "root").select("brand", "group_name", "products")
