"""Each product's past brand, category and cost, kept as new catalogue exports arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans.mart import resolve
from atelier.session import read_if_written
from atelier.streaming.snapshots import read_latest, read_version, write_version

SCHEMA = "product_id bigint, valid_from date, valid_to date, brand string, category string, cost_price decimal(12,2)"
ATTRIBUTES = ("brand", "category", "cost_price")


def merge_export(history: DataFrame, products: DataFrame, day: date) -> DataFrame:
    """The history after the catalogue export of ``day``, whose typed rows are ``products``.

    Rows of one product form one record: each attribute has the one value they agree on, else null.
    A record equal to the current one (null equals null) leaves its period open; a changed or
    missing one closes it on ``day``, and a new one opens a period then.
    """
    new = resolve(products, "product_id").select("product_id", *[F.col(c).alias(f"new_{c}") for c in ATTRIBUTES], F.lit(True).alias("listed"))
    current = history.where("valid_to is null").join(new, "product_id", "full")
    same = F.col("valid_from").isNotNull() & F.col("listed").isNotNull()
    for c in ATTRIBUTES:
        same &= F.col(c).eqNullSafe(F.col(f"new_{c}"))
    known = current.where("valid_from is not null").withColumn("valid_to", F.when(~same, F.lit(day)))
    opened = current.where(~same & F.col("listed").isNotNull()).select(
        "product_id", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *[F.col(f"new_{c}").alias(c) for c in ATTRIBUTES]
    )
    return history.where("valid_to is not null").union(known.select(history.columns)).union(opened)


def take_export(spark: SparkSession, root: str, products: DataFrame, day: date) -> None:
    """Merge the export of ``day`` into the history stored under ``root``. Take exports oldest first.

    Each export makes a new version, recorded once it is written, so a stop leaves the history as it
    was. Taking the latest export again replaces its version by an equal one.
    """
    versions = read_if_written(spark, f"{root}/versions", "path string, v bigint").select("v").distinct()
    taken = [r["v"] for r in versions.collect()]  # one per export
    if any(v > day.toordinal() for v in taken):
        raise ValueError(f"an export later than {day} is already in the history")
    before = max((v for v in taken if v < day.toordinal()), default=-1)
    write_version(merge_export(read_version(spark, root, before, SCHEMA), products, day), root, day.toordinal())


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored periods; ``valid_to`` is the first day on which a period no longer holds."""
    return read_latest(spark, root, SCHEMA)
