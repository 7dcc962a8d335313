"""Erasing customers who have been inactive for long, while the shop's totals stay."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.session import checkpoint_root, read_if_written
from atelier.sources.staging import CUSTOMERS, PURCHASES, VALID_ROWS_SQL
from atelier.sources.typed_load import load_typed
from atelier.streaming.snapshots import read_version, write_version

# The buyer in the JSON text of a quarantined order, whose first two fields are its ids.
_BUYER = r'^(\{"sale_id":(?:"(?:[^"\\]|\\.)*"|[^,"]*),"customer_id":)(?:"(?:[^"\\]|\\.)*"|[^,}"]*)'


def inactive_customers(customers: DataFrame, purchases: DataFrame, as_of: date, months: int = 24) -> DataFrame:
    """Ids of customers whose latest signup or order is more than ``months`` months before ``as_of``.

    An id counts whether it occurs in one table or both. Customers without any date are not inactive.
    """
    signups = customers.select("customer_id", F.col("signup_date").alias("day"))
    days = signups.unionByName(purchases.select("customer_id", F.col("sale_date").alias("day")))
    latest = days.where("customer_id is not null").groupBy("customer_id").agg(F.max("day").alias("day"))
    return latest.where(F.col("day") < F.add_months(F.lit(as_of), -months)).select("customer_id")


def without_buyers(purchases: DataFrame, erased: DataFrame) -> DataFrame:
    """All orders, with a null buyer where it is one of ``erased``."""
    known = purchases.join(erased.withColumn("gone", F.lit(True)), "customer_id", "left")
    return known.withColumn("customer_id", F.when(F.col("gone").isNull(), F.col("customer_id"))).select(purchases.columns)


def _clean_tables(spark: SparkSession, load_root: str, as_of: date, months: int) -> dict[str, DataFrame]:
    customers, purchases = (spark.read.parquet(f"{load_root}/typed/{t}") for t in (CUSTOMERS, PURCHASES))
    erased = inactive_customers(customers, purchases, as_of, months)
    ids = erased.select(F.col("customer_id").cast("string").alias("buyer"))

    def rejected(table: str) -> DataFrame:
        rows = spark.read.parquet(f"{load_root}/quarantine/{table}")
        return rows.withColumn("buyer", F.get_json_object("raw_row", "$.customer_id"))

    orders = rejected(PURCHASES).join(ids.withColumn("gone", F.lit(True)), "buyer", "left")
    raw = F.when(F.col("gone"), F.regexp_replace("raw_row", _BUYER, "$1null")).otherwise(F.col("raw_row"))
    return {
        f"typed/{CUSTOMERS}": customers.join(erased, "customer_id", "left_anti").select(customers.columns),
        f"typed/{PURCHASES}": without_buyers(purchases, erased),
        f"quarantine/{CUSTOMERS}": rejected(CUSTOMERS).join(ids, "buyer", "left_anti").drop("buyer"),
        f"quarantine/{PURCHASES}": orders.withColumn("raw_row", raw).drop("buyer", "gone"),
    }


def erase_inactive(spark: SparkSession, load_root: str, out_root: str, as_of: date, months: int = 24) -> None:
    """Write the tables that name customers, as ``load_typed`` left them under ``load_root``, without inactive ones.

    Erased customers' rows leave the customers; their orders stay without a buyer, in quarantine too.
    A table counts as written once its write has finished, so a rerun after a stop does those that are
    missing. Nothing is deleted: remove the old tables when this has returned.
    """
    for name, table in _clean_tables(spark, load_root, as_of, months).items():
        if read_if_written(spark, f"{out_root}/{name}/versions/v=0", "path string").isEmpty():
            write_version(table, f"{out_root}/{name}", 0)


def read_erased(spark: SparkSession, out_root: str, name: str, schema: str) -> DataFrame:
    """A table that ``erase_inactive`` wrote, such as ``typed/customers``."""
    return read_version(spark, f"{out_root}/{name}", 0, schema)


PURCHASES_SCHEMA = "sale_id bigint, customer_id bigint, sale_date date, channel string, campaign string"


def inactive_customer_erasure_job(spark: SparkSession, root: str, as_of: date = date(2026, 1, 1), months: int = 24) -> DataFrame:
    """Type the staging tables under ``root``, erase inactive customers and return the orders that stay."""
    folder = f"{checkpoint_root(spark)}/atelier/erasure/{uuid.uuid4().hex}"
    load_typed(spark, root, f"{folder}/load")
    erase_inactive(spark, f"{folder}/load", f"{folder}/erased", as_of, months)
    return read_erased(spark, f"{folder}/erased", f"typed/{PURCHASES}", PURCHASES_SCHEMA)


INACTIVE_CUSTOMER_ERASURE_SQL = VALID_ROWS_SQL + """,
gone AS (
  SELECT customer_id FROM (SELECT customer_id, signup_date AS day FROM valid_customers
                           UNION ALL SELECT customer_id, sale_date FROM valid_purchases) d
  WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING MAX(day) < DATE '2024-01-01')
SELECT s.sale_id, CASE WHEN g.customer_id IS NULL THEN s.customer_id END AS customer_id, s.sale_date, s.channel, s.campaign
FROM valid_purchases s LEFT JOIN gone g ON s.customer_id = g.customer_id
"""
