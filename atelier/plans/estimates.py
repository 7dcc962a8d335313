"""Sketch-based estimates for dashboards: distinct buyers and revenue quantiles.

HyperLogLog sketches and the Greenwald-Khanna style quantile sketch
(percentile_approx) merge partial states map-side, so the shuffle carries one small
sketch per group and map task no matter how many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.measures import month_start
from atelier.plans.customers import _country_revenue
from atelier.plans.facts import valid_tables

# Log2 of the sketch's registers. Small counts are kept as single hashes and come out exact;
# large ones have a standard error of about 0.8%, far within 5%.
BUYERS_SKETCH = 14
# Accuracy of the quantile sketch: rank error about n / 10,000.
QUANTILE_ACCURACY = 10000


def approx_monthly_buyers(purchases: DataFrame, sketch: int = BUYERS_SKETCH) -> DataFrame:
    """Estimated distinct buyers per (order month, channel); null month and channel are groups."""
    known = purchases.where(F.col("customer_id").isNotNull())
    return known.groupBy(month_start(F.col("sale_date")).alias("month"), "channel").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch)).cast("double").alias("buyers_estimate")
    )


def approx_product_buyers(purchases: DataFrame, lines: DataFrame, sketch: int = BUYERS_SKETCH) -> DataFrame:
    """Estimated distinct buyers per product, with the exact number of joined lines."""
    joined = lines.select("sale_id", "product_id").join(
        purchases.where(F.col("customer_id").isNotNull()).select("sale_id", "customer_id"), "sale_id"
    )
    return joined.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch)).cast("double").alias("buyers_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_revenue_quantiles_by_country(
    customers: DataFrame, purchases: DataFrame, lines: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate 33rd, 66th and 90th percentile of customer net revenue per country.

    A scalable stand-in for exact percent-rank segments: each cut-off is a revenue
    value of the country whose rank is within about n / accuracy of the target.
    """
    revenue = _country_revenue(customers, purchases, lines, "net").where(F.col("revenue").isNotNull())
    q = revenue.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.percentile_approx("revenue", [0.33, 0.66, 0.90], accuracy).alias("q"),
    )
    return q.select(
        "country",
        "customers",
        F.col("q")[0].cast("decimal(38,2)").alias("p33"),
        F.col("q")[1].cast("decimal(38,2)").alias("p66"),
        F.col("q")[2].cast("decimal(38,2)").alias("p90"),
    )


def approx_monthly_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_buyers(valid_tables(spark, root).purchases)


def approx_product_buyers_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return approx_product_buyers(t.purchases, t.lines)


def approx_revenue_quantiles_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return approx_revenue_quantiles_by_country(t.customers, t.purchases, t.lines)
