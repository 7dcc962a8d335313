"""Order-level summaries: monthly and daily totals, control totals, baskets and recency windows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.typing_rules import MONEY_TYPE
from atelier.plans.facts import copies, money, order_sums, product_month_lines, sale_sums, tables_by_order, valid_tables, with_line_money, with_month
from atelier.sources.staging import VALID_ROWS_SQL


def monthly_net_revenue(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Gross, discount, net, units and distinct orders per calendar month with sales."""
    joined = with_month(purchases).select("sale_id", "month").join(sale_sums(lines), "sale_id")
    return joined.groupBy("month").agg(
        money(F.sum("gross")).alias("gross"),
        money(F.sum("discount")).alias("discount"),
        money(F.sum("net")).alias("net"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("sale_id").alias("orders"),
    )


MONTHLY_NET_REVENUE_SQL = VALID_ROWS_SQL + """
SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       CAST(SUM(l.gross) AS DECIMAL(38,2)) AS gross, CAST(SUM(l.discount) AS DECIMAL(38,2)) AS discount,
       CAST(SUM(l.net) AS DECIMAL(38,2)) AS net, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT s.sale_id) AS BIGINT) AS orders
FROM valid_purchases s JOIN valid_lines l ON s.sale_id = l.sale_id
GROUP BY 1
"""


def daily_net_with_previous(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Net revenue per sale day beside the date and net of the previous day with sales.

    The window runs over one row per calendar day (null day last), a bounded set.
    """
    daily = (
        purchases.select("sale_id", "sale_date")
        .join(sale_sums(lines), "sale_id")
        .groupBy("sale_date")
        .agg(money(F.sum("net")).alias("net"))
    )
    w = Window.orderBy(F.col("sale_date").asc_nulls_last())
    return daily.select(
        "sale_date", "net", F.lag("sale_date").over(w).alias("prev_date"), F.lag("net").over(w).alias("prev_net")
    )


DAILY_NET_WITH_PREVIOUS_SQL = VALID_ROWS_SQL + """,
daily AS (
  SELECT s.sale_date, SUM(l.net) AS net
  FROM valid_purchases s JOIN valid_lines l ON s.sale_id = l.sale_id
  GROUP BY 1)
SELECT sale_date, CAST(net AS DECIMAL(38,2)) AS net,
       LAG(sale_date) OVER (ORDER BY sale_date ASC NULLS LAST) AS prev_date,
       CAST(LAG(net) OVER (ORDER BY sale_date ASC NULLS LAST) AS DECIMAL(38,2)) AS prev_net
FROM daily
"""


def customer_next_month_units(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Each customer's units in a month beside their units in the next calendar month.

    Uses lead() over the customer's months (a few dozen rows per customer) instead of
    a self-join.
    """
    known = purchases.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    qty = order_sums(with_month(known), lines, ["customer_id", "month"]).select(
        "customer_id", "month", F.col("units").cast("bigint").alias("qty")
    )
    w = Window.partitionBy("customer_id").orderBy("month")
    nxt = qty.withColumn("next_month", F.lead("month").over(w)).withColumn("next_qty", F.lead("qty").over(w))
    return nxt.where(F.col("next_month") == F.add_months(F.col("month"), 1)).select(
        "customer_id", "month", "qty", "next_month", "next_qty"
    )


CUSTOMER_NEXT_MONTH_UNITS_SQL = VALID_ROWS_SQL + """,
qty AS (
  SELECT s.customer_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, SUM(l.quantity) AS qty
  FROM valid_purchases s JOIN valid_lines l ON s.sale_id = l.sale_id
  WHERE s.customer_id IS NOT NULL AND s.sale_date IS NOT NULL
  GROUP BY 1, 2)
SELECT a.customer_id, a.month, CAST(a.qty AS BIGINT) AS qty, b.month AS next_month, CAST(b.qty AS BIGINT) AS next_qty
FROM qty a JOIN qty b ON a.customer_id = b.customer_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
"""


def _as_date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(as_of).cast("date")


def recent_purchases(purchases: DataFrame, as_of=None, months: int = 6) -> DataFrame:
    """Orders dated on or after as_of minus ``months`` calendar months; repeats kept."""
    bound = F.add_months(_as_date(as_of), -months)
    return purchases.where(F.col("sale_date") >= bound).select(
        "sale_id", "customer_id", "sale_date", "channel", "campaign"
    )


RECENT_PURCHASES_SQL = VALID_ROWS_SQL + """
SELECT sale_id, customer_id, sale_date, channel, campaign FROM valid_purchases
WHERE sale_date >= CAST((SELECT MAX(sale_date) FROM valid_purchases) - INTERVAL 6 MONTH AS DATE)
"""


def grand_totals(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """One row of control totals over valid lines and orders, also on empty input.

    The line totals are a single scalar subquery (one struct), so the plan scans each
    table once and never joins the two one-row aggregates.
    """
    lt = (
        with_line_money(lines)
        .agg(
            F.struct(
                F.count(F.lit(1)).alias("lines"),
                F.sum("quantity").alias("units"),
                F.sum("gross").alias("gross"),
                F.sum("discount").alias("discount"),
                F.sum("net").alias("net"),
            )
        )
        .scalar()
    )
    return purchases.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    ).select(
        lt.getField("lines").cast("bigint").alias("lines"),
        lt.getField("units").cast("bigint").alias("units"),
        money(lt.getField("gross")).alias("gross"),
        money(lt.getField("discount")).alias("discount"),
        money(lt.getField("net")).alias("net"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("buyers").cast("bigint").alias("buyers"),
        "first_sale_date",
        "last_sale_date",
    )


GRAND_TOTALS_SQL = VALID_ROWS_SQL + """,
lt AS (SELECT COUNT(*) AS lines, SUM(quantity) AS units, SUM(gross) AS gross, SUM(discount) AS discount,
              SUM(net) AS net FROM valid_lines),
st AS (SELECT COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS buyers, MIN(sale_date) AS first_sale_date,
              MAX(sale_date) AS last_sale_date FROM valid_purchases)
SELECT CAST(lines AS BIGINT) AS lines, CAST(units AS BIGINT) AS units, CAST(gross AS DECIMAL(38,2)) AS gross,
       CAST(discount AS DECIMAL(38,2)) AS discount, CAST(net AS DECIMAL(38,2)) AS net,
       CAST(orders AS BIGINT) AS orders, CAST(buyers AS BIGINT) AS buyers, first_sale_date, last_sale_date
FROM lt, st
"""


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have each number of distinct products, with their units.

    An order has few products, so they are gathered as one set: one shuffle, and no table of all
    orders' products in a task's memory.
    """
    per_order = lines.groupBy("sale_id").agg(
        F.size(F.collect_set("product_id")).alias("basket_size"), F.sum("quantity").alias("units")
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units")
    ).select(F.col("basket_size").cast("bigint").alias("basket_size"), "orders", "units")


BASKET_SIZE_DISTRIBUTION_SQL = VALID_ROWS_SQL + """,
per_order AS (SELECT sale_id, COUNT(DISTINCT product_id) AS basket_size, SUM(quantity) AS units
              FROM valid_lines GROUP BY sale_id)
SELECT CAST(basket_size AS BIGINT) AS basket_size, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(units) AS BIGINT) AS units
FROM per_order GROUP BY basket_size
"""


def category_month_revenue(products: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Gross, discount, net, cost and units per (category, month).

    Lines are summed per (product, month); each product row then adds them under its
    category, with cost = cost_price x units (the quantity sum skips null quantities
    exactly as the per-line cost does).
    """
    per_product_month = (
        product_month_lines(purchases, lines)
        .groupBy("product_id", "month")
        .agg(
            F.sum("gross").alias("gross"),
            F.sum("discount").alias("discount"),
            F.sum("net").alias("net"),
            F.sum("quantity").alias("units"),
        )
    )
    joined = per_product_month.join(products.select("product_id", "category", "cost_price"), "product_id")
    return joined.groupBy("category", "month").agg(
        money(F.sum("gross")).alias("gross"),
        money(F.sum("discount")).alias("discount"),
        money(F.sum("net")).alias("net"),
        money(F.sum(F.col("cost_price") * F.col("units"))).alias("cost"),
        F.sum("units").cast("bigint").alias("units"),
    )


CATEGORY_MONTH_REVENUE_SQL = VALID_ROWS_SQL + """
SELECT p.category, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       CAST(SUM(l.gross) AS DECIMAL(38,2)) AS gross, CAST(SUM(l.discount) AS DECIMAL(38,2)) AS discount,
       CAST(SUM(l.net) AS DECIMAL(38,2)) AS net, CAST(SUM(l.quantity * p.cost_price) AS DECIMAL(38,2)) AS cost,
       CAST(SUM(l.quantity) AS BIGINT) AS units
FROM valid_lines l
JOIN valid_products p ON l.product_id = p.product_id
JOIN valid_purchases s ON l.sale_id = s.sale_id
GROUP BY 1, 2
"""


# Lower bounds of the unit-price bands, in the shop's currency; the last band is open.
PRICE_BAND_BOUNDS = (0, 10, 25, 50, 100)


def price_band(price: Column, bounds=PRICE_BAND_BOUNDS) -> tuple[Column, Column]:
    """(band_low, band_high) of a unit price: the bounds around it, high null for the top band.

    A null price has no band (both null); a negative one gets a null low and the first
    bound as high.
    """
    edges = [Decimal(str(b)) for b in bounds]
    low = F.when(price.isNull() | (price < F.lit(edges[0])), F.lit(None))
    high = F.when(price.isNull(), F.lit(None)).when(price < F.lit(edges[0]), F.lit(edges[0]))
    for lo, hi in zip(edges, edges[1:]):
        low = low.when(price < F.lit(hi), F.lit(lo))
        high = high.when(price < F.lit(hi), F.lit(hi))
    low = low.otherwise(F.lit(edges[-1]))
    high = high.otherwise(F.lit(None))
    return low.cast(MONEY_TYPE), high.cast(MONEY_TYPE)


def category_price_bands(products: DataFrame, lines: DataFrame, bounds=PRICE_BAND_BOUNDS) -> DataFrame:
    """Lines, units and net revenue per category and unit-price band.

    Lines are summed per (product, band) before the catalogue join, so the hot
    product reaches it as a handful of rows.
    """
    low, high = price_band(F.col("unit_price"), bounds)
    per_product_band = (
        with_line_money(lines)
        .withColumn("band_low", low)
        .withColumn("band_high", high)
        .groupBy("product_id", "band_low", "band_high")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("net").alias("net"))
    )
    joined = per_product_band.join(products.select("product_id", "category"), "product_id")
    return joined.groupBy("category", "band_low", "band_high").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        money(F.sum("net")).alias("net"),
    )


CATEGORY_PRICE_BANDS_SQL = VALID_ROWS_SQL + """,
banded AS (
  SELECT l.*,
         CAST(CASE WHEN unit_price IS NULL OR unit_price < 0 THEN NULL
                   WHEN unit_price < 10 THEN 0 WHEN unit_price < 25 THEN 10
                   WHEN unit_price < 50 THEN 25 WHEN unit_price < 100 THEN 50 ELSE 100 END AS DECIMAL(12,2)) AS band_low,
         CAST(CASE WHEN unit_price IS NULL THEN NULL WHEN unit_price < 0 THEN 0
                   WHEN unit_price < 10 THEN 10 WHEN unit_price < 25 THEN 25
                   WHEN unit_price < 50 THEN 50 WHEN unit_price < 100 THEN 100 END AS DECIMAL(12,2)) AS band_high
  FROM valid_lines l)
SELECT p.category, b.band_low, b.band_high, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(b.quantity) AS BIGINT) AS units, CAST(SUM(b.net) AS DECIMAL(38,2)) AS net
FROM banded b JOIN valid_products p ON b.product_id = p.product_id
GROUP BY 1, 2, 3
"""


def country_month_revenue(customers: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Net, units and distinct buyers per (customer country, month).

    A buyer has one row per month and one per country, so rows of both are counted as they are.
    """
    known = with_month(purchases.where(F.col("customer_id").isNotNull()))
    per_customer_month = order_sums(known, lines, ["customer_id", "month"])
    listed = copies(customers, ["customer_id", "country"])
    joined = listed.join(per_customer_month, "customer_id")
    return joined.groupBy("country", "month").agg(
        money(F.sum(F.col("net") * F.col("copies"))).alias("net"),
        F.sum(F.col("units") * F.col("copies")).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("buyers"),
    )


COUNTRY_MONTH_REVENUE_SQL = VALID_ROWS_SQL + """
SELECT c.country, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       CAST(SUM(l.net) AS DECIMAL(38,2)) AS net, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS buyers
FROM valid_customers c
JOIN valid_purchases s ON c.customer_id = s.customer_id
JOIN valid_lines l ON s.sale_id = l.sale_id
GROUP BY 1, 2
"""


def monthly_net_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return monthly_net_revenue(t.purchases, t.lines)


def daily_net_with_previous_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return daily_net_with_previous(t.purchases, t.lines)


def customer_next_month_units_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return customer_next_month_units(t.purchases, t.lines)


def recent_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the six months up to the latest valid sale day in the data."""
    t = valid_tables(spark, root)
    return recent_purchases(t.purchases, as_of=t.purchases.agg(F.max("sale_date")).scalar())


def grand_totals_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return grand_totals(t.purchases, t.lines)


def basket_size_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return basket_size_distribution(t.lines)


def category_month_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables_by_order(spark, root)
    return category_month_revenue(t.products, t.purchases, t.lines)


def country_month_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return country_month_revenue(t.customers, t.purchases, t.lines)


def category_price_bands_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return category_price_bands(t.products, t.lines)
