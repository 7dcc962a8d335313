"""Buyer-level summaries: repeat rate, recency-frequency-monetary inputs, streaks,
first purchases, lifetime figures, cohort retention and orders before signup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.measures import month_start, ratio
from atelier.operators.chains import longest_runs, month_index
from atelier.plans.facts import copies, money, sale_sums, valid_tables, with_line_money
from atelier.sources.staging import VALID_ROWS_SQL


def brand_loyalty_share(customers: DataFrame, products: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per country, the mean share of a buyer's net spend that goes to their most-bought brand.

    Buyers without a positive total are left out. A buyer listed in two countries counts in both.
    Lines are summed per buyer and product before the brands join, each product row adding them.
    """
    per_product = (
        with_line_money(lines)
        .join(purchases.where(F.col("customer_id").isNotNull()).select("sale_id", "customer_id"), "sale_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("net").alias("net"))
    )
    per_buyer = (
        per_product.join(copies(products, ["product_id", "brand"]), "product_id")
        .groupBy("customer_id", "brand")
        .agg(money(F.sum(F.col("net") * F.col("copies"))).alias("net"))
        .groupBy("customer_id")
        .agg(F.max("net").alias("most"), money(F.sum("net")).alias("total"))
        .where(F.col("total") > 0)
    )
    located = customers.select("customer_id", "country").distinct().join(per_buyer, "customer_id")
    return located.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(ratio(F.col("most"), F.col("total"))).alias("avg_share")
    )


BRAND_LOYALTY_SHARE_SQL = VALID_ROWS_SQL + """,
spend AS (
  SELECT s.customer_id, p.brand, SUM(l.net) AS net
  FROM valid_lines l JOIN valid_purchases s ON l.sale_id = s.sale_id JOIN valid_products p ON l.product_id = p.product_id
  WHERE s.customer_id IS NOT NULL GROUP BY 1, 2),
shares AS (
  SELECT customer_id, CAST(MAX(net) AS DOUBLE) / CAST(SUM(net) AS DOUBLE) AS share
  FROM spend GROUP BY customer_id HAVING SUM(net) > 0)
SELECT c.country, CAST(COUNT(*) AS BIGINT) AS customers, AVG(share) AS avg_share
FROM (SELECT DISTINCT customer_id, country FROM valid_customers) c JOIN shares USING (customer_id)
GROUP BY c.country
"""


def repeat_purchase_rate_by_country(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Share of buying customers with two or more distinct orders, per country as stored."""
    per_customer = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("sale_id").alias("orders")
    )
    located = customers.select("customer_id", "country").distinct().join(per_customer, "customer_id")
    out = located.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("orders") >= 2, 1)).alias("repeaters")
    )
    return out.select("country", "buyers", "repeaters", ratio(F.col("repeaters"), F.col("buyers")).alias("rate"))


REPEAT_PURCHASE_RATE_BY_COUNTRY_SQL = VALID_ROWS_SQL + """,
per AS (
  SELECT c.country, c.customer_id, COUNT(DISTINCT s.sale_id) AS orders
  FROM valid_customers c JOIN valid_purchases s ON c.customer_id = s.customer_id
  GROUP BY 1, 2)
SELECT country, CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeaters,
       CAST(COUNT(*) FILTER (WHERE orders >= 2) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS rate
FROM per GROUP BY country
"""


def _as_date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(as_of).cast("date")


def customer_recency_frequency_monetary(purchases: DataFrame, lines: DataFrame, as_of=None) -> DataFrame:
    """Per buyer as of a day: days since the last order, distinct orders and net spend.

    Orders after ``as_of`` are ignored. Lines meet their order and are summed there, so that a buyer's
    orders are counted as they are; monetary is null when none of them has a line.
    """
    day = _as_date(as_of)
    orders = purchases.where(F.col("customer_id").isNotNull() & (F.col("sale_date") <= day)).select(
        "sale_id", "customer_id", "sale_date"
    )
    per_order = (
        with_line_money(orders.join(lines, "sale_id", "left"))
        .groupBy("sale_id", "customer_id")
        .agg(F.max("sale_date").alias("sale_date"), F.sum("net").alias("net"))
    )
    return per_order.groupBy("customer_id").agg(
        F.datediff(day, F.max("sale_date")).cast("int").alias("recency_days"),
        F.count("sale_id").alias("frequency"),
        money(F.sum("net")).alias("monetary"),
    )


CUSTOMER_RECENCY_FREQUENCY_MONETARY_SQL = VALID_ROWS_SQL + """,
as_of AS (SELECT MAX(sale_date) AS d FROM valid_purchases),
orders AS (
  SELECT s.* FROM valid_purchases s, as_of
  WHERE s.customer_id IS NOT NULL AND s.sale_date <= as_of.d)
SELECT o.customer_id,
       CAST(date_diff('day', MAX(o.sale_date), (SELECT d FROM as_of)) AS INTEGER) AS recency_days,
       CAST(COUNT(DISTINCT o.sale_id) AS BIGINT) AS frequency,
       CAST(SUM(l.net) AS DECIMAL(38,2)) AS monetary
FROM orders o LEFT JOIN valid_lines l ON o.sale_id = l.sale_id
GROUP BY o.customer_id
"""


def customer_month_streaks(purchases: DataFrame) -> DataFrame:
    """Each buyer's longest run of consecutive order months (earliest on ties)."""
    months = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", month_start(F.col("sale_date")).alias("month"))
        .distinct()
    )
    return longest_runs(months, "customer_id", "month")


CUSTOMER_MONTH_STREAKS_SQL = VALID_ROWS_SQL + """,
months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month
  FROM valid_purchases WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
runs AS (
  SELECT customer_id, month,
         (year(month) * 12 + month(month)) - ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month) AS grp
  FROM months),
lens AS (
  SELECT customer_id, grp, COUNT(*) AS len, MIN(month) AS start FROM runs GROUP BY 1, 2),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY len DESC, start ASC) AS r,
         SUM(len) OVER (PARTITION BY customer_id) AS active
  FROM lens)
SELECT customer_id, CAST(len AS INTEGER) AS longest, start AS streak_start, CAST(active AS BIGINT) AS active_months
FROM ranked WHERE r = 1
"""


def first_purchase_per_customer(purchases: DataFrame) -> DataFrame:
    """Each buyer's first order (earliest day, then smallest sale_id) with its channel and campaign."""
    known = purchases.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    first = known.groupBy("customer_id").agg(
        F.min(F.struct("sale_date", "sale_id", "channel", "campaign")).alias("first"),
        F.count_distinct("sale_id").alias("order_count"),
    )
    return first.select(
        "customer_id",
        F.col("first.sale_id").alias("sale_id"),
        F.col("first.sale_date").alias("sale_date"),
        F.col("first.channel").alias("channel"),
        F.col("first.campaign").alias("campaign"),
        "order_count",
    )


FIRST_PURCHASE_PER_CUSTOMER_SQL = VALID_ROWS_SQL + """,
known AS (SELECT * FROM valid_purchases WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
                               ORDER BY sale_date, sale_id, channel NULLS FIRST, campaign NULLS FIRST) AS r,
         COUNT(DISTINCT sale_id) OVER (PARTITION BY customer_id) AS order_count
  FROM known)
SELECT customer_id, sale_id, sale_date, channel, campaign, CAST(order_count AS BIGINT) AS order_count
FROM ranked WHERE r = 1
"""


def campaign_acquisition_value(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per channel and campaign of buyers' first orders: buyers acquired and their lifetime net.

    A buyer is credited to the channel and campaign of their first order (as in
    first_purchase_per_customer). Their lifetime net covers the lines of all their
    orders, whatever the date; a buyer whose orders have no priced lines adds 0.
    Lines are summed per order and orders per buyer before any join, so the hot
    guest account reaches the joins as one row.
    """
    first = first_purchase_per_customer(purchases).select("customer_id", "channel", "campaign")
    per_order = sale_sums(lines).select("sale_id", "net")
    spend = (
        purchases.where(F.col("customer_id").isNotNull())
        .select("sale_id", "customer_id")
        .join(per_order, "sale_id")
        .groupBy("customer_id")
        .agg(F.sum("net").alias("lifetime_net"))
    )
    credited = first.join(spend, "customer_id", "left").withColumn(
        "lifetime_net", F.coalesce(F.col("lifetime_net"), F.lit(0))
    )
    return (
        credited.groupBy("channel", "campaign")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("lifetime_net").alias("net"))
        .select(
            "channel",
            "campaign",
            F.col("buyers").cast("bigint").alias("buyers"),
            money(F.col("net")).alias("net"),
            ratio(F.col("net"), F.col("buyers")).alias("net_per_buyer"),
        )
    )


CAMPAIGN_ACQUISITION_VALUE_SQL = VALID_ROWS_SQL + """,
known AS (SELECT * FROM valid_purchases WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
ranked AS (
  SELECT customer_id, channel, campaign,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY sale_date, sale_id, channel NULLS FIRST, campaign NULLS FIRST) AS r
  FROM known),
spend AS (
  SELECT s.customer_id, SUM(l.net) AS net
  FROM valid_purchases s JOIN valid_lines l ON l.sale_id = s.sale_id
  WHERE s.customer_id IS NOT NULL
  GROUP BY 1)
SELECT r.channel, r.campaign, CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COALESCE(SUM(sp.net), 0) AS DECIMAL(38,2)) AS net,
       CAST(COALESCE(SUM(sp.net), 0) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS net_per_buyer
FROM ranked r LEFT JOIN spend sp ON sp.customer_id = r.customer_id
WHERE r.r = 1
GROUP BY 1, 2
"""


def customer_channel_switching(purchases: DataFrame) -> DataFrame:
    """Buyers whose dated orders span more than one sales channel, with first and latest channel.

    The first order is the earliest by day, then smallest sale_id; the latest is the
    newest by day, then largest sale_id. Each buyer's orders are folded into one row by
    an aggregation that combines on the map side, so the guest account is no hot task.
    """
    known = purchases.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    per_buyer = known.groupBy("customer_id").agg(
        F.count_distinct("channel").alias("channels"),
        F.count_distinct("sale_id").alias("orders"),
        F.min(F.struct("sale_date", "sale_id", "channel")).alias("first"),
        F.max(F.struct("sale_date", "sale_id", "channel")).alias("latest"),
    )
    return per_buyer.where(F.col("channels") > 1).select(
        "customer_id",
        F.col("channels").cast("bigint").alias("channels"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("first.channel").alias("first_channel"),
        F.col("latest.channel").alias("latest_channel"),
    )


CUSTOMER_CHANNEL_SWITCHING_SQL = VALID_ROWS_SQL + """,
known AS (SELECT * FROM valid_purchases WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
firsts AS (
  SELECT customer_id, channel AS first_channel,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id, channel NULLS FIRST) AS r
  FROM known),
lasts AS (
  SELECT customer_id, channel AS latest_channel,
         ROW_NUMBER() OVER (PARTITION BY customer_id
                            ORDER BY sale_date DESC, sale_id DESC, channel DESC NULLS LAST) AS r
  FROM known),
agg AS (
  SELECT customer_id, COUNT(DISTINCT channel) AS channels, COUNT(DISTINCT sale_id) AS orders
  FROM known GROUP BY 1)
SELECT a.customer_id, CAST(a.channels AS BIGINT) AS channels, CAST(a.orders AS BIGINT) AS orders,
       f.first_channel, l.latest_channel
FROM agg a
JOIN firsts f ON f.customer_id = a.customer_id AND f.r = 1
JOIN lasts l ON l.customer_id = a.customer_id AND l.r = 1
WHERE a.channels > 1
"""


def customer_lifetime_summary(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per buyer with a joined line: first and last order day, orders, lines, units, net, products.

    Lines are summed per order before buyers are, and distinct products counted apart, so no line is
    copied for a distinct count.
    """
    known = purchases.where(F.col("customer_id").isNotNull()).select("sale_id", "customer_id", "sale_date")
    per_order = known.join(sale_sums(lines), "sale_id").groupBy("customer_id", "sale_id").agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"), *[F.sum(c).alias(c) for c in ("lines", "units", "net")]
    )
    summed = per_order.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        money(F.sum("net")).alias("net"),
    )
    bought = known.select("sale_id", "customer_id").join(lines.select("sale_id", "product_id"), "sale_id")
    products = bought.select("customer_id", "product_id").distinct().groupBy("customer_id").agg(F.count("product_id").alias("products"))
    return summed.join(products, "customer_id")


CUSTOMER_LIFETIME_SUMMARY_SQL = VALID_ROWS_SQL + """
SELECT s.customer_id, MIN(s.sale_date) AS first_date, MAX(s.sale_date) AS last_date,
       CAST(COUNT(DISTINCT s.sale_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(l.quantity) AS BIGINT) AS units, CAST(SUM(l.net) AS DECIMAL(38,2)) AS net,
       CAST(COUNT(DISTINCT l.product_id) AS BIGINT) AS products
FROM valid_purchases s JOIN valid_lines l ON s.sale_id = l.sale_id
WHERE s.customer_id IS NOT NULL
GROUP BY s.customer_id
"""


def cohort_retention_matrix(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct buyers per signup cohort and whole months since signup (negative before)."""
    bought = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", month_start(F.col("sale_date")).alias("month"))
        .distinct()
    )
    cohorts = (
        customers.where(F.col("signup_date").isNotNull())
        .select("customer_id", month_start(F.col("signup_date")).alias("cohort_month"))
        .distinct()
    )
    joined = cohorts.join(bought, "customer_id").withColumn(
        "month_offset", (month_index(F.col("month")) - month_index(F.col("cohort_month"))).cast("int")
    )
    return joined.groupBy("cohort_month", "month_offset").agg(F.count_distinct("customer_id").alias("buyers"))


COHORT_RETENTION_MATRIX_SQL = VALID_ROWS_SQL + """
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
       CAST((year(s.sale_date) * 12 + month(s.sale_date)) - (year(c.signup_date) * 12 + month(c.signup_date))
            AS INTEGER) AS month_offset,
       CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS buyers
FROM valid_customers c JOIN valid_purchases s ON c.customer_id = s.customer_id
WHERE c.signup_date IS NOT NULL AND s.sale_date IS NOT NULL
GROUP BY 1, 2
"""


def customer_churn_by_cohort(customers: DataFrame, purchases: DataFrame, as_of=None, months: int = 3) -> DataFrame:
    """Per signup cohort: buyers, those with no order in the ``months`` before ``as_of``, and their share.

    A buyer has at least one dated order on or before ``as_of``; later orders are
    ignored. A buyer is churned when their last such order is before ``as_of`` minus
    ``months`` calendar months. Orders are reduced to one last day per buyer before
    the join, so the hot guest account reaches it as one row.
    """
    day = _as_date(as_of)
    last = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull() & (F.col("sale_date") <= day))
        .groupBy("customer_id")
        .agg(F.max("sale_date").alias("last_date"))
    )
    cohorts = (
        customers.where(F.col("signup_date").isNotNull())
        .select("customer_id", month_start(F.col("signup_date")).alias("cohort_month"))
        .distinct()
    )
    churned = F.when(F.col("last_date") < F.add_months(day, -months), 1).otherwise(0)
    per_cohort = cohorts.join(last, "customer_id").groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum(churned).alias("churned")
    )
    return per_cohort.select(
        "cohort_month",
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("churned").cast("bigint").alias("churned"),
        ratio(F.col("churned"), F.col("buyers")).alias("churn_rate"),
    )


CUSTOMER_CHURN_BY_COHORT_SQL = VALID_ROWS_SQL + """,
as_of AS (SELECT MAX(sale_date) AS d FROM valid_purchases),
last AS (
  SELECT s.customer_id, MAX(s.sale_date) AS last_date
  FROM valid_purchases s, as_of
  WHERE s.customer_id IS NOT NULL AND s.sale_date IS NOT NULL AND s.sale_date <= as_of.d
  GROUP BY 1),
cohorts AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
  FROM valid_customers WHERE signup_date IS NOT NULL),
flagged AS (
  SELECT c.cohort_month,
         CASE WHEN l.last_date < CAST(as_of.d - INTERVAL 3 MONTH AS DATE) THEN 1 ELSE 0 END AS churned
  FROM cohorts c JOIN last l ON l.customer_id = c.customer_id, as_of)
SELECT cohort_month, CAST(COUNT(*) AS BIGINT) AS buyers, CAST(SUM(churned) AS BIGINT) AS churned,
       CAST(SUM(churned) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS churn_rate
FROM flagged GROUP BY 1
"""


def purchases_before_signup(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct orders dated before their buyer's signup day, with the gap in days."""
    orders = purchases.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        "sale_id", "customer_id", "sale_date"
    ).distinct()
    signups = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date").distinct()
    joined = orders.join(signups, "customer_id").where(F.col("sale_date") < F.col("signup_date"))
    return joined.select(
        "sale_id",
        "customer_id",
        "sale_date",
        "signup_date",
        F.datediff("signup_date", "sale_date").cast("int").alias("days_before"),
    )


PURCHASES_BEFORE_SIGNUP_SQL = VALID_ROWS_SQL + """
SELECT DISTINCT s.sale_id, s.customer_id, s.sale_date, c.signup_date,
       CAST(date_diff('day', s.sale_date, c.signup_date) AS INTEGER) AS days_before
FROM valid_purchases s JOIN valid_customers c ON s.customer_id = c.customer_id
WHERE s.sale_date < c.signup_date
"""


def repeat_purchase_rate_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return repeat_purchase_rate_by_country(t.customers, t.purchases)


def customer_recency_frequency_monetary_job(spark: SparkSession, root: str) -> DataFrame:
    """As of the latest valid sale day in the data."""
    t = valid_tables(spark, root)
    return customer_recency_frequency_monetary(t.purchases, t.lines, as_of=t.purchases.agg(F.max("sale_date")).scalar())


def customer_month_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return customer_month_streaks(t.purchases)


def first_purchase_per_customer_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return first_purchase_per_customer(t.purchases)


def customer_lifetime_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return customer_lifetime_summary(t.purchases, t.lines)


def cohort_retention_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return cohort_retention_matrix(t.customers, t.purchases)


def purchases_before_signup_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return purchases_before_signup(t.customers, t.purchases)


def campaign_acquisition_value_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return campaign_acquisition_value(t.purchases, t.lines)


def customer_churn_by_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    """As of the latest valid sale day in the data, with a three-month window."""
    t = valid_tables(spark, root)
    return customer_churn_by_cohort(t.customers, t.purchases, as_of=t.purchases.agg(F.max("sale_date")).scalar())


def customer_channel_switching_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_channel_switching(valid_tables(spark, root).purchases)


def brand_loyalty_share_job(spark: SparkSession, root: str) -> DataFrame:
    t = valid_tables(spark, root)
    return brand_loyalty_share(t.customers, t.products, t.purchases, t.lines)
