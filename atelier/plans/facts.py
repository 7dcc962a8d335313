"""Fact-side building blocks shared by the analyses.

Money sums distribute over joins, so analyses by product or customer first sum lines at
that grain and only then join products or customers. The partial aggregation before the
shuffle folds a hot product or customer into one row per map task. Repeated dimension rows
still multiply exactly as a line-level join would, because every matching row contributes
the key's sums once.

Orders are different: they have few lines, which lie anywhere in the input. Sums per order made
before the shuffle would be almost as many as the lines, wider, and all in a task's memory at
once. So lines meet their order first and are summed there.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.measures import MONEY_SUM_TYPE, month_start
from atelier.sources.staging import PURCHASE_LINES, VALID_ROWS_SQL, Staging, load_valid, read_table

# Lines that one task sorts to join them with their orders.
TASK_LINES = 1_000_000


def valid_tables(spark: SparkSession, root: str) -> Staging:
    """Typed valid rows of the staging tables under ``root``."""
    return load_valid(spark, root)


def deal_by_order(df: DataFrame, lines: int) -> DataFrame:
    """``df`` dealt by sale_id among enough tasks for so many order ``lines``; a join with these deals them alike.

    The session's number of shuffle partitions does not grow with the tables. With it alone each task would
    sort more and more lines until they spill.
    """
    tasks = lines // TASK_LINES + 1
    if tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition("sale_id")
    return df.repartition(tasks, "sale_id")


def stored_lines(spark: SparkSession, root: str) -> int:
    """Number of order lines stored under ``root``, which Parquet keeps beside them."""
    return read_table(spark, root, PURCHASE_LINES).count()


def tables_by_order(spark: SparkSession, root: str) -> Staging:
    """As valid_tables, for analyses that join all orders with their lines: orders are dealt for that join."""
    t = valid_tables(spark, root)
    return replace(t, purchases=deal_by_order(t.purchases, stored_lines(spark, root)).hint("merge"))


def with_line_money(lines: DataFrame) -> DataFrame:
    """Lines with gross = quantity x unit_price and net = gross - discount."""
    return lines.withColumn("gross", F.col("quantity") * F.col("unit_price")).withColumn(
        "net", F.col("gross") - F.col("discount")
    )


def sale_sums(lines: DataFrame) -> DataFrame:
    """Per sale_id: sums of gross, discount, net and quantity over its lines, once these lie together."""
    return (
        with_line_money(lines.repartition("sale_id"))
        .groupBy("sale_id")
        .agg(
            F.sum("gross").alias("gross"),
            F.sum("discount").alias("discount"),
            F.sum("net").alias("net"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def product_month_lines(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with the month of their order and their money, dealt by product and month.

    Any one task meets few lines of a product's month, so sums made before the shuffle would be as many
    as the lines, and wider. Money is worked out after the last shuffle for the same reason.
    """
    dated = lines.join(with_month(purchases).select("sale_id", "month"), "sale_id")
    return with_line_money(dated.repartition("product_id", "month"))


def order_sums(purchases: DataFrame, lines: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Line sums grouped by order attributes, through the inner join on sale_id.

    Each repeated order row counts its lines again. No sums per order are made on the way.
    """
    return (
        with_line_money(purchases.join(lines, "sale_id"))
        .groupBy(*keys)
        .agg(
            F.sum("gross").alias("gross"),
            F.sum("discount").alias("discount"),
            F.sum("net").alias("net"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def priced_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sums needed to price lines at a product's cost later, grouped by ``keys``.

    profit of a line is quantity x unit_price - quantity x cost_price and is null when
    any operand is. For one product row with a non-null cost price the summed profit is
    therefore sum(gross) - cost_price x sum(quantity over lines whose gross is not null).
    """
    g = F.col("quantity") * F.col("unit_price")
    return (
        df.groupBy(*keys)
        .agg(
            F.sum(g).alias("gross"),
            F.sum(F.when(g.isNotNull(), F.col("quantity"))).alias("priced_units"),
        )
    )


def profit_of(priced: DataFrame) -> Column:
    """Summed profit of a priced_sums row joined with one product row (null if none)."""
    return F.col("gross") - F.col("cost_price") * F.col("priced_units")


def with_month(purchases: DataFrame, name: str = "month") -> DataFrame:
    """Orders with the first day of their sale month."""
    return purchases.withColumn(name, month_start(F.col("sale_date")))


def money(c: Column | str) -> Column:
    """A money sum at the reported decimal type."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY_SUM_TYPE)


def copies(df: DataFrame, keys: list[str], name: str = "copies") -> DataFrame:
    """How many rows carry each key combination; joins multiply by this."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


LINE_FACT_COLUMNS = (
    "sale_id", "product_id", "customer_id", "sale_date", "month", "channel", "campaign", "brand", "category",
    "quantity", "unit_price", "discount", "gross", "net", "cost", "profit", "margin",
)
LINE_FACT_SCHEMA = (
    "sale_id bigint, product_id bigint, customer_id bigint, sale_date date, month date, channel string, "
    "campaign string, brand string, category string, quantity int, unit_price decimal(12,2), discount decimal(12,2), "
    "gross decimal(38,2), net decimal(38,2), cost decimal(38,2), profit decimal(38,2), margin double"
)


def line_fact(products: DataFrame, purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """The typed order-line fact: each line matched with its order and its product rows.

    Inner joins on sale_id and product_id, so repeated rows on either side multiply. The
    money measures are exact to the cent; margin is (net - cost) / net in double, null
    when net is 0. Any null operand makes a measure null.

    Rows are gathered by month, so that a month is written to a few files however many tasks made
    its rows; large months are split over several tasks. The measures, most of a row's size, are
    worked out after that last shuffle.
    """
    sold = lines.join(products, "product_id").join(purchases, "sale_id").withColumn("month", month_start(F.col("sale_date")))
    fact = (
        sold.hint("rebalance", "month")
        .withColumn("gross", F.col("quantity") * F.col("unit_price"))
        .withColumn("net", F.col("gross") - F.col("discount"))
        .withColumn("cost", F.col("quantity") * F.col("cost_price"))
        .withColumn("profit", F.col("gross") - F.col("cost"))
    )
    margin = F.when(F.col("net") != 0, (F.col("net") - F.col("cost")).cast("double") / F.col("net").cast("double"))
    return fact.select(
        "sale_id", "product_id", "customer_id", "sale_date", "month", "channel", "campaign", "brand", "category",
        "quantity", "unit_price", "discount",
        money("gross").alias("gross"), money("net").alias("net"), money("cost").alias("cost"),
        money("profit").alias("profit"), margin.alias("margin"),
    )


def write_line_fact(fact: DataFrame, path: str) -> None:
    """Write a ``line_fact`` partitioned by month, replacing the table whole."""
    fact.write.mode("overwrite").option("compression", "zstd").partitionBy("month").parquet(path)


def read_line_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a written fact table back, its columns in their documented order; it may have no rows."""
    return spark.read.schema(LINE_FACT_SCHEMA).parquet(path).select(*LINE_FACT_COLUMNS)


LINE_FACT_SQL = VALID_ROWS_SQL + """
SELECT l.sale_id, l.product_id, s.customer_id, s.sale_date, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
       s.channel, s.campaign, p.brand, p.category, l.quantity, l.unit_price, l.discount,
       CAST(l.gross AS DECIMAL(38,2)) AS gross, CAST(l.net AS DECIMAL(38,2)) AS net,
       CAST(l.quantity * p.cost_price AS DECIMAL(38,2)) AS cost,
       CAST(l.gross - l.quantity * p.cost_price AS DECIMAL(38,2)) AS profit,
       CASE WHEN l.net <> 0 THEN CAST(l.net - l.quantity * p.cost_price AS DOUBLE) / CAST(l.net AS DOUBLE) END AS margin
FROM valid_lines l JOIN valid_purchases s ON l.sale_id = s.sale_id JOIN valid_products p ON l.product_id = p.product_id
"""


def line_fact_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact table from the staging tables under ``root``, write it by month, read it back."""
    from atelier.session import run_folder

    t = tables_by_order(spark, root)
    path = run_folder(spark, "line_fact", root) + "/fact"
    write_line_fact(line_fact(t.products, t.purchases, t.lines), path)
    return read_line_fact(spark, path)
