"""What revenue to expect: the coming months of each category, and days that are far from usual."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.functions.measures import MONEY_SUM_TYPE
from atelier.plans.facts import money, order_sums, tables_by_order
from atelier.plans.orders import category_month_revenue
from atelier.session import materialize

RECENT_MONTHS = 6
NEIGHBOUR_DAYS = 15
MOST_SPREADS = 5


def _shift(month: date, months: int) -> date:
    year, place = divmod(month.year * 12 + month.month - 1 + months, 12)
    return date(year, place + 1, 1)


def shop_outlook(past: dict[date, float], as_of: date, months: int) -> list[tuple[date, float]]:
    """Expected net of the whole shop in each of ``months`` months from ``as_of`` on.

    ``past`` holds the net of earlier months. A month is expected to bring what it did a year before,
    times the growth of the latest months over the same ones a year before them. Without a
    year of history it brings the mean of the latest months.
    """
    latest = [past.get(_shift(as_of, -i), 0.0) for i in range(1, RECENT_MONTHS + 1)]
    earlier = [past.get(_shift(as_of, -i - 12), 0.0) for i in range(1, RECENT_MONTHS + 1)]
    growth = sum(latest) / sum(earlier) if sum(earlier) > 0 and sum(latest) > 0 else 1.0
    found = []
    for i in range(months):
        years = i // 12 + 1
        before = past.get(_shift(as_of, i - 12 * years))
        found.append((_shift(as_of, i), sum(latest) / RECENT_MONTHS if before is None else before * growth**years))
    return found


def revenue_forecast(products: DataFrame, purchases: DataFrame, lines: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Expected and actual net per category and month, for ``months`` months from the first day ``as_of`` on.

    The season and growth are the whole shop's, since a single category's are too noisy; each
    category gets its share of the last twelve months. The forecast reads earlier orders alone.
    Every category sold before ``as_of`` has a row for every month; null is a category.
    """
    monthly = category_month_revenue(products, purchases.where("sale_date is not null"), lines)
    monthly = materialize(monthly.select("category", "month", F.coalesce("net", F.lit(0)).alias("net")), "revenue_forecast")
    past = monthly.where(F.col("month") < F.lit(as_of))
    totals = {r["month"]: float(r["net"]) for r in past.groupBy("month").agg(F.sum("net").alias("net")).collect()}  # a row per month
    ahead = shop_outlook(totals, as_of, months)
    year = sum(v for m, v in totals.items() if m >= _shift(as_of, -12))
    recent = F.when(F.col("month") >= F.lit(_shift(as_of, -12)), F.col("net")).otherwise(0)
    share = F.greatest(F.sum(recent).cast("double"), F.lit(0.0)) / F.lit(year if year > 0 else 1.0)
    rows = [F.struct(F.lit(m).alias("month"), F.lit(v).alias("shop_net")) for m, v in ahead]
    forecast = past.groupBy("category").agg(share.alias("share")).select("category", "share", F.explode(F.array(*rows)).alias("row"))
    actual = monthly.select(F.col("category").alias("sold"), F.col("month").alias("sold_month"), "net")
    same = F.col("category").eqNullSafe(F.col("sold")) & (F.col("row.month") == F.col("sold_month"))
    return forecast.join(actual, same, "left").select(
        "category",
        "row.month",
        (F.col("share") * F.col("row.shop_net")).alias("forecast_net"),
        F.coalesce("net", F.lit(0)).cast(MONEY_SUM_TYPE).alias("actual_net"),
    )


def _median(values: Column) -> Column:
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def revenue_anomalies(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Net per sale day beside the usual net around it, and whether it is too far from that.

    The usual net is the median of the days up to NEIGHBOUR_DAYS away. Their median distance from
    it says how much days differ around that time; a day is an anomaly at more than MOST_SPREADS
    times that distance, above or below. Medians ignore a few other wrong days nearby. A day
    without neighbours is usual.
    """
    net = order_sums(purchases.where("sale_date is not null"), lines, ["sale_date"]).select("sale_date", money("net").alias("net"))
    # One row per day, so a single sorted pass over all of them is short.
    near = Window.orderBy(F.unix_date("sale_date")).rangeBetween(-NEIGHBOUR_DAYS, NEIGHBOUR_DAYS)
    day = F.struct("sale_date", F.coalesce("net", F.lit(0)).cast("double").alias("net"))
    others = F.filter(F.collect_list(day).over(near), lambda d: d["sale_date"] != F.col("sale_date"))
    around = net.withColumn("others", F.transform(others, lambda d: d["net"]))
    usual = around.withColumn("expected_net", F.coalesce(_median(F.col("others")), F.col("net").cast("double"), F.lit(0.0)))
    spread = _median(F.transform("others", lambda n: F.abs(n - F.col("expected_net"))))
    off = F.abs(F.coalesce(F.col("net").cast("double"), F.lit(0.0)) - F.col("expected_net"))
    return usual.select("sale_date", "net", "expected_net", F.coalesce(off > MOST_SPREADS * spread, F.lit(False)).alias("anomaly"))


def revenue_forecast_job(spark: SparkSession, root: str, as_of: date = date(2025, 7, 1)) -> DataFrame:
    t = tables_by_order(spark, root)
    return revenue_forecast(t.products, t.purchases, t.lines, as_of)
