"""What each buyer is expected to spend over the coming year, learned from past orders.

Two habits decide it: how often a buyer orders, and whether they still do. Time before the
forecast day is cut into months counted back from it. While active, a buyer orders in a month
with a chance of their own; after each month they may stop for good, again with a chance of
their own. Both chances follow beta distributions over all buyers, whose four parameters
are fitted by maximum likelihood. A buyer's likelihood depends on three counts only, so Spark
sums buyers by those counts and the fit reads the sums. What a buyer spends in a month with
orders is their own mean, drawn towards that of all buyers the fewer months they have.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.measures import MONEY_SUM_TYPE
from atelier.plans.facts import order_sums, valid_tables
from atelier.session import materialize

# Orders from before this many months count as made then; it bounds the number of distinct counts.
MOST_MONTHS = 60
YEAR_MONTHS = 12
_COUNTS = ("repeats", "last", "age")


def month_spend(purchases: DataFrame, lines: DataFrame, before: date) -> DataFrame:
    """Net per buyer and month with an order, months counted back from ``before`` (0 is the latest).

    Orders of later days, and those without buyer or date, take no part; null nets add 0.
    """
    past = purchases.where(F.col("customer_id").isNotNull() & (F.col("sale_date") < F.lit(before)))
    back = F.ceil(F.months_between(F.lit(before), "sale_date")) - 1
    past = past.withColumn("back", F.least(back, F.lit(MOST_MONTHS)).cast("int"))
    with_lines = order_sums(past, lines, ["customer_id", "back"]).select("customer_id", "back", "net")
    without = past.select("customer_id", "back", F.lit(0).cast(MONEY_SUM_TYPE).alias("net"))
    return with_lines.unionByName(without).groupBy("customer_id", "back").agg(F.coalesce(F.sum("net"), F.lit(0)).alias("net"))


def buyer_habits(spend: DataFrame) -> DataFrame:
    """Per buyer: months since the first order (``age``), months with later orders and the last of them.

    ``last`` counts from the first order on. ``months``, ``net`` and ``squares`` sum up the months with orders.
    """
    net = F.col("net").cast("double")
    return spend.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("repeats"),
        (F.max("back") - F.min("back")).alias("last"),
        F.max("back").alias("age"),
        F.count(F.lit(1)).alias("months"),
        F.sum(net).alias("net"),
        F.sum(net * net).alias("squares"),
    )


def _rising(start: float, count: int) -> np.ndarray:
    """Logarithms of start, start (start + 1), ... : the k-th entry is that of k factors."""
    return np.concatenate(([0.0], np.cumsum(np.log(start + np.arange(count)))))


def likelihood(parameters: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely each row (repeats, last, age) is, orders falling in these very months.

    ``parameters`` are those of the beta distributions of the chance to order in a month
    and of the chance to stop after one.
    """
    order_a, order_b, stop_a, stop_b = parameters
    repeats, last, age = counts.T
    most = int(age.max()) + 2
    a, b, ab = _rising(order_a, most), _rising(order_b, most), _rising(order_a + order_b, most)
    stay, all_ = _rising(stop_b, most), _rising(stop_a + stop_b, most)

    def orders(months: np.ndarray) -> np.ndarray:
        return a[repeats] + b[months - repeats] - ab[months]

    total = np.exp(orders(age) + stay[age] - all_[age])  # still active
    for more in range(int((age - last).max())):  # stopped this many months after the last order
        rows = last + more < age
        active = np.where(rows, last + more, last)
        total += rows * stop_a * np.exp(orders(active) + stay[active] - all_[active + 1])
    return total


def expected_months(parameters: np.ndarray, counts: np.ndarray, ahead: int = YEAR_MONTHS) -> np.ndarray:
    """For each row of counts, the expected number of the coming ``ahead`` months with an order."""
    order_a, order_b, stop_a, stop_b = parameters
    repeats, _, age = counts.T
    most = int(age.max()) + ahead + 2
    a, b, ab = _rising(order_a, most), _rising(order_b, most), _rising(order_a + order_b, most)
    stay, all_ = _rising(stop_b, most), _rising(stop_a + stop_b, most)
    again = a[repeats + 1] + b[age - repeats] - ab[age + 1]
    later = sum(np.exp(again + stay[age + i] - all_[age + i]) for i in range(1, ahead + 1))
    return later / likelihood(parameters, counts)


def fit_habits(counts: np.ndarray, buyers: np.ndarray) -> np.ndarray:
    """Parameters that make the counts of all buyers most likely.

    Tries steps up and down in each parameter's logarithm, and halves them when none helps.
    """
    best, step = np.zeros(4), 1.0

    def score(logs: np.ndarray) -> float:
        return float(buyers @ np.log(np.maximum(likelihood(np.exp(logs), counts), 1e-300)))

    value = score(best)
    while step > 0.005:
        tried = [np.clip(best + sign * step * row, -7, 7) for row in np.eye(4) for sign in (1, -1)]
        values = [score(t) for t in tried]
        if max(values) > value + 1e-9:
            best, value = tried[int(np.argmax(values))], max(values)
        else:
            step /= 2
    return np.exp(best)


def _pull(habits: DataFrame) -> tuple[float, float]:
    """Mean net of a month with orders, and how many such months it counts for beside a buyer's own.

    That is the variance between a buyer's months over the variance between buyers. The first is
    taken relative to the buyer's mean, so that a few accounts with huge sums do not decide it.
    """
    mean = F.col("net") / F.col("months")
    own = (F.col("squares") - F.col("net") * mean) / (F.col("months") - 1) / (mean * mean)
    sums = habits.agg(
        F.avg(mean).alias("mean"),
        F.var_samp(mean).alias("spread"),
        F.avg(F.when((F.col("months") > 1) & (mean > 0), own)).alias("within"),
        F.avg(1 / F.col("months")).alias("inverse"),
    ).first()
    if not sums.within or not sums.spread or not sums.mean:
        return sums.mean or 0.0, 1.0
    between = sums.spread / sums.mean**2 - sums.within * sums.inverse
    return sums.mean, sums.within / max(between, 0.01 * sums.within)


def buyer_value_forecast(purchases: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Per buyer with an order before ``as_of``: expected and actual net of the year from that day on.

    The forecast reads earlier orders alone.
    """
    habits = materialize(buyer_habits(month_spend(purchases, lines, as_of)), "buyer_value")
    # At most one row per combination of three counts up to MOST_MONTHS, whatever the number of buyers.
    rows = habits.groupBy(*_COUNTS).agg(F.count(F.lit(1)).alias("buyers")).collect()
    counts = np.array([[r[c] for c in _COUNTS] for r in rows], int).reshape(-1, 3)
    months = expected_months(fit_habits(counts, np.array([r.buyers for r in rows])), counts).tolist() if rows else []
    spark = habits.sparkSession
    ahead = spark.createDataFrame(
        [(*map(int, c), m) for c, m in zip(counts, months)], "repeats int, last int, age int, expected_months double"
    )
    mean, weight = _pull(habits)
    per_month = (F.col("net") + mean * weight) / (F.col("months") + weight)
    forecast = habits.join(ahead, list(_COUNTS)).select("customer_id", (F.col("expected_months") * per_month).alias("expected_net"))

    end = F.add_months(F.lit(as_of), YEAR_MONTHS)
    year = purchases.where((F.col("sale_date") >= F.lit(as_of)) & (F.col("sale_date") < end))
    actual = order_sums(year, lines, ["customer_id"]).select("customer_id", "net")
    return forecast.join(actual, "customer_id", "left").select(
        "customer_id", "expected_net", F.coalesce("net", F.lit(0)).cast(MONEY_SUM_TYPE).alias("actual_net")
    )


def buyer_value_forecast_job(spark: SparkSession, root: str, as_of: date = date(2025, 1, 1)) -> DataFrame:
    t = valid_tables(spark, root)
    return buyer_value_forecast(t.purchases, t.lines, as_of)
