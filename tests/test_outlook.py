"""Forecasts and anomalies: their error, and that they read earlier orders alone."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from atelier.plans import buyer_value, outlook
from atelier.plans.facts import order_sums, valid_tables
from conftest import sf_dir

LINES = "sale_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), discount decimal(12,2)"


def month_by_month(parameters, repeats, last, age):
    """The chance of orders in given months, over every month in which the buyer may have stopped."""
    order_a, order_b, stop_a, stop_b = parameters
    total = 0.0
    for active in range(last, age + 1):
        chance, a, b = 1.0, order_a, order_b
        for bought in [True] * repeats + [False] * (active - repeats):  # the order of the months does not matter
            chance *= (a if bought else b) / (a + b)
            a, b = a + bought, b + (not bought)
        go, stay = stop_a, stop_b
        for _ in range(active):
            chance *= stay / (go + stay)
            stay += 1
        total += chance * (1.0 if active == age else go / (go + stay))
    return total


def test_likelihood_equals_every_way_to_stop_and_adds_up_to_one():
    parameters = np.array([0.8, 2.5, 0.6, 4.0])
    histories = list(product([0, 1], repeat=5))
    counts = np.array([(sum(h), max([k + 1 for k, x in enumerate(h) if x], default=0), 5) for h in histories])
    found = buyer_value.likelihood(parameters, counts)
    assert np.allclose(found, [month_by_month(parameters, *c) for c in counts.tolist()])
    assert np.isclose(found.sum(), 1)
    # One month ahead: the chance that a history goes on with an order.
    longer = buyer_value.likelihood(parameters, np.array([(r + 1, 6, 6) for r, _, _ in counts.tolist()]))
    assert np.allclose(buyer_value.expected_months(parameters, counts, 1), longer / found)


def test_buyer_value_beats_last_year_and_ignores_later_orders(spark):
    day = date(2025, 1, 1)
    t = valid_tables(spark, sf_dir("sf0.01"))
    found = buyer_value.buyer_value_forecast(t.purchases, t.lines, day).toPandas().set_index("customer_id").astype(float)
    year = t.purchases.where((F.col("sale_date") >= "2024-01-01") & (F.col("sale_date") < F.lit(day)))
    last = order_sums(year, t.lines, ["customer_id"]).select("customer_id", F.col("net").cast("double")).toPandas()
    last = last.dropna().set_index("customer_id").net.reindex(found.index).fillna(0)
    assert (found.expected_net - found.actual_net).abs().sum() < (last - found.actual_net).abs().sum()
    assert 0.5 < found.expected_net.sum() / found.actual_net.sum() < 2
    earlier = t.purchases.where(F.col("sale_date") < F.lit(day))
    again = buyer_value.buyer_value_forecast(earlier, t.lines, day).toPandas().set_index("customer_id")
    assert np.allclose(again.expected_net.reindex(found.index), found.expected_net, rtol=1e-6) and not again.actual_net.astype(float).any()


def test_buyers_without_lines_or_history(spark):
    purchases = spark.createDataFrame(
        [(1, 5, date(2024, 9, 1)), (2, None, date(2024, 9, 1)), (3, 6, date(2025, 2, 2))], "sale_id int, customer_id int, sale_date date"
    )
    lines = spark.createDataFrame([], LINES)
    rows = buyer_value.buyer_value_forecast(purchases, lines, date(2025, 1, 1)).collect()
    assert [tuple(r) for r in rows] == [(5, 0.0, Decimal("0.00"))]
    assert buyer_value.buyer_value_forecast(purchases.limit(0), lines, date(2025, 1, 1)).count() == 0


def test_revenue_forecast_beats_last_year_and_ignores_later_orders(spark):
    day = date(2025, 7, 1)
    t = valid_tables(spark, sf_dir("sf0.01"))
    rows = outlook.revenue_forecast(t.products, t.purchases, t.lines, day).collect()
    earlier = t.purchases.where(F.col("sale_date") < F.lit(day))
    again = outlook.revenue_forecast(t.products, earlier, t.lines, day).collect()
    key = lambda r: (r.category or "", r.month)
    assert np.allclose([r.forecast_net for r in sorted(rows, key=key)], [r.forecast_net for r in sorted(again, key=key)])
    assert len(rows) == 6 * len({r.category for r in rows})
    monthly = outlook.category_month_revenue(t.products, t.purchases, t.lines).collect()
    before = {(r.category, r.month): float(r.net or 0) for r in monthly}
    naive = sum(abs(before.get((r.category, r.month.replace(year=2024)), 0) - float(r.actual_net)) for r in rows)
    assert sum(abs(r.forecast_net - float(r.actual_net)) for r in rows) < 0.6 * naive
    assert outlook.revenue_forecast(t.products, t.purchases.limit(0), t.lines, day).count() == 0


def test_shop_outlook_repeats_the_season_and_its_growth():
    past = {date(2023 + k // 12, k % 12 + 1, 1): 100.0 * 2 ** (k // 12) + k % 12 for k in range(24)}
    ahead = dict(outlook.shop_outlook(past, date(2025, 1, 1), 14))
    assert list(ahead)[-1] == date(2026, 2, 1)
    growth = 1251 / 651  # July to December of 2024 over those of 2023
    assert np.allclose([ahead[date(2025, 1, 1)], ahead[date(2026, 1, 1)]], [200 * growth, 200 * growth**2])
    assert outlook.shop_outlook({date(2025, 6, 1): 60.0}, date(2025, 7, 1), 1) == [(date(2025, 7, 1), 10.0)]


def test_planted_days_are_anomalies(spark):
    draw = random.Random(9)
    days = [date(2025, 1, 1) + timedelta(k) for k in range(120)]
    # Made up for the test: one day loaded three times and one that lost most of its orders.
    factor = {days[40]: 3, days[41]: 0.2}
    net = {d: round((100 + k) * draw.uniform(0.9, 1.1) * factor.get(d, 1), 2) for k, d in enumerate(days)}
    purchases = spark.createDataFrame([*enumerate(days), (999, None)], "sale_id int, sale_date date")
    lines = spark.createDataFrame([(k, 1, 1, Decimal(str(net[d])), Decimal(0)) for k, d in enumerate(days)] + [(999, 1, 1, Decimal(9), Decimal(0))], LINES)
    found = outlook.revenue_anomalies(purchases, lines).collect()
    assert len(found) == 120 and {r.sale_date for r in found if r.anomaly} == set(factor)
    one = outlook.revenue_anomalies(purchases.where("sale_id = 3"), lines).collect()
    assert [(r.expected_net, r.anomaly) for r in one] == [(net[days[3]], False)]
