"""Chances of a further order: ranking, level, and no look at later orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from atelier.plans.facts import valid_tables
from atelier.plans.repurchase import fit_repurchase, ranking_quality, repurchase_prediction
from conftest import sf_dir

DAY = date(2025, 10, 1)


def test_chances_rank_buyers_and_come_from_earlier_orders_alone(spark):
    t = valid_tables(spark, sf_dir("sf0.01"))
    scored = repurchase_prediction(t.purchases, t.lines, fit_repurchase(t.purchases, t.lines, DAY), DAY)
    quality = {r.ranking: r.right_pairs for r in ranking_quality(scored).collect()}
    assert quality["probability"] >= quality["orders"] - 0.02
    level = scored.agg(F.avg("probability"), F.avg(F.col("ordered").cast("int"))).first()
    assert abs(level[0] - level[1]) < 0.1
    earlier = t.purchases.where(F.col("sale_date") < F.lit(DAY))
    again = repurchase_prediction(earlier, t.lines, fit_repurchase(earlier, t.lines, DAY), DAY)
    both = scored.join(again.select("customer_id", F.col("probability").alias("p"), F.col("ordered").alias("o")), "customer_id")
    worst = both.agg(F.count(F.lit(1)), F.max(F.abs(F.col("probability") - F.col("p"))), F.max("o")).first()
    assert worst[0] == scored.count() and worst[1] < 1e-9 and worst[2] is False


def test_no_old_orders_give_even_chances(spark):
    purchases = spark.createDataFrame(
        [(1, 5, date(2025, 9, 1)), (2, None, date(2025, 9, 1)), (3, 5, date(2025, 10, 2)), (4, 6, None)],
        "sale_id bigint, customer_id bigint, sale_date date",
    )
    lines = spark.createDataFrame(
        [], "sale_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), discount decimal(12,2)"
    )
    model = fit_repurchase(purchases, lines, DAY)
    assert model is None
    assert [tuple(r) for r in repurchase_prediction(purchases, lines, model, DAY).collect()] == [(5, 0.5, True, 1)]
