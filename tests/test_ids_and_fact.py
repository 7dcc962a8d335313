"""Text ids, estimates of small counts and the written line fact, with answers worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from atelier.plans.estimates import approx_product_buyers
from atelier.plans.facts import line_fact, read_line_fact, write_line_fact
LINES = "sale_id {id}, product_id {id}, quantity int, unit_price decimal(12,2), discount decimal(12,2)"
PURCHASES = "sale_id {id}, customer_id {id}, sale_date date, channel string, campaign string"


def tables(spark, kind, convert):
    lines = [(1, 1, 2, 5, 1), (1, 2, 1, 3, 0), (2, 1, 1, 5, 0), (3, 1, 9, 5, 0)]
    lines = [(convert(s), convert(p), q, Decimal(u), Decimal(d)) for s, p, q, u, d in lines]
    day = date(2024, 5, 6)
    purchases = [(convert(1), convert(10), day), (convert(2), convert(11), day), (convert(3), "guest" if kind == "string" else -1, day)]
    customers = [(convert(10), "FR"), (convert(11), "IT"), ("guest" if kind == "string" else -1, "IT")]
    return (
        spark.createDataFrame(customers, f"customer_id {kind}, country string"),
        spark.createDataFrame([(*p, "Web", "NA") for p in purchases], PURCHASES.format(id=kind)),
        spark.createDataFrame(lines, LINES.format(id=kind)),
    )


def test_small_distinct_counts_stay_within_five_percent(spark):
    purchases = spark.range(20_000).selectExpr("id as sale_id", "id * 7919 as customer_id")
    lines = spark.range(20_000).selectExpr("id as sale_id", "id % 2000 as product_id")
    rows = approx_product_buyers(purchases, lines).collect()
    assert len(rows) == 2000 and all(abs(r.buyers_estimate - 10) <= 0.5 and r.lines == 10 for r in rows)


def test_line_fact_comes_back_even_without_rows(spark, tmp_path):
    _, purchases, lines = tables(spark, "bigint", int)
    products = spark.createDataFrame([(1, "b", "c", Decimal(2))], "product_id bigint, brand string, category string, cost_price decimal(12,2)")
    for name, own in (("some", lines), ("none", lines.limit(0))):
        fact = line_fact(products, purchases, own)
        write_line_fact(fact, str(tmp_path / name))
        back = read_line_fact(spark, str(tmp_path / name))
        assert sorted(map(str, back.collect())) == sorted(map(str, fact.collect()))
        assert back.count() == (3 if name == "some" else 0)
