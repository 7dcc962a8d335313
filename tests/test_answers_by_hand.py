"""Every analysis on a few rows made up for the test, with answers worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from atelier.plans import  facts
from atelier.sources.staging import default_campaign, default_discount

MONEY = "decimal(12,2)"


class Shop:
    """Typed tables from short rows; what a row leaves out is filled with a plain value."""

    def __init__(self, spark, id_type="bigint"):
        self.spark, self.id_type = spark, id_type

    def lines(self, *rows):
        """(sale, product, quantity, unit price, discount)"""
        full = [(*r[:3], *(None if v is None else Decimal(str(v)) for v in (*r[3:], 0)[:2])) for r in rows]
        return self.spark.createDataFrame(
            full, f"sale_id {self.id_type}, product_id {self.id_type}, quantity int, unit_price {MONEY}, discount {MONEY}"
        )

    def purchases(self, *rows):
        """(sale, customer, day, channel, campaign)"""
        full = [(*r, *("2024-01-15", "Web", "NA")[len(r) - 2 :]) for r in rows]
        full = [(s, c, date.fromisoformat(d), *rest) for s, c, d, *rest in full]
        return self.spark.createDataFrame(
            full, f"sale_id {self.id_type}, customer_id {self.id_type}, sale_date date, channel string, campaign string"
        )

    def customers(self, *rows):
        """(customer, country, signup day)"""
        full = [(*r, *("FR", "2024-01-01")[len(r) - 1 :]) for r in rows]
        return self.spark.createDataFrame(
            [(c, country, date.fromisoformat(d)) for c, country, d in full],
            f"customer_id {self.id_type}, country string, signup_date date",
        )

    def products(self, *rows):
        """(product, category, brand, cost price)"""
        full = [(*r, *("Tops", "Loom", 1)[len(r) - 1 :]) for r in rows]
        return self.spark.createDataFrame(
            [(p, brand, category, Decimal(str(cost))) for p, category, brand, cost in full],
            f"product_id {self.id_type}, brand string, category string, cost_price {MONEY}",
        )


@pytest.fixture(scope="module")
def shop(spark):
    return Shop(spark)


def rows(df, *columns, ordered=False):
    """The chosen columns as tuples: dates as text, decimals as numbers."""
    plain = {date: str, Decimal: float}
    found = [tuple(plain.get(type(r[c]), lambda v: v)(r[c]) for c in columns) for r in df.collect()]
    return found if ordered else sorted(found, key=str)


def test_missing_columns_get_defaults_once_and_stored_nulls_stay(spark):
    bare = spark.createDataFrame([("1",)], "sale_id string")
    for add, column, default in ((default_discount, "discount", "0"), (default_campaign, "campaign", "NA")):
        assert rows(add(add(bare)), "sale_id", column) == [("1", default)]
        stored = spark.createDataFrame([("1", None)], f"sale_id string, {column} string")
        assert rows(add(stored), "sale_id", column) == [("1", None)]


def test_line_measures(shop):
    fact = facts.line_fact(shop.products((1, "Tops", "Loom", 6)), shop.purchases((1, 1)), shop.lines((1, 1, 2, "10.25", "0.50")))
    assert rows(fact, "gross", "net", "profit", "margin") == [(20.5, 20.0, 8.5, 0.4)]
