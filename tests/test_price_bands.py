"""price_band at and around every bound, and for null and negative prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from atelier.plans.orders import price_band


def test_band_edges(spark):
    prices = ["-0.01", "0", "9.99", "10", "24.99", "25", "49.99", "50", "99.99", "100", "1234.56", None]
    df = spark.createDataFrame([(p,) for p in prices], "p string").select(F.col("p").cast("decimal(12,2)").alias("p"))
    low, high = price_band(F.col("p"))
    got = {
        (None if r["p"] is None else str(r["p"])): (r["low"], r["high"])
        for r in df.select("p", low.alias("low"), high.alias("high")).collect()
    }
    d = lambda x: None if x is None else Decimal(x).quantize(Decimal("0.01"))
    expected = {
        "-0.01": (None, d("0")),
        "0.00": (d("0"), d("10")),
        "9.99": (d("0"), d("10")),
        "10.00": (d("10"), d("25")),
        "24.99": (d("10"), d("25")),
        "25.00": (d("25"), d("50")),
        "49.99": (d("25"), d("50")),
        "50.00": (d("50"), d("100")),
        "99.99": (d("50"), d("100")),
        "100.00": (d("100"), None),
        "1234.56": (d("100"), None),
        None: (None, None),
    }
    assert got == expected
