"""Brand spellings, the products' history and the erasure of inactive customers."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from atelier.plans import erasure
from atelier.plans.brands import brand_name_groups
from atelier.plans.product_history import product_history, take_export
from conftest import assert_same_rows, duck, sf_dir


def test_spellings_of_a_brand_share_a_name(spark):
    # Made up for the test: misspelt brands beside others that are only alike.
    counts = {"Élan": 5, "elan": 1, " ELAN ": 1, "Elaan": 1, "lan": 1, "Eln": 1, "Alan": 3, "Nova": 4, "Nora": 4, "Ab": 1, "A": 1}
    rows = [(k * 100 + i, b) for k, (b, n) in enumerate(counts.items()) for i in range(n)]
    found = brand_name_groups(spark.createDataFrame([*rows, rows[0], (9999, None)], "product_id int, brand string")).collect()
    assert {r.brand: r.products for r in found} == counts
    names = {r.brand: r.group_name for r in found}
    assert {b for b, n in names.items() if n == "Élan"} == {"Élan", "elan", " ELAN ", "Elaan", "lan", "Eln"}
    assert all(names[b] == b for b in ("Alan", "Nova", "Nora", "Ab", "A"))


def test_history_keeps_periods_and_reruns_change_nothing(spark, tmp_path):
    root = str(tmp_path / "history")

    def take(day, *rows):
        products = spark.createDataFrame([(i, b, None, Decimal(c)) for i, b, c in rows], "product_id bigint, brand string, category string, cost_price decimal(12,2)")
        take_export(spark, root, products, day)
        return sorted((r.product_id, r.valid_from.year, r.valid_to and r.valid_to.year, r.brand) for r in product_history(spark, root).collect())

    first, second, third = date(2023, 1, 1), date(2024, 1, 1), date(2025, 1, 1)
    assert take(first, (1, "A", 1), (1, "A", 1), (2, "B", 1), (2, "C", 1)) == [(1, 2023, None, "A"), (2, 2023, None, None)]
    changed = [(1, 2023, 2024, "A"), (2, 2023, None, None), (3, 2024, None, "D")]
    for _ in range(2):
        assert take(second, (2, None, 1), (3, "D", 2)) == changed
    assert take(third, (1, "A", 1), (3, "D", 3)) == [
        (1, 2023, 2024, "A"), (1, 2025, None, "A"), (2, 2023, 2025, None), (3, 2024, 2025, "D"), (3, 2025, None, "D")
    ]
    with pytest.raises(ValueError):
        take(second, (1, "A", 1))


def test_erasure_matches_sql(spark):
    root = sf_dir("odd")
    found = [tuple(r) for r in erasure.inactive_customer_erasure_job(spark, root).collect()]
    assert_same_rows(found, duck(root).execute(erasure.INACTIVE_CUSTOMER_ERASURE_SQL).fetchall())
