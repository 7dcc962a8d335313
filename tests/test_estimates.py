"""Sketch estimates stay within their stated error of exact answers computed by DuckDB."""

from __future__ import annotations

import pytest

from atelier.plans import estimates
from atelier.sources.staging import VALID_ROWS_SQL
from conftest import duck, sf_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_monthly_buyers_within_five_percent(spark, folder):
    root = sf_dir(folder)
    got = {(r[0], r[1]): r[2] for r in estimates.approx_monthly_buyers_job(spark, root).collect()}
    exact = dict(
        ((m, c), n)
        for m, c, n in duck(root)
        .execute(
            VALID_ROWS_SQL
            + """SELECT CAST(date_trunc('month', sale_date) AS DATE), channel, COUNT(DISTINCT customer_id)
                 FROM valid_purchases WHERE customer_id IS NOT NULL GROUP BY 1, 2"""
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_product_buyers_within_five_percent(spark, folder):
    root = sf_dir(folder)
    got = {r[0]: (r[1], r[2]) for r in estimates.approx_product_buyers_job(spark, root).collect()}
    exact = {
        p: (n, lines)
        for p, n, lines in duck(root)
        .execute(
            VALID_ROWS_SQL
            + """SELECT l.product_id, COUNT(DISTINCT s.customer_id), COUNT(*)
                 FROM valid_lines l JOIN valid_purchases s ON l.sale_id = s.sale_id
                 WHERE s.customer_id IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    }
    assert set(got) == set(exact)
    for p, (n, lines) in exact.items():
        assert got[p][1] == lines
        assert abs(got[p][0] - n) <= 0.05 * n, (p, got[p], n)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_revenue_quantiles_have_bounded_rank_error(spark, folder):
    root = sf_dir(folder)
    got = {r[0]: r[1:] for r in estimates.approx_revenue_quantiles_by_country_job(spark, root).collect()}
    rows = (
        duck(root)
        .execute(
            VALID_ROWS_SQL
            + """SELECT c.country, SUM(l.net) AS revenue
                 FROM valid_customers c JOIN valid_purchases s ON c.customer_id = s.customer_id
                 JOIN valid_lines l ON s.sale_id = l.sale_id GROUP BY c.country, c.customer_id
                 HAVING SUM(l.net) IS NOT NULL"""
        )
        .fetchall()
    )
    by_country: dict = {}
    for country, revenue in rows:
        by_country.setdefault(country, []).append(revenue)
    assert set(got) == set(by_country)
    for country, values in by_country.items():
        values.sort()
        n = len(values)
        customers, p33, p66, p90 = got[country]
        assert customers == n
        assert p33 <= p66 <= p90
        for q, v in ((0.33, p33), (0.66, p66), (0.90, p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (country, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
