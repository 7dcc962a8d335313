"""Plans that must not change their kind as tables grow: what is sent whole, and what is summed before a shuffle."""

from __future__ import annotations

from datetime import date

import pytest

from atelier.plans import buyers, facts, orders, outlook, repurchase
from atelier.sources.quality import orphan_rows_report
from atelier.sources.staging import COLUMNS, TABLES, load_valid, raw_schema, read_staging

ROWS = {
    "customers": (1, "SE", "2024-01-01"),
    "products": (1, "Loom", "Tops", "6"),
    "purchases": (1, 1, "2024-02-03", "web", "NA"),
    "purchase_lines": (1, 1, "2", "10.00", "1.00"),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder of small staging tables, made up for these tests."""
    root = str(tmp_path_factory.mktemp("stored"))
    for table in TABLES:
        spark.createDataFrame([ROWS[table]], raw_schema(table, columns=COLUMNS[table])).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.fixture(scope="module")
def stored(spark, root):
    return load_valid(spark, root)


def plan(df) -> list[str]:
    """The steps of a physical plan, from the result to the tables."""
    return df._jdf.queryExecution().sparkPlan().toString().splitlines()


def executed(df) -> list[str]:
    """The steps that Spark runs, shuffles included, from the result to the tables."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize(
    "summed",
    [
        lambda t: orders.category_month_revenue(t.products, t.purchases, t.lines),
    ],
)
def test_lines_reach_their_product_and_month_before_they_are_summed(stored, summed):
    steps = executed(summed(stored))
    *_, whole, part = (i for i, s in enumerate(steps) if "HashAggregate" in s)
    assert not [s for s in steps[whole:part] if "Exchange" in s]


@pytest.mark.parametrize(
    "summed",
    [
        lambda t: orders.monthly_net_revenue(t.purchases, t.lines),
        lambda t: orders.customer_next_month_units(t.purchases, t.lines),
        lambda t: orders.country_month_revenue(t.customers, t.purchases, t.lines),
        lambda t: buyers.customer_recency_frequency_monetary(t.purchases, t.lines),
    ],
)
def test_lines_reach_their_order_before_they_are_summed(stored, summed):
    steps = executed(summed(stored))
    dealt = [i for i, s in enumerate(steps) if "hashpartitioning(sale_id" in s]
    assert len(dealt) == 2
    for i in dealt:
        scan = next(j for j in range(i, len(steps)) if "Scan" in steps[j])
        assert not [s for s in steps[i:scan] if "Aggregate" in s]


def test_order_ids_are_compared_without_being_counted_first(spark, root):
    steps = executed(orphan_rows_report(read_staging(spark, root)))
    assert not [s for s in steps if "HashAggregate(keys=[sale_id" in s]


def test_an_orders_products_are_counted_in_one_shuffle(stored):
    steps = executed(orders.basket_size_distribution(stored.lines))
    assert len([s for s in steps if "Exchange" in s and "sale_id" in s]) == 1


def test_more_lines_are_joined_with_their_orders_by_more_tasks(stored):
    for lines, tasks in ((5, 8), (20_000_000, 21)):
        steps = executed(facts.deal_by_order(stored.purchases, lines).join(stored.lines, "sale_id"))
        assert len([s for s in steps if "hashpartitioning(sale_id" in s and f", {tasks})" in s]) == 2


@pytest.mark.parametrize(
    ("module", "analysis", "job"),
    [
        (outlook, "revenue_forecast", outlook.revenue_forecast_job),
    ],
)
def test_analyses_of_all_lines_take_more_tasks_for_more_lines(spark, root, monkeypatch, module, analysis, job):
    monkeypatch.setattr(facts, "stored_lines", lambda *_: 20_000_000)
    monkeypatch.setattr(module, analysis, lambda products, purchases, lines, *_: purchases.join(lines, "sale_id"))
    assert len([s for s in executed(job(spark, root)) if "hashpartitioning(sale_id" in s and ", 21)" in s]) == 2


def test_nets_summed_once_serve_for_any_day(stored):
    nets = repurchase.order_nets(stored.lines)
    day = date(2024, 3, 1)
    expected = repurchase.buyer_features(stored.purchases, stored.lines, day).collect()
    found = repurchase.buyer_features(stored.purchases, nets, day)
    assert found.collect() == expected and len(expected) == 1
