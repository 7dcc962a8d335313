"""Report runs, CSV exports and streams: restarts, changed input and writes cut short."""

from __future__ import annotations

import pytest

from atelier.plans import refresh
from atelier.sources.staging import COLUMNS, TABLES, table_path

# A small shop made up for the tests: two orders, one of them by a guest account.
SHOP = {
    "customers": [("7", "FR", "2024-01-05"), ("guest", "FR", None)],
    "products": [("1", "Loom", "Tops", "2"), ("2", 'The "B"', " Skirts", "3.5"), ("3", "", "Tops", "x")],
    "purchases": [("10", "7", "2024-02-01", "Web", "NA"), ("11", "guest", "2024-02-03", "Store", None)],
    "purchase_lines": [("10", "1", "2", "5", "1"), ("11", "2", "1", "9.50", "0"), ("11", "1", "1", "5", "0")],
}


def write_shop(spark, root, numbers=True, **changed):
    for table in TABLES:
        rows = (SHOP | changed)[table]
        df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS[table]))
        if numbers:
            ids = {c: df[c].try_cast("bigint") for c in df.columns if c.endswith("_id")}
            df.withColumns(ids).write.mode("overwrite").parquet(table_path(root, table))
        else:
            options = {"header": True, "escape": '"', "emptyValue": '""'}
            df.write.options(**options, ignoreLeadingWhiteSpace=False).csv(f"{root}/{table}")


def counts(result):
    return {r.report_name: (r.row_count, r.control_total) for r in result.collect()}


def test_a_stopped_run_goes_on_with_what_is_missing(spark, tmp_path):
    root, out, calls = str(tmp_path / "in"), str(tmp_path / "out"), []
    write_shop(spark, root)

    def first(tables, day):
        calls.append("first")
        return tables.lines

    def second(tables, day):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped")
        return tables.lines

    analyses = {"first": first, "second": second}
    with pytest.raises(RuntimeError):
        refresh.refresh_all(spark, root, out, "2024-03-01", analyses)
    with pytest.raises(LookupError):
        refresh.read_report(spark, out, "second")
    write_shop(spark, root, purchase_lines=[])  # a run keeps to the tables it has read
    found = counts(refresh.refresh_all(spark, root, out, "2024-03-01", analyses))
    assert found == {"first": (3, None), "second": (3, None)} and calls == ["first", "second", "second"]


@pytest.mark.parametrize("numbers", [True, False])
def test_reports_join_lines_with_their_orders_without_a_shuffle(spark, tmp_path, numbers):
    root, plans = str(tmp_path / "in"), []
    write_shop(spark, root, numbers)

    def joined(tables, day):
        result = tables.lines.join(tables.purchases, "sale_id")
        plans.append(result._jdf.queryExecution().executedPlan().toString())
        return result

    run = refresh.refresh_all if numbers else refresh.reports_from_exports
    assert counts(run(spark, root, str(tmp_path / "out"), "2024-03-01", {"joined": joined})) == {"joined": (3, None)}
    assert "SortMergeJoin" in plans[0] and "Exchange" not in plans[0]
