"""Refreshing every report: the 25 analyses written as tables, restartable.

A run first writes typed tables, so every analysis sees the same valid rows and scans typed
columns. Most analyses join lines with their orders, so these two are also stored in buckets by order:
that join then needs no shuffle, however many analyses make it. Each analysis then writes its result into a fresh folder and, only after that write has
finished, the run records it. Reports are read through these records, so a half-written table is
never seen and each new result replaces the last one whole. A run that was stopped goes on with
what is missing; after a finished run the next call starts anew. Nothing is deleted. Let only one
refresh write to a folder at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.measures import MONEY_SUM_TYPE
from atelier.plans import channels, customers, products, trends
from atelier.session import read_if_written, run_folder
from atelier.sources.csv_ingest import ingest_exports
from atelier.sources.staging import PURCHASE_LINES, PURCHASES, TABLES, Staging, load_valid, with_numbered_buyers
from atelier.sources.typed_load import load_typed, read_typed

Analysis = Callable[[Staging, object], DataFrame]

# Lines in a bucket, which one task joins with their orders.
BUCKET_LINES = 500_000

# The 25 retail analyses with their default parameters; as_of only reaches
# multi_category_customers.
ANALYSES: dict[str, Analysis] = {
    "customer_totals": lambda t, as_of: customers.customer_totals(t.customers, t.purchases, t.lines),
    "top_customers_by_country": lambda t, as_of: customers.top_customers_by_country(t.customers, t.purchases, t.lines),
    "top_products_by_brand_month": lambda t, as_of: products.top_products_by_brand_month(t.products, t.purchases, t.lines),
    "product_profit": lambda t, as_of: products.product_profit(t.products, t.lines),
    "loss_making_purchases": lambda t, as_of: products.loss_making_purchases(t.products, t.purchases, t.lines),
    "margin_by_category_brand": lambda t, as_of: products.margin_by_category_brand(t.products, t.lines),
    "channel_campaign_totals": lambda t, as_of: channels.channel_campaign_totals(t.purchases, t.lines),
    "best_campaign_by_channel": lambda t, as_of: channels.best_campaign_by_channel(t.purchases, t.lines),
    "channel_rank_by_month": lambda t, as_of: channels.channel_rank_by_month(t.purchases, t.lines),
    "monthly_revenue_growth": lambda t, as_of: trends.monthly_revenue_growth(t.purchases, t.lines),
    "new_vs_returning": lambda t, as_of: customers.new_vs_returning(t.customers, t.purchases),
    "cohort_purchase_frequency": lambda t, as_of: customers.cohort_purchase_frequency(t.customers, t.purchases),
    "customer_revenue_segments": lambda t, as_of: customers.customer_revenue_segments(t.customers, t.purchases, t.lines),
    "category_completists": lambda t, as_of: customers.category_completists(t.products, t.purchases, t.lines),
    "category_contribution": lambda t, as_of: products.category_contribution(t.products, t.lines),
    "pareto_products": lambda t, as_of: products.pareto_products(t.products, t.lines),
    "top_percentile_customers": lambda t, as_of: customers.top_percentile_customers(t.customers, t.purchases, t.lines),
    "quantity_growth_streaks": lambda t, as_of: trends.quantity_growth_streaks(t.purchases, t.lines),
    "product_rank_by_category_month": lambda t, as_of: products.product_rank_by_category_month(
        t.products, t.purchases, t.lines
    ),
    "customer_cumulative_spend": lambda t, as_of: trends.customer_cumulative_spend(t.purchases, t.lines),
    "product_moving_average": lambda t, as_of: trends.product_moving_average(t.purchases, t.lines),
    "multi_category_customers": lambda t, as_of: customers.multi_category_customers(
        t.products, t.purchases, t.lines, as_of=as_of
    ),
    "broad_reach_products": lambda t, as_of: products.broad_reach_products(t.purchases, t.lines),
    "top_product_by_channel_campaign": lambda t, as_of: channels.top_product_by_channel_campaign(t.purchases, t.lines),
    "brand_repeat_customers": lambda t, as_of: customers.brand_repeat_customers(t.products, t.purchases, t.lines),
}

# Analyses that return buyers. Exports may hold buyer ids that are not numbers, such as a shared
# guest account; these reports leave them out, while all others count their orders.
BUYER_REPORTS = frozenset(
    (
        "customer_totals", "top_customers_by_country", "loss_making_purchases", "customer_revenue_segments",
        "category_completists", "top_percentile_customers", "quantity_growth_streaks", "customer_cumulative_spend",
        "multi_category_customers", "brand_repeat_customers",
    )
)

# What a run records: its typed tables, each report, and at last that it is finished.
_RECORD = (
    "run bigint, run_key string, report_name string, path string, row_count bigint, control_total decimal(38,2)"
)
_TYPED, _FINISHED = "_typed", "_finished"


def _records(spark: SparkSession, out_root: str) -> DataFrame:
    return read_if_written(spark, f"{out_root}/_runs", _RECORD)


def read_report(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The current result of the report ``name``: the one written last."""
    of_name = _records(spark, out_root).where(F.col("report_name") == name)
    latest = of_name.orderBy(F.col("run").desc()).select("path").first()
    if latest is None:
        raise LookupError(f"{out_root} has no report {name}")
    return spark.read.parquet(latest["path"])


def _type_tables(spark: SparkSession, root: str, folder: str) -> None:
    valid = load_valid(spark, root)
    for t in TABLES:
        valid.table(t).write.parquet(f"{folder}/typed/{t}")


def _by_order(spark: SparkSession, folder: str, write: bool) -> Staging:
    """The typed tables under ``folder``, orders and lines in buckets by order; these are written first if asked.

    The number of buckets follows from the typed lines, so that a run that goes on finds them again.
    """
    t = read_typed(spark, folder)
    buckets = t.lines.count() // BUCKET_LINES + 1
    stored = {}
    for table in (PURCHASES, PURCHASE_LINES):
        rows, name = t.table(table), f"atelier_{table}_{folder.rsplit('/', 1)[-1]}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"CLUSTERED BY (sale_id) INTO {buckets} BUCKETS LOCATION {{path}}",
            path=f"{folder}/by_order/{table}",
        )
        if write:
            rows.repartition(buckets, "sale_id").write.insertInto(name)
        stored[table] = spark.table(name)
    return Staging(t.customers, t.products, stored[PURCHASES].hint("merge"), stored[PURCHASE_LINES])


def _write_report(result: DataFrame, folder: str) -> tuple[int, Decimal | None]:
    """Write a result; returns its rows and the sum of its first money column, if it has one."""
    result.write.parquet(folder)
    amounts = [f.name for f in result.schema if f.dataType.simpleString() == MONEY_SUM_TYPE]
    total = F.sum(amounts[0]) if amounts else F.lit(None)
    written = result.sparkSession.read.schema(result.schema).parquet(folder)
    return tuple(written.agg(F.count(F.lit(1)), total.cast(MONEY_SUM_TYPE)).first())


def refresh_all(
    spark: SparkSession,
    root: str,
    out_root: str,
    as_of: date | str | None = None,
    analyses: dict[str, Analysis] | None = None,
    load: Callable[[SparkSession, str, str], None] = _type_tables,
) -> DataFrame:
    """Run every analysis on the staging tables under ``root`` and write each to ``out_root``.

    If the last run with this input, day and choice of analyses was stopped, it goes on from
    there with the tables it had read. ``load`` writes the typed tables of ``root`` to the folder
    it is given. Returns report_name, row_count and control_total, the sum of the report's first
    money column. ``read_report`` reads the results.
    """
    day = date.fromisoformat(str(as_of)) if as_of is not None else date.today()
    chosen = analyses or ANALYSES
    key = "|".join([root, day.isoformat(), *sorted(chosen)])
    records = _records(spark, out_root)
    last = records.agg(F.max("run")).first()[0] or 0
    done = {r.report_name: r for r in records.where(F.col("run") == last).collect()}  # a row per report
    run = last
    if not done or _FINISHED in done or any(r.run_key != key for r in done.values()):
        run, done = last + 1, {}

    def record(name: str, path: str | None, rows: int | None = None, total: Decimal | None = None) -> None:
        entry = spark.createDataFrame([(run, key, name, path, rows, total)], _RECORD)
        entry.coalesce(1).write.mode("append").parquet(f"{out_root}/_runs")

    if _TYPED in done:
        folder = done[_TYPED].path
    else:
        folder = f"{out_root}/{_TYPED}/{uuid.uuid4().hex}"
        load(spark, root, folder)
        _by_order(spark, folder, write=True)
        record(_TYPED, folder)
    typed = _by_order(spark, folder, write=False)
    for name, analysis in chosen.items():
        if name not in done:
            tables = with_numbered_buyers(typed) if name in BUYER_REPORTS else typed
            folder = f"{out_root}/{name}/{uuid.uuid4().hex}"
            record(name, folder, *_write_report(analysis(tables, day), folder))
    record(_FINISHED, None)
    return (
        _records(spark, out_root)
        .where((F.col("run") == run) & F.col("report_name").isin(list(chosen)))
        .select("report_name", "row_count", "control_total")
    )


def reports_from_exports(
    spark: SparkSession,
    exports: str,
    out_root: str,
    as_of: date | str | None = None,
    analyses: dict[str, Analysis] | None = None,
) -> DataFrame:
    """From the shop's CSV exports, ``<exports>/<table>``, to every report, as ``refresh_all``.

    The exports are loaded as text, ids too; a header with wrong names stops the run. Rows that
    fail the typing rules go to the quarantine folder beside the typed tables.
    """

    def load(spark: SparkSession, root: str, folder: str) -> None:
        ingest_exports(spark, {t: f"{root}/{t}" for t in TABLES}, f"{folder}/staging")
        load_typed(spark, f"{folder}/staging", folder)

    return refresh_all(spark, exports, out_root, as_of, analyses, load)


def report_refresh_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every report from ``root`` into a stable folder under the checkpoint root."""
    return refresh_all(spark, root, run_folder(spark, "reports", root)).select("report_name", "row_count")


def _report_refresh_all_sql() -> str:
    """Row counts of the 25 analyses' reference SQL, multi_category_customers as of today."""
    from atelier.plans.customers import multi_category_customers_sql

    sqls = {
        "customer_totals": customers.CUSTOMER_TOTALS_SQL,
        "top_customers_by_country": customers.TOP_CUSTOMERS_BY_COUNTRY_SQL,
        "top_products_by_brand_month": products.TOP_PRODUCTS_BY_BRAND_MONTH_SQL,
        "product_profit": products.PRODUCT_PROFIT_SQL,
        "loss_making_purchases": products.LOSS_MAKING_PURCHASES_SQL,
        "margin_by_category_brand": products.MARGIN_BY_CATEGORY_BRAND_SQL,
        "channel_campaign_totals": channels.CHANNEL_CAMPAIGN_TOTALS_SQL,
        "best_campaign_by_channel": channels.BEST_CAMPAIGN_BY_CHANNEL_SQL,
        "channel_rank_by_month": channels.CHANNEL_RANK_BY_MONTH_SQL,
        "monthly_revenue_growth": trends.MONTHLY_REVENUE_GROWTH_SQL,
        "new_vs_returning": customers.NEW_VS_RETURNING_SQL,
        "cohort_purchase_frequency": customers.COHORT_PURCHASE_FREQUENCY_SQL,
        "customer_revenue_segments": customers.CUSTOMER_REVENUE_SEGMENTS_SQL,
        "category_completists": customers.CATEGORY_COMPLETISTS_SQL,
        "category_contribution": products.CATEGORY_CONTRIBUTION_SQL,
        "pareto_products": products.PARETO_PRODUCTS_SQL,
        "top_percentile_customers": customers.TOP_PERCENTILE_CUSTOMERS_SQL,
        "quantity_growth_streaks": trends.QUANTITY_GROWTH_STREAKS_SQL,
        "product_rank_by_category_month": products.PRODUCT_RANK_BY_CATEGORY_MONTH_SQL,
        "customer_cumulative_spend": trends.CUSTOMER_CUMULATIVE_SPEND_SQL,
        "product_moving_average": trends.PRODUCT_MOVING_AVERAGE_SQL,
        "multi_category_customers": multi_category_customers_sql("current_date"),
        "broad_reach_products": products.BROAD_REACH_PRODUCTS_SQL,
        "top_product_by_channel_campaign": channels.TOP_PRODUCT_BY_CHANNEL_CAMPAIGN_SQL,
        "brand_repeat_customers": customers.BRAND_REPEAT_CUSTOMERS_SQL,
    }
    parts = [
        f"SELECT '{name}' AS report_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql.strip()}) AS q"
        for name, sql in sqls.items()
    ]
    return "\nUNION ALL\n".join(parts)


REPORT_REFRESH_ALL_SQL = _report_refresh_all_sql()
