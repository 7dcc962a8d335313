"""Data checks on the raw staging tables, run before the typed load.

All three reports read the tables as stored: every row counts, valid or not, and
repeats count each time. Each report is a handful of global aggregates, so its result
is a few rows however large the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.sources.staging import COLUMNS, TABLES, TYPED_COLUMNS, Staging, VALIDATORS


def _rows():
    return F.count(F.lit(1))


def data_quality_report(raw: Staging) -> DataFrame:
    """Nulls and invalid text per column of each table; one scan per table.

    invalid_count counts non-null values that break the typing rules; it is 0 for ids
    and for free-text columns.
    """
    parts = []
    for table in TABLES:
        df = raw.table(table)
        cells = []
        for name in COLUMNS[table]:
            if name not in df.columns:
                continue
            rule = TYPED_COLUMNS[table].get(name)
            nulls = F.count(F.when(F.col(name).isNull(), 1))
            invalid = F.count(F.when(~VALIDATORS[rule](name), 1)) if rule else F.lit(0)
            cells.append(F.struct(F.lit(name).alias("column_name"), nulls.alias("n"), invalid.alias("i")))
        parts.append(
            df.agg(F.array(*cells).alias("cells"))
            .select(F.explode("cells").alias("c"))
            .select(
                F.lit(table).alias("table_name"),
                F.col("c.column_name").alias("column_name"),
                F.col("c.n").cast("bigint").alias("null_count"),
                F.col("c.i").cast("bigint").alias("invalid_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_rows_report(raw: Staging) -> DataFrame:
    """Rows whose references do not resolve, one row per named check.

    Lines and orders are counted per product and buyer before the anti-join, so a hot one is one row
    there. An order has few lines, so its rows are compared as they are: counts would take more memory.
    """

    def unresolved(name: str, df: DataFrame, key: str, known: DataFrame) -> DataFrame:
        counted = df.select(key, F.lit(1).alias("n")) if key == "sale_id" else df.groupBy(key).agg(_rows().alias("n"))
        return total(name, counted.join(known.select(key), key, "left_anti"))

    def total(name: str, counts: DataFrame) -> DataFrame:
        rows = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
        return counts.agg(rows.alias("row_count")).select(F.lit(name).alias("check_name"), "row_count")

    buyers = raw.purchases.where(F.col("customer_id").isNotNull())
    checks = [
        unresolved("lines_unknown_sale", raw.lines, "sale_id", raw.purchases),
        unresolved("lines_unknown_product", raw.lines, "product_id", raw.products),
        total("purchases_null_customer", raw.purchases.where(F.col("customer_id").isNull()).agg(_rows().alias("n"))),
        unresolved("purchases_unknown_customer", buyers, "customer_id", raw.customers),
        unresolved("purchases_without_lines", raw.purchases, "sale_id", raw.lines),
    ]
    return reduce(DataFrame.unionByName, checks)


def duplicate_rows_report(raw: Staging) -> DataFrame:
    """Repeated rows and repeated keys per table, before any deduplication decision.

    distinct_rows treats null as equal to null; distinct_keys counts distinct values of
    the first column; conflicting_keys counts first-column values carried by two or more
    different distinct rows.
    """
    parts = []
    for table in TABLES:
        df = raw.table(table)
        key = df.columns[0]
        rows = df.agg(_rows().alias("n")).scalar()
        per_key = df.distinct().groupBy(key).agg(_rows().alias("variants"))
        parts.append(
            per_key.agg(
                F.sum("variants").alias("distinct_rows"),
                F.count(F.col(key)).alias("distinct_keys"),
                F.count(F.when(F.col("variants") >= 2, 1)).alias("conflicting_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                rows.cast("bigint").alias("row_count"),
                F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.col("distinct_keys").cast("bigint"),
                F.col("conflicting_keys").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def data_quality_report_job(spark, root: str) -> DataFrame:
    from atelier.sources.staging import read_staging

    return data_quality_report(read_staging(spark, root))


def orphan_rows_report_job(spark, root: str) -> DataFrame:
    from atelier.sources.staging import read_staging

    return orphan_rows_report(read_staging(spark, root))


def duplicate_rows_report_job(spark, root: str) -> DataFrame:
    from atelier.sources.staging import read_staging

    return duplicate_rows_report(read_staging(spark, root))


# DuckDB forms of the typing rules, for the reference SQL below.
_SQL_VALID = {
    "date": "TRY_CAST(trim({c}) AS DATE) IS NOT NULL AND regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')",
    "quantity": "regexp_full_match(trim({c}), '-?[0-9]{{1,9}}')",
    "money": "regexp_full_match(trim({c}), '-?[0-9]{{1,10}}(\\.[0-9]{{1,2}})?')",
}


def _quality_sql() -> str:
    parts = []
    for table in TABLES:
        for name in COLUMNS[table]:
            rule = TYPED_COLUMNS[table].get(name)
            invalid = (
                f"COUNT(*) FILTER (WHERE {name} IS NOT NULL AND NOT ({_SQL_VALID[rule].format(c=name)}))"
                if rule
                else "0"
            )
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                f"CAST(COUNT(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count, "
                f"CAST({invalid} AS BIGINT) AS invalid_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = _quality_sql()

ORPHAN_ROWS_REPORT_SQL = """
SELECT 'lines_unknown_sale' AS check_name,
       CAST(COUNT(*) AS BIGINT) AS row_count FROM purchase_lines l
       WHERE NOT EXISTS (SELECT 1 FROM purchases s WHERE s.sale_id = l.sale_id)
UNION ALL
SELECT 'lines_unknown_product', CAST(COUNT(*) AS BIGINT) FROM purchase_lines l
       WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
UNION ALL
SELECT 'purchases_null_customer', CAST(COUNT(*) AS BIGINT) FROM purchases WHERE customer_id IS NULL
UNION ALL
SELECT 'purchases_unknown_customer', CAST(COUNT(*) AS BIGINT) FROM purchases s
       WHERE s.customer_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
UNION ALL
SELECT 'purchases_without_lines', CAST(COUNT(*) AS BIGINT) FROM purchases s
       WHERE NOT EXISTS (SELECT 1 FROM purchase_lines l WHERE l.sale_id = s.sale_id)
"""


def _duplicates_sql() -> str:
    parts = []
    for table in TABLES:
        key = COLUMNS[table][0]
        parts.append(
            f"""SELECT '{table}' AS table_name,
       CAST((SELECT COUNT(*) FROM {table}) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS distinct_rows,
       CAST((SELECT COUNT(DISTINCT {key}) FROM {table}) AS BIGINT) AS distinct_keys,
       CAST((SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                                   GROUP BY {key} HAVING COUNT(*) >= 2)) AS BIGINT) AS conflicting_keys"""
        )
    return "\nUNION ALL\n".join(parts)


DUPLICATE_ROWS_REPORT_SQL = _duplicates_sql()
