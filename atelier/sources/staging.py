"""The four staging tables: names, raw schemas, defaults and the typed valid rows.

The shop exports customers, products, orders (``purchases``) and order lines
(``purchase_lines``) as raw text. Ids are 64-bit integers in the Parquet staging
tables; every other column is text until it is typed here. Nothing is unique: the
same id can repeat, and repeats multiply through joins exactly as stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from atelier.functions.typing_rules import (
    cast_valid_date,
    cast_valid_money,
    cast_valid_quantity,
    parse_date,
    parse_money,
    parse_quantity,
    valid_date,
    valid_money,
    valid_quantity,
)

CUSTOMERS = "customers"
PRODUCTS = "products"
PURCHASES = "purchases"
PURCHASE_LINES = "purchase_lines"
TABLES = (CUSTOMERS, PRODUCTS, PURCHASES, PURCHASE_LINES)

# Fixed column names of each export, in file order.
COLUMNS = {
    CUSTOMERS: ("customer_id", "country", "signup_date"),
    PRODUCTS: ("product_id", "brand", "category", "cost_price"),
    PURCHASES: ("sale_id", "customer_id", "sale_date", "channel", "campaign"),
    PURCHASE_LINES: ("sale_id", "product_id", "quantity", "unit_price", "discount"),
}
ID_COLUMNS = {
    CUSTOMERS: ("customer_id",),
    PRODUCTS: ("product_id",),
    PURCHASES: ("sale_id", "customer_id"),
    PURCHASE_LINES: ("sale_id", "product_id"),
}
# Columns that older exports may lack, with the text they default to.
DEFAULTED = {PURCHASES: ("campaign", "NA"), PURCHASE_LINES: ("discount", "0")}

# Typed columns and their rule; every other non-id column is free text kept as stored.
TYPED_COLUMNS = {
    CUSTOMERS: {"signup_date": "date"},
    PRODUCTS: {"cost_price": "money"},
    PURCHASES: {"sale_date": "date"},
    PURCHASE_LINES: {"quantity": "quantity", "unit_price": "money", "discount": "money"},
}

PARSERS = {"date": parse_date, "quantity": parse_quantity, "money": parse_money}
# Conversions used after the validity filter: no pattern match, no error on bad text.
CASTS = {"date": cast_valid_date, "quantity": cast_valid_quantity, "money": cast_valid_money}
VALIDATORS = {"date": valid_date, "quantity": valid_quantity, "money": valid_money}


def raw_schema(table: str, ids_as_text: bool = False, columns: tuple[str, ...] | None = None) -> StructType:
    """Schema of a staging table: ids bigint (or text, as in CSV exports), the rest text."""
    cols = columns or COLUMNS[table]
    return StructType(
        [
            StructField(
                c,
                StringType() if ids_as_text or c not in ID_COLUMNS[table] else LongType(),
                True,
            )
            for c in cols
        ]
    )


@dataclass(frozen=True)
class Staging:
    """One DataFrame per staging table."""

    customers: DataFrame
    products: DataFrame
    purchases: DataFrame
    lines: DataFrame

    def table(self, name: str) -> DataFrame:
        return {
            CUSTOMERS: self.customers,
            PRODUCTS: self.products,
            PURCHASES: self.purchases,
            PURCHASE_LINES: self.lines,
        }[name]


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one Parquet staging table as stored."""
    return spark.read.parquet(table_path(root, table))


def add_default_column(df: DataFrame, table: str) -> DataFrame:
    """Add the table's defaulted column when the export lacks it; otherwise return df.

    An existing column is never touched, so its nulls stay null and the step is
    idempotent.
    """
    if table not in DEFAULTED:
        return df
    name, text = DEFAULTED[table]
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(text).cast("string"))


def default_campaign(purchases: DataFrame) -> DataFrame:
    """Orders with campaign 'NA' added when the export has no campaign column."""
    return add_default_column(purchases, PURCHASES)


def default_discount(lines: DataFrame) -> DataFrame:
    """Lines with discount '0' added when the export has no discount column."""
    return add_default_column(lines, PURCHASE_LINES)


def read_staging(spark: SparkSession, root: str) -> Staging:
    """The four raw staging tables under ``root``, defaulted columns added."""
    frames = {t: add_default_column(read_table(spark, root, t), t) for t in TABLES}
    return Staging(
        frames[CUSTOMERS], frames[PRODUCTS], frames[PURCHASES], frames[PURCHASE_LINES]
    )


def valid_condition(table: str):
    """True for rows whose typed columns are all valid (nulls are valid)."""
    cond = F.lit(True)
    for name, rule in TYPED_COLUMNS[table].items():
        cond = cond & VALIDATORS[rule](name)
    return cond


def typed_columns(table: str, df: DataFrame, prevalidated: bool = False) -> list:
    """The table's columns in order, typed by the rules; ids and free text unchanged.

    With ``prevalidated`` the rows are known to be valid, so each value is converted
    without matching its pattern again; invalid text would give null, never an error.
    """
    convert = CASTS if prevalidated else PARSERS
    out = []
    for name in COLUMNS[table]:
        rule = TYPED_COLUMNS[table].get(name)
        if rule is None:
            out.append(F.col(name))
        else:
            out.append(convert[rule](name).alias(name))
    return out


def type_table(table: str, df: DataFrame) -> DataFrame:
    """Valid rows of a staging table, typed. A row with any invalid text is left out.

    The filter matches each typed value's pattern once; the projection then converts
    it once. Both run in the scan's whole-stage codegen, with no shuffle.
    """
    df = add_default_column(df, table)
    return df.where(valid_condition(table)).select(*typed_columns(table, df, prevalidated=True))


def typed_staging(raw: Staging) -> Staging:
    """Valid typed rows of all four tables. Narrow projections and filters only.

    Orders are merged in joins and never sent whole to every task. Parquet stores them so densely that
    millions look small enough to be sent, but as rows they would fill the driver.
    """
    return Staging(
        type_table(CUSTOMERS, raw.customers),
        type_table(PRODUCTS, raw.products),
        type_table(PURCHASES, raw.purchases).hint("merge"),
        type_table(PURCHASE_LINES, raw.lines),
    )


def load_valid(spark: SparkSession, root: str) -> Staging:
    """Valid typed rows of the Parquet staging tables under ``root``."""
    return typed_staging(read_staging(spark, root))


def _number(name: str):
    """An id of digits alone as bigint; null for any other text."""
    return F.when(F.col(name).rlike(r"\A[0-9]+\z"), F.col(name).try_cast("bigint"))


def _text_ids(df: DataFrame, table: str) -> list[str]:
    return [c for c in ID_COLUMNS[table] if isinstance(df.schema[c].dataType, StringType)]


def with_number_ids(t: Staging) -> Staging:
    """Tables whose text ids of digits alone are the numbers they mean; numeric ids stay as they are.

    Order and product ids become bigint, and other text there null, which matches nothing. Buyer
    ids stay text, since an order counts whoever placed it: ``007`` becomes ``7``, ``guest`` stays.
    """

    def convert(table: str) -> DataFrame:
        df = t.table(table)
        new = {c: _number(c) for c in _text_ids(df, table)}
        if "customer_id" in new:
            new["customer_id"] = F.coalesce(new["customer_id"].cast("string"), "customer_id")
        return df.withColumns(new) if new else df

    return Staging(*[convert(table) for table in TABLES])


def with_numbered_buyers(t: Staging) -> Staging:
    """Tables without the buyers, and their orders, whose id is not a number; ids are bigint then."""

    def keep(table: str) -> DataFrame:
        df = t.table(table)
        if "customer_id" not in _text_ids(df, table):
            return df
        number = _number("customer_id")
        return df.where(F.col("customer_id").isNull() | number.isNotNull()).withColumn("customer_id", number)

    return Staging(keep(CUSTOMERS), t.products, keep(PURCHASES), t.lines)


# The same typing rules in DuckDB SQL, as the shared head of every reference query:
# valid_customers, valid_products, valid_purchases and valid_lines hold the typed
# valid rows of the staging views customers, products, purchases and purchase_lines.
VALID_ROWS_SQL = r"""
WITH
t_customers AS (
  SELECT customer_id, country, signup_date AS signup_raw,
         CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(signup_date) AS DATE) END AS signup_date
  FROM customers),
valid_customers AS (
  SELECT customer_id, country, signup_date FROM t_customers
  WHERE signup_raw IS NULL OR signup_date IS NOT NULL),
t_products AS (
  SELECT product_id, brand, category, cost_price AS cost_raw,
         CASE WHEN regexp_full_match(trim(cost_price), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
              THEN CAST(trim(cost_price) AS DECIMAL(12,2)) END AS cost_price
  FROM products),
valid_products AS (
  SELECT product_id, brand, category, cost_price FROM t_products
  WHERE cost_raw IS NULL OR cost_price IS NOT NULL),
t_purchases AS (
  SELECT sale_id, customer_id, sale_date AS date_raw,
         CASE WHEN regexp_full_match(trim(sale_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(sale_date) AS DATE) END AS sale_date,
         channel, campaign
  FROM purchases),
valid_purchases AS (
  SELECT sale_id, customer_id, sale_date, channel, campaign FROM t_purchases
  WHERE date_raw IS NULL OR sale_date IS NOT NULL),
t_lines AS (
  SELECT sale_id, product_id,
         quantity AS q_raw, unit_price AS p_raw, discount AS d_raw,
         CASE WHEN regexp_full_match(trim(quantity), '-?[0-9]{1,9}')
              THEN CAST(trim(quantity) AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
              THEN CAST(trim(unit_price) AS DECIMAL(12,2)) END AS unit_price,
         CASE WHEN regexp_full_match(trim(discount), '-?[0-9]{1,10}(\.[0-9]{1,2})?')
              THEN CAST(trim(discount) AS DECIMAL(12,2)) END AS discount
  FROM purchase_lines),
valid_lines AS (
  SELECT sale_id, product_id, quantity, unit_price, discount,
         quantity * unit_price AS gross,
         quantity * unit_price - discount AS net
  FROM t_lines
  WHERE (q_raw IS NULL OR quantity IS NOT NULL)
    AND (p_raw IS NULL OR unit_price IS NOT NULL)
    AND (d_raw IS NULL OR discount IS NOT NULL))
"""
