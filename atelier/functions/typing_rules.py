"""Strict typing of the shop's raw export text.

Every typed column is trimmed of leading and trailing spaces (tabs and newlines are
kept, so they make the text invalid) and must then match its form in full:

* dates: ``yyyy-MM-dd`` naming a real calendar day;
* quantity: an optional ``-`` and one to nine digits, typed as int;
* money: an optional ``-``, one to ten digits and optionally ``.`` with one or two
  digits, typed as decimal(12,2).

A null stays null and is valid. Empty text and any other text is invalid. The
expressions are built-in Spark functions only, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-text forms of the typing rules. \A and \z anchor the whole text: Java's $
# would also accept a final newline.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
QUANTITY_PATTERN = r"\A-?[0-9]{1,9}\z"
MONEY_PATTERN = r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z"

MONEY_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """The date the text names, or null when it is null or invalid."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_quantity(c: Column | str) -> Column:
    """The int the text names, or null when it is null or invalid."""
    t = F.trim(_col(c))
    return F.when(t.rlike(QUANTITY_PATTERN), t.cast("int"))


def parse_money(c: Column | str) -> Column:
    """The decimal(12,2) the text names, or null when it is null or invalid."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), t.cast(MONEY_TYPE))


def valid_date(c: Column | str) -> Column:
    """True when the text is null or a valid date."""
    return _col(c).isNull() | parse_date(c).isNotNull()


def valid_quantity(c: Column | str) -> Column:
    """True when the text is null or a valid quantity.

    The form alone decides: one to nine digits always fit an int.
    """
    return _col(c).isNull() | F.trim(_col(c)).rlike(QUANTITY_PATTERN)


def valid_money(c: Column | str) -> Column:
    """True when the text is null or a valid money amount.

    The form alone decides: ten digits and two decimals always fit decimal(12,2).
    """
    return _col(c).isNull() | F.trim(_col(c)).rlike(MONEY_PATTERN)


# Conversions for text already known to be valid (or null). They skip the pattern
# match, so a filter on the valid_* tests followed by these parses each value once.


def cast_valid_date(c: Column | str) -> Column:
    return F.try_to_date(F.trim(_col(c)), "yyyy-MM-dd")


def cast_valid_quantity(c: Column | str) -> Column:
    return F.trim(_col(c)).try_cast("int")


def cast_valid_money(c: Column | str) -> Column:
    return F.trim(_col(c)).try_cast(MONEY_TYPE)
