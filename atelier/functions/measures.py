"""Per-line money measures and exact comparisons.

gross = quantity x unit_price; net = gross - discount; cost = quantity x cost_price;
profit = gross - cost (discount ignored); margin = (net - cost) / net, null when net
is 0. Any null operand makes the measure null. Money stays in exact decimals; ratios
are computed once, in double, from exact sums.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of money are reported at this type.
MONEY_SUM_TYPE = "decimal(38,2)"


def gross(quantity: Column, unit_price: Column) -> Column:
    return quantity * unit_price


def net(quantity: Column, unit_price: Column, discount: Column) -> Column:
    return quantity * unit_price - discount


def cost(quantity: Column, cost_price: Column) -> Column:
    return quantity * cost_price


def profit(quantity: Column, unit_price: Column, cost_price: Column) -> Column:
    return quantity * unit_price - quantity * cost_price


def margin(net_value: Column, cost_value: Column) -> Column:
    """(net - cost) / net as a double; null when net is 0 or an operand is null."""
    return ratio(net_value - cost_value, net_value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in double, null when the denominator is 0 or null."""
    return F.when(
        denominator != 0, numerator.cast("double") / denominator.cast("double")
    )


def month_start(date: Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(date, "month")


def money_sum(c: Column) -> Column:
    """Exact sum of a money expression at the reported type."""
    return F.sum(c).cast(MONEY_SUM_TYPE)


def as_fraction(value: float | int | str | Decimal) -> tuple[int, int]:
    """A decimal parameter such as 0.8 as an exact fraction (8, 10).

    The value goes through its shortest text form, so 1.2 means exactly 12/10 and
    not the nearest binary double.
    """
    d = Decimal(str(value))
    sign, digits, exponent = d.as_tuple()
    num = int("".join(map(str, digits)) or "0")
    if sign:
        num = -num
    if exponent >= 0:
        return num * 10**exponent, 1
    return num, 10 ** (-exponent)


def exact_at_least(left: Column, factor: float | int | str | Decimal, right: Column) -> Column:
    """left >= factor x right, compared exactly for a decimal factor.

    Both sides are multiplied by the factor's denominator, so the test is an
    integer or decimal comparison without any rounding.
    """
    num, den = as_fraction(factor)
    return left * F.lit(den) >= right * F.lit(num)


def exact_at_most(left: Column, factor: float | int | str | Decimal, right: Column) -> Column:
    """left <= factor x right, compared exactly for a decimal factor."""
    num, den = as_fraction(factor)
    return left * F.lit(den) <= right * F.lit(num)
