"""Column expressions shared by every plan: strict typing of staging text and money measures."""

from atelier.functions.measures import (
    cost,
    exact_at_least,
    gross,
    margin,
    month_start,
    net,
    profit,
    ratio,
)
from atelier.functions.typing_rules import (
    DATE_PATTERN,
    MONEY_PATTERN,
    QUANTITY_PATTERN,
    MONEY_TYPE,
    parse_date,
    parse_money,
    parse_quantity,
    valid_date,
    valid_money,
    valid_quantity,
)

__all__ = [
    "DATE_PATTERN",
    "MONEY_PATTERN",
    "MONEY_TYPE",
    "QUANTITY_PATTERN",
    "cost",
    "exact_at_least",
    "gross",
    "margin",
    "month_start",
    "net",
    "parse_date",
    "parse_money",
    "parse_quantity",
    "profit",
    "ratio",
    "valid_date",
    "valid_money",
    "valid_quantity",
]
