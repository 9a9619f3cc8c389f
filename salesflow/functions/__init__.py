"""Column-level helpers: typing raw text, rounding and ratios."""

from salesflow.functions.measures import count_where, money_ratio, money_round, ratio
from salesflow.functions.parse import (
    flag,
    identifier,
    integer,
    iso_date,
    money,
    percent,
    person_name,
    tax_id,
    two_format_date,
)

__all__ = [
    "count_where",
    "flag",
    "identifier",
    "integer",
    "iso_date",
    "money",
    "money_ratio",
    "money_round",
    "percent",
    "person_name",
    "ratio",
    "tax_id",
    "two_format_date",
]
