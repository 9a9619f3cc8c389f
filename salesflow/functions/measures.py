"""Rounding and ratio expressions shared by marts and reports.

Money is summed as decimal so that results do not depend on row order; a
ratio is computed in decimal, rounded half away from zero and only then
turned into a double. Sums are cast to fewer digits before the division,
which leaves the quotient 18 decimals. A zero denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_NUMERATOR, _DENOMINATOR = "decimal(20,2)", "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_round(c: str | Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and keep it as ``decimal(18,2)``."""
    return F.round(_col(c), digits).cast(MONEY)


def ratio(num: str | Column, den: str | Column, digits: int | None = None) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL.

    With ``digits`` amounts and counts are divided as decimals, so the rounding
    is exact; without, the quotient keeps a double's full precision.
    """
    if digits is None:
        return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.round(_quotient(num, den), digits).cast("double")


def _quotient(num: str | Column, den: str | Column) -> Column:
    return F.try_divide(_col(num).cast(_NUMERATOR), _col(den).cast(_DENOMINATOR))


def money_ratio(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """``num / den`` rounded to cents, as ``decimal(18,2)``."""
    return F.round(_quotient(num, den), digits).cast(MONEY)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 over no rows."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")
