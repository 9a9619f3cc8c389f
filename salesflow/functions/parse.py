"""Column expressions that type raw text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Bad dates become NULL; bad numbers stop the job, whatever
the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
DAY_FIRST_DATE = r"^\d{2}/\d{2}/\d{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else (unpadded, impossible) is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def two_format_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` first, then ``dd/MM/yyyy``; otherwise NULL."""
    c = _col(c)
    return F.coalesce(
        iso_date(c),
        F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "dd/MM/yyyy")),
    )


def money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text as ``decimal(precision, scale)``; text that is not a number fails."""
    c = _col(c)
    t = f"decimal({precision},{scale})"
    typed = c.try_cast(t)
    return F.when(c.isNull(), F.lit(None).cast(t)).otherwise(
        F.coalesce(typed, F.raise_error(F.concat(F.lit("not a number: "), c)).cast(t))
    )


def percent(c: str | Column) -> Column:
    """Percentage text as ``decimal(5,2)``."""
    return money(c, 5, 2)


def integer(c: str | Column, type_name: str = "int") -> Column:
    """Integer text as ``int`` (or ``bigint``); NULL stays NULL, other text fails."""
    c = _col(c)
    typed = c.try_cast(type_name)
    return F.when(c.isNull(), F.lit(None).cast(type_name)).otherwise(
        F.coalesce(typed, F.raise_error(F.concat(F.lit("not an integer: "), c)).cast(type_name))
    )


def identifier(c: str | Column) -> Column:
    """A numeric id as ``bigint`` (raw feeds deliver them as text or numbers)."""
    return integer(_col(c).cast("string"), "bigint")


def flag(c: str | Column, yes: str = "S") -> Column:
    """``S`` is true, any other text false, NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c == F.lit(yes))


def tax_id(c: str | Column, width: int = 14) -> Column:
    """Keep the digits and left-pad to ``width``; longer ids keep their first digits."""
    digits = F.regexp_replace(F.trim(_col(c)), r"[^0-9]", "")
    return F.lpad(digits, width, "0")


def person_name(c: str | Column) -> Column:
    """Trim, collapse runs of spaces, then capitalise each word and lower-case the rest."""
    squeezed = F.regexp_replace(F.trim(_col(c)), " +", " ")
    return F.initcap(squeezed)
