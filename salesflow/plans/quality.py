"""Data-quality checks that report every result before anything fails.

A check report is a small DataFrame of ``(check_name, actual, expected,
passed)``. Each table's checks are evaluated in one aggregate; ``enforce``
raises with every failing check named.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.measures import count_where


class QualityError(RuntimeError):
    """Raised when a check report holds a failing check."""


def _rows(df: DataFrame, named: Mapping[str, tuple[Column, float, str]]) -> DataFrame:
    """One aggregate evaluating every named check, unpivoted to one row per check.

    ``named`` maps a check name to (aggregate, expected, rule) where rule is
    ``eq`` (actual equals expected) or ``abs_lt`` (|actual| below expected).
    """
    agg = df.agg(*[expr.cast("double").alias(name) for name, (expr, _, _) in named.items()])
    pieces = []
    for name, (_, expected, rule) in named.items():
        actual = F.col(name)
        passed = (F.abs(actual) < F.lit(expected)) if rule == "abs_lt" else (actual == F.lit(expected))
        pieces.append(
            F.struct(
                F.lit(name).alias("check_name"),
                actual.alias("actual"),
                F.lit(0.0 if rule == "abs_lt" else float(expected)).alias("expected"),
                F.coalesce(passed, F.lit(False)).alias("passed"),
            )
        )
    return agg.select(F.explode(F.array(*pieces)).alias("c")).select("c.*")


def check_constraints(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each row rule; a rule that evaluates to NULL is broken."""
    return _rows(
        df,
        {name: (count_where(~F.coalesce(rule, F.lit(False))), 0, "eq") for name, rule in rules.items()},
    )


def violations(df: DataFrame, rules: Mapping[str, Column]) -> Column:
    """An aggregate counting rows that break any of ``rules``."""
    ok = F.lit(True)
    for rule in rules.values():
        ok = ok & F.coalesce(rule, F.lit(False))
    return count_where(~ok)


def enforce(report: DataFrame) -> DataFrame:
    """Raise naming every failed check; the report is tiny, one row per check."""
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityError("failed checks: " + ", ".join(sorted(failed)))
    return report


def customer_rules() -> dict[str, Column]:
    """Row rules of the silver customers table."""
    return {
        "tax_id_length_14": F.length("tax_id") == 14,
        "registered_on_present": F.col("registered_on").isNotNull(),
    }


def order_rules() -> dict[str, Column]:
    """Row rules of the silver orders table."""
    return {
        "order_date_present": F.col("order_date").isNotNull(),
        "cancelled_has_zero_net": ~F.col("is_cancelled") | (F.col("net_value") == 0),
    }


def item_rules() -> dict[str, Column]:
    """Row rules of the silver order items table."""
    return {"abs_quantity_positive": F.col("abs_quantity") > 0}


def gold_assertions(
    fact: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    product_month: DataFrame,
    rows_range: tuple[int, int] = (1, 10**12),
    tolerance: float = 0.01,
    expected_revenue: float | None = None,
) -> DataFrame:
    """The gold layer's consistency checks, all reported in one frame.

    Each input is scanned by one aggregate; the two orphan checks are
    anti-joins.
    """
    f = fact.agg(
        F.sum("revenue").alias("fact_rev"),
        count_where(F.col("order_date").isNull()).alias("null_dates"),
        count_where((F.col("revenue") < 0) & ~F.col("is_return")).alias("neg_outside"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    o = orders.where(~F.col("is_cancelled")).agg(F.sum("net_value").alias("net"))
    m = product_month.agg(F.sum("revenue").alias("mart_rev"))
    c = customers.agg(
        (F.count(F.lit(1)) - F.count_distinct("tax_id")).alias("dupes"),
        count_where(~F.coalesce(F.col("tax_id").rlike(r"^[0-9]{14}$"), F.lit(False))).alias("bad_tax"),
    )
    orphan_order = fact.join(orders.select("order_id"), "order_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_order")
    )
    orphan_customer = fact.join(customers.select("customer_id"), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_customer")
    )
    one = f.crossJoin(o).crossJoin(m).crossJoin(c).crossJoin(orphan_order).crossJoin(orphan_customer)
    zero = F.lit(0).cast("decimal(18,2)")
    low, high = rows_range
    rev_diff = (F.coalesce("fact_rev", zero) - F.coalesce("net", zero)).cast("double")
    checks = [
        ("fact_vs_orders_revenue", rev_diff, 0.0, F.abs(rev_diff) < tolerance),
        (
            "mart_vs_fact_revenue",
            (F.coalesce("mart_rev", zero) - F.coalesce("fact_rev", zero)).cast("double"),
            0.0,
            F.abs((F.coalesce("mart_rev", zero) - F.coalesce("fact_rev", zero)).cast("double")) < tolerance,
        ),
        ("unique_tax_id", F.col("dupes").cast("double"), 0.0, F.col("dupes") == 0),
        ("null_order_date", F.col("null_dates").cast("double"), 0.0, F.col("null_dates") == 0),
        (
            "negative_revenue_outside_returns",
            F.col("neg_outside").cast("double"),
            0.0,
            F.col("neg_outside") == 0,
        ),
        ("tax_id_not_14_digits", F.col("bad_tax").cast("double"), 0.0, F.col("bad_tax") == 0),
        (
            "fact_row_count",
            F.col("fact_rows").cast("double"),
            float(low),
            F.col("fact_rows").between(low, high),
        ),
        ("orphan_order", F.col("orphan_order").cast("double"), 0.0, F.col("orphan_order") == 0),
        ("orphan_customer", F.col("orphan_customer").cast("double"), 0.0, F.col("orphan_customer") == 0),
    ]
    if expected_revenue is not None:
        d = F.coalesce("fact_rev", zero).cast("double") - F.lit(expected_revenue)
        checks.append(("fact_revenue_expected", d, 0.0, F.abs(d) < tolerance))
    structs = [
        F.struct(
            F.lit(n).alias("check_name"),
            a.alias("actual"),
            F.lit(e).cast("double").alias("expected"),
            F.coalesce(p, F.lit(False)).alias("passed"),
        )
        for n, a, e, p in checks
    ]
    return one.select(F.explode(F.array(*structs)).alias("c")).select("c.*")


def check_queue(queue: DataFrame, k: int) -> DataFrame:
    """Exactly k rows, no blank reason, every score within [0, 1]."""
    agg = queue.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("reason").isNull() | (F.trim("reason") == "")).alias("blank"),
        count_where(
            F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)
        ).alias("out"),
    )
    structs = [
        F.struct(
            F.lit(n).alias("check_name"),
            F.col(c).cast("bigint").alias("actual"),
            F.lit(e).cast("bigint").alias("expected"),
            (F.col(c) == F.lit(e)).alias("passed"),
        )
        for n, c, e in (("row_count", "rows", k), ("blank_reason", "blank", 0), ("score_out_of_range", "out", 0))
    ]
    return agg.select(F.explode(F.array(*structs)).alias("c")).select("c.*")


def documentation_coverage(columns: DataFrame) -> DataFrame:
    """Per object: columns, described columns and coverage, lowest first.

    ``columns`` has one row per (object_name, column_name, description).
    """
    described = F.col("description").isNotNull() & (F.trim("description") != "")
    per = columns.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("columns"),
        count_where(described).alias("described_columns"),
    )
    return per.select(
        "object_name",
        F.col("columns").cast("bigint"),
        F.col("described_columns").cast("bigint"),
        F.round(F.col("described_columns") / F.col("columns"), 2).alias("coverage"),
    ).orderBy("coverage", "object_name")


def undocumented(objects: DataFrame, columns: DataFrame) -> DataFrame:
    """Objects without a description (column_name is '' there), and columns without one."""

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(c) == "")

    bad_objects = objects.where(blank("description")).select(
        "object_name", F.lit("").alias("column_name")
    )
    bad_columns = columns.where(blank("description")).select("object_name", "column_name")
    return bad_objects.unionByName(bad_columns)
