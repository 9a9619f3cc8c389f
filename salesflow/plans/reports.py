"""Dashboard and saved-question queries over the fact and the marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.measures import ratio
from salesflow.operators.ranking import with_global_position


def _measures() -> list[Column]:
    return [
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
        F.count(F.lit(1)).alias("orders"),
    ]


def apply_filters(fact: DataFrame, filters: Mapping[str, Sequence] | None) -> DataFrame:
    """Multi-select filters; an empty selection keeps every value."""
    for column, values in (filters or {}).items():
        if values:
            fact = fact.where(F.col(column).isin(list(values)))
    return fact


def sales_measures(
    fact: DataFrame,
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Revenue, margin, distinct orders, average ticket and margin ratio at any grouping.

    With no grouping the result is the single KPI row. Revenue is first
    summed per order (an order's rows share one segment and city), so the
    distinct order count is a plain count.
    """
    f = apply_filters(fact, filters)
    orders = f.groupBy(*by, "order_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin")
    )
    per = orders.groupBy(*by).agg(*_measures()) if by else orders.agg(*_measures())
    return per.select(
        *by,
        F.col("revenue").cast("decimal(18,2)"),
        F.col("margin").cast("decimal(18,2)"),
        F.col("orders").cast("bigint"),
        ratio("revenue", "orders").alias("avg_ticket"),
        ratio("margin", "revenue").alias("margin_ratio"),
    )


def revenue_trend(fact: DataFrame, filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Revenue per month start, ascending."""
    f = apply_filters(fact, filters)
    return (
        f.groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
        .orderBy("month_start")
    )


def ranked_breakdown(
    fact: DataFrame,
    by: str = "brand",
    measure: str = "revenue",
    ascending: bool = False,
    filters: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """One row per value of ``by`` with its measure and rank, ordered by rank.

    ``measure`` is ``revenue``, ``margin`` or ``margin_ratio``. Ties are
    broken by the grouping value, ascending. None of these counts orders, so
    the rows are summed straight to one per value.
    """
    sums = apply_filters(fact, filters).groupBy(by).agg(F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"))
    money = [F.col(c).cast("decimal(18,2)").alias(c) for c in ("revenue", "margin")]
    m = sums.select(by, *money, ratio("margin", "revenue").alias("margin_ratio")).select(by, measure)
    direction = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    ranked = with_global_position(m, [direction, F.col(by).asc_nulls_last()], "rank")
    return ranked.select(by, measure, F.col("rank").cast("int")).orderBy("rank")


def top_customers(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-revenue customers over the whole fact; ties by id."""
    per = fact.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.first("customer_name").alias("customer_name"),
        F.first("segment").alias("segment"),
        F.first("city").alias("city"),
    )
    return (
        per.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
        .limit(k)
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "city",
            F.col("revenue").cast("decimal(18,2)"),
        )
    )


def filter_values(fact: DataFrame, columns: Sequence[str] = ("year", "segment", "city")) -> DataFrame:
    """Distinct non-NULL values of each filter column, in one scan."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("filter_name"), F.col(c).cast("string").alias("value"))
            for c in columns
        ]
    )
    return (
        fact.select(F.explode(pairs).alias("p"))
        .select("p.filter_name", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def business_report(
    stockout: DataFrame,
    at_risk: DataFrame,
    brands: DataFrame,
    monthly: DataFrame,
    launches: DataFrame,
    categories: DataFrame,
    cap: int = 50,
) -> DataFrame:
    """The six saved business questions as one long listing.

    One row per listed item: report, position in that listing, the item's
    key as text and the measure it is sorted by.
    """

    def listing(df: DataFrame, name: str, key: Column, value: str, order: list[Column], limit=None):
        ordered = df.orderBy(*order)
        if limit:
            ordered = ordered.limit(limit)
        ranked = with_global_position(ordered, order, "position")
        return ranked.select(
            F.lit(name).alias("report"),
            F.col("position").cast("int"),
            key.cast("string").alias("item"),
            F.col(value).cast("double").alias("value"),
        )

    parts = [
        listing(stockout, "stockout_by_brand", F.col("brand"), "stockout_share",
                [F.col("stockout_share").desc_nulls_last(), F.col("brand").asc()]),
        listing(at_risk, "at_risk_customers", F.col("customer_id"), "monthly_revenue",
                [F.col("monthly_revenue").desc_nulls_last(), F.col("customer_id").asc()], cap),
        listing(brands, "brand_ranking", F.col("brand"), "revenue",
                [F.col("revenue").desc_nulls_last(), F.col("brand").asc()]),
        listing(monthly, "monthly_revenue", F.format_string("%04d-%02d", "year", "month"), "revenue",
                [F.col("year").asc(), F.col("month").asc()]),
        listing(launches, "launch_effect", F.col("sku"), "launch_share",
                [F.col("launch_share").desc_nulls_last(), F.col("sku").asc()], cap),
        listing(categories, "category_margin", F.col("category"), "margin_ratio",
                [F.col("margin_ratio").asc_nulls_last(), F.col("category").asc()]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
