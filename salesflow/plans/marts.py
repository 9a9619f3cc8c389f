"""Marts and business metrics over the sales fact.

The fact is aggregated before it meets a dimension. Where a mart needs
several distinct counts, the fact is first reduced to the grain that makes
each of them a plain count, so Spark never expands rows per distinct
aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.measures import MONEY, count_where, money_ratio, money_round, ratio
from salesflow.operators.ranking import with_running_total

#: Days past due, from payments not due yet to those over 90 days late.
AGE_BUCKETS = ("not_due", "1_30", "31_60", "61_90", "over_90")


def _order_grain(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Revenue and margin per order within ``keys`` (an order has one customer and date)."""
    return fact.groupBy(*keys, "order_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin")
    )


def seller_month(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller and month: revenue, margin, target attainment, customers, ticket."""
    orders = fact.groupBy("seller_id", "year", "month", "order_id", "customer_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin")
    )
    per = orders.groupBy("seller_id", "year", "month").agg(
        F.sum("revenue").alias("_rev"),
        F.sum("margin").alias("_mar"),
        F.count(F.lit(1)).alias("_orders"),
        F.count_distinct("customer_id").alias("customers"),
    )
    s = sellers.select("seller_id", "seller_name", "region", "monthly_target")
    return per.join(s, "seller_id", "inner").select(
        "seller_id",
        "seller_name",
        "region",
        "year",
        "month",
        money_round("_rev").alias("revenue"),
        money_round("_mar").alias("margin"),
        ratio("_rev", "monthly_target", 4).alias("attainment"),
        F.col("customers").cast("bigint").alias("customers"),
        money_ratio("_rev", "_orders").alias("avg_ticket"),
    )


def seller_month_reach_approx(
    fact: DataFrame, sellers: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Approximate distinct customers per seller and month (HyperLogLog).

    Groups are exact; only the distinct count is estimated. Up to a few
    hundred customers the sketch holds them as a list, so small counts are exact.
    """
    s = sellers.select("seller_id")
    per = fact.groupBy("seller_id", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", sketch_bits)).alias("customers_approx")
    )
    return per.join(s, "seller_id", "inner").select(
        "seller_id", "year", "month", F.col("customers_approx").cast("bigint")
    )


def abc_classes(
    fact: DataFrame, key: str = "sku", cuts: tuple[float, float] = (0.80, 0.95)
) -> DataFrame:
    """ABC class by running share of whole-period revenue, the row itself included.

    Ties in revenue are broken by key. The running sum is distributed (see
    ``with_running_total``); the class is decided in exact decimal arithmetic.
    """
    per = fact.groupBy(key).agg(F.sum("revenue").alias("revenue"))
    ranked = with_running_total(per, [F.col("revenue").desc(), F.col(key).asc()], "revenue", "_run")
    # Summed from the ranked rows, which are stored, so the fact isn't read again.
    run = ranked.crossJoin(F.broadcast(ranked.agg(F.sum("revenue").alias("_total"))))
    a, b = (F.lit(str(c)).cast("decimal(10,6)") for c in cuts)
    exact = F.col("_total") > 0
    in_a = F.when(exact, F.col("_run") <= F.col("_total") * a)
    in_b = F.when(exact, F.col("_run") <= F.col("_total") * b)
    return run.select(
        key,
        F.col("revenue").cast(MONEY).alias("revenue"),
        ratio("_run", "_total").alias("cum_share"),
        F.when(F.coalesce(in_a, F.lit(False)), "A")
        .when(F.coalesce(in_b, F.lit(False)), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def product_sales(fact: DataFrame) -> DataFrame:
    """The fact summed to SKU and month, for marts that read no more of it: quantity is units moved."""
    return fact.groupBy("sku", "year", "month").agg(
        F.sum(F.abs("quantity")).alias("quantity"), F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin")
    )


def product_month(fact: DataFrame, products: DataFrame, abc: DataFrame) -> DataFrame:
    """Per SKU and month: units moved, revenue, margin, margin ratio, ABC class."""
    per = fact.groupBy("sku", "year", "month").agg(
        F.sum(F.abs("quantity")).alias("units"),
        F.sum("revenue").alias("_rev"),
        F.sum("margin").alias("_mar"),
    )
    p = products.select("sku", "description", "brand", "category", "scent_family")
    return (
        per.join(p, "sku", "left")
        .join(abc.select("sku", "abc_class"), "sku", "left")
        .select(
            "sku",
            "year",
            "month",
            "description",
            "brand",
            "category",
            "scent_family",
            F.col("units").cast("bigint").alias("units"),
            money_round("_rev").alias("revenue"),
            money_round("_mar").alias("margin"),
            ratio("_mar", "_rev", 4).alias("margin_ratio"),
            "abc_class",
        )
    )


def receivables(payments: DataFrame, orders: DataFrame, received: Sequence[str]) -> DataFrame:
    """Per due month: payments, amount due and received, mean lateness, fees."""
    o = orders.where(~F.col("is_cancelled")).select("order_id")
    p = payments.where(F.col("due_on").isNotNull()).join(o, "order_id", "left_semi")
    got = F.col("status").isin(list(received))
    late = F.datediff("paid_on", "due_on")
    per = p.groupBy(
        F.year("due_on").alias("due_year"), F.month("due_on").alias("due_month")
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("_due"),
        F.sum(F.when(got, F.col("amount")).otherwise(F.lit(0))).alias("_got"),
        F.avg(F.when(got & (late > 0), late)).alias("_late"),
        F.sum(F.col("amount") - F.col("net_amount")).alias("_fees"),
    )
    return per.select(
        "due_year",
        "due_month",
        F.col("payments").cast("bigint"),
        money_round("_due").alias("amount_due"),
        money_round("_got").alias("amount_received"),
        F.round("_late", 1).alias("mean_days_late"),
        money_round("_fees").alias("fees"),
    )


def receivables_aging(payments: DataFrame, orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Open and defaulted amounts by days past due at ``cutoff``; every bucket has a row."""
    o = orders.where(~F.col("is_cancelled")).select("order_id")
    unpaid = payments.where(F.col("due_on").isNotNull() & F.col("status").isin("open", "defaulted"))
    days = F.datediff(F.lit(cutoff), "due_on")
    bucket = F.when(days <= 0, "not_due").when(days <= 30, "1_30").when(days <= 60, "31_60").when(days <= 90, "61_90")
    by_age = unpaid.join(o, "order_id", "left_semi").groupBy(bucket.otherwise("over_90").alias("bucket")).agg(*[
        total.alias(f"{status}_{what}")
        for status in ("open", "defaulted")
        for what, total in (
            ("payments", count_where(F.col("status") == status)),
            ("amount", F.sum(F.when(F.col("status") == status, F.col("amount")))),
        )
    ])
    every = payments.sparkSession.createDataFrame([(b,) for b in AGE_BUCKETS], "bucket string")
    return every.join(by_age, "bucket", "left").select("bucket", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint" if c.endswith("payments") else MONEY).alias(c)
        for c in ("open_payments", "open_amount", "defaulted_payments", "defaulted_amount")
    ])


def seller_month_targets(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Revenue beside the target for each seller and month of employment, months without sales included.

    The months run from the first to the last order date of ``fact``. A month with
    sales outside a seller's employment has a row too.
    """
    span = fact.agg(F.trunc(F.min("order_date"), "month").alias("_from"), F.trunc(F.max("order_date"), "month").alias("_to"))
    months = F.explode(F.sequence("_from", "_to", F.expr("interval 1 month"))).alias("_month")
    employed = (F.col("hired_on").isNull() | (F.col("hired_on") <= F.last_day("_month"))) & (
        F.col("terminated_on").isNull() | (F.col("terminated_on") >= F.col("_month"))
    )
    worked = (
        sellers.crossJoin(F.broadcast(span)).select("seller_id", "hired_on", "terminated_on", months).where(employed)
        .select("seller_id", F.year("_month").alias("year"), F.month("_month").alias("month")).distinct()
    )
    sold = fact.groupBy("seller_id", "year", "month").agg(F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("_rows"))
    revenue = F.coalesce("_rev", F.lit(0)).cast(MONEY)
    return (
        worked.join(sold, ["seller_id", "year", "month"], "full")
        .join(sellers.select("seller_id", "seller_name", "region", "monthly_target"), "seller_id")
        .select(
            "seller_id", "seller_name", "region", "year", "month", revenue.alias("revenue"), "monthly_target",
            ratio(revenue, "monthly_target", 4).alias("attainment"), F.col("_rows").isNull().alias("no_sales"),
        )
    )


def monthly_revenue(fact: DataFrame, calendar: DataFrame, peak_months: Sequence[int]) -> DataFrame:
    """Per month: peak flag, revenue, margin, margin ratio, orders, average ticket."""
    orders = _order_grain(fact, ["year", "month"])
    per = orders.groupBy("year", "month").agg(
        F.sum("revenue").alias("_rev"),
        F.sum("margin").alias("_mar"),
        F.count(F.lit(1)).alias("orders"),
    )
    months = calendar.select(
        F.col("year").alias("_y"), F.col("month").alias("_m"), "is_peak_month"
    ).distinct()
    joined = per.join(
        F.broadcast(months), (F.col("year") == F.col("_y")) & (F.col("month") == F.col("_m")), "left"
    )
    return joined.select(
        "year",
        "month",
        F.coalesce("is_peak_month", F.col("month").isin(list(peak_months))).alias("is_peak_month"),
        money_round("_rev").alias("revenue"),
        money_round("_mar").alias("margin"),
        ratio("_mar", "_rev", 4).alias("margin_ratio"),
        F.col("orders").cast("bigint"),
        money_ratio("_rev", "orders").alias("avg_ticket"),
    )


def brand_ranking(fact: DataFrame, is_stored: bool = False) -> DataFrame:
    """Per brand: revenue, margin, ratio, share of all revenue, SKUs and orders.

    The fact is read once. Planned rows come from a join grouped by order, so one row of each
    brand's part of an order can stand for the order without a shuffle. Stored rows would all be
    shuffled for that; of them each task passes on only its different SKUs and orders.
    """
    by_brand = _stored_brands(fact) if is_stored else _planned_brands(fact)
    # One row a brand, so the total over all of them may be taken in one task.
    total = F.sum("_rev").over(Window.partitionBy(F.lit(0)))
    return (
        by_brand.withColumn("_total", total)
        .select(
            "brand",
            money_round("_rev").alias("revenue"),
            money_round("_mar").alias("margin"),
            ratio("_mar", "_rev", 4).alias("margin_ratio"),
            ratio("_rev", "_total", 4).alias("share"),
            F.col("skus").cast("bigint"),
            F.col("orders").cast("bigint"),
        )
    )


def _stored_brands(fact: DataFrame) -> DataFrame:
    return fact.groupBy("brand").agg(
        F.sum("revenue").alias("_rev"), F.sum("margin").alias("_mar"),
        F.count_distinct("sku").alias("skus"), F.count_distinct("order_id").alias("orders"),
    )


def _planned_brands(fact: DataFrame) -> DataFrame:
    part = Window.partitionBy("order_id", "brand").orderBy("sku")
    rows = fact.select("brand", "sku", "revenue", "margin", (F.row_number().over(part) == 1).cast("int").alias("is_first"))
    by_sku = rows.groupBy("brand", "sku").agg(
        F.sum("revenue").alias("revenue"), F.sum("margin").alias("margin"), F.sum("is_first").alias("orders")
    )
    return by_sku.groupBy("brand").agg(
        F.sum("revenue").alias("_rev"), F.sum("margin").alias("_mar"), F.count(F.lit(1)).alias("skus"), F.sum("orders").alias("orders")
    )


def category_margin(fact: DataFrame) -> DataFrame:
    """Per category: revenue, margin, margin ratio and units moved."""
    per = fact.groupBy("category").agg(
        F.sum("revenue").alias("_rev"),
        F.sum("margin").alias("_mar"),
        F.sum(F.abs("quantity")).alias("units"),
    )
    return per.select(
        "category",
        money_round("_rev").alias("revenue"),
        money_round("_mar").alias("margin"),
        ratio("_mar", "_rev", 4).alias("margin_ratio"),
        F.col("units").cast("bigint"),
    )


def months_of_buying(first: str, last: str):
    """Fractional months between two dates on a 31-day basis, to 8 decimals."""
    return F.months_between(F.col(last), F.col(first), True).cast("decimal(12,8)")


def at_risk_customers(dim_customer: DataFrame, idle_days: int = 90) -> DataFrame:
    """Customers idle strictly longer than ``idle_days``, with revenue per buying month."""
    months = months_of_buying("first_order_date", "last_order_date")
    return dim_customer.where(F.col("days_idle") > idle_days).select(
        "customer_id",
        "customer_name",
        "segment",
        "city",
        "last_order_date",
        "days_idle",
        "order_count",
        money_round(F.try_divide("net_revenue", months)).alias("monthly_revenue"),
    )


def launch_effect(fact: DataFrame, products: DataFrame, days: int = 120) -> DataFrame:
    """Per launched SKU: revenue in the first ``days`` days, after them, and in total."""
    p = products.where(F.col("launched_on").isNotNull()).select(
        F.col("sku").alias("_sku"), "description", "brand", "launched_on"
    )
    f = fact.select("sku", "order_date", "revenue")
    joined = f.join(p, f["sku"] == p["_sku"], "inner")
    d = F.datediff("order_date", "launched_on")
    zero = F.lit(0).cast(MONEY)
    per = joined.groupBy("sku", "description", "brand", "launched_on").agg(
        F.sum(F.when((d >= 0) & (d <= days), F.col("revenue")).otherwise(zero)).alias("_launch"),
        F.sum(F.when(d > days, F.col("revenue")).otherwise(zero)).alias("_after"),
        F.sum("revenue").alias("_total"),
    )
    return per.select(
        "sku",
        "description",
        "brand",
        "launched_on",
        money_round("_launch").alias("launch_revenue"),
        money_round("_after").alias("after_revenue"),
        money_round("_total").alias("total_revenue"),
        ratio("_launch", "_total", 4).alias("launch_share"),
    )


def stockout_by_brand(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Per brand: snapshots, stockout snapshots, their share, mean balance."""
    p = products.select(F.col("sku").alias("_sku"), "brand")
    joined = stock.join(p, stock["sku"] == p["_sku"], "inner")
    per = joined.groupBy("brand").agg(
        F.count(F.lit(1)).alias("snapshots"),
        count_where(F.col("balance") == 0).alias("stockout_snapshots"),
        F.avg("balance").alias("_mean"),
    )
    return per.select(
        "brand",
        F.col("snapshots").cast("bigint"),
        F.col("stockout_snapshots").cast("bigint"),
        ratio("stockout_snapshots", "snapshots", 4).alias(
            "stockout_share"
        ),
        F.round("_mean", 1).alias("mean_balance"),
    )


def gross_and_net_revenue(fact: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Gross revenue without returns, the returns, and net revenue with them."""
    zero = F.lit(0).cast(MONEY)
    per = fact.groupBy(*by).agg(
        F.sum(F.when(~F.col("is_return"), F.col("revenue")).otherwise(zero)).alias("gross_revenue"),
        F.sum(F.when(F.col("is_return"), F.col("revenue")).otherwise(zero)).alias("returns"),
        F.sum("revenue").alias("net_revenue"),
    )
    return per.select(
        *by,
        F.col("gross_revenue").cast(MONEY),
        F.col("returns").cast(MONEY),
        F.col("net_revenue").cast(MONEY),
    )
