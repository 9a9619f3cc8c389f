"""Gold layer star: four dimensions and the order-item sales fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.measures import MONEY

FACT_COLUMNS = (
    "item_id",
    "order_id",
    "customer_id",
    "seller_id",
    "sku",
    "order_date",
    "year",
    "month",
    "channel",
    "customer_name",
    "segment",
    "city",
    "category",
    "brand",
    "scent_family",
    "quantity",
    "unit_price",
    "is_return",
    "revenue",
    "cost",
    "margin",
)

#: The part of the fact that customer features and call queues read.
ACTIVITY_COLUMNS = (
    "customer_id", "order_id", "sku", "order_date", "year", "brand", "category", "quantity", "is_return", "revenue", "margin",
)


def dim_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every surviving customer with its lifetime order summary.

    Orders are aggregated per customer before the join. Days idle are
    measured from the customer's last order to the latest order date in the
    whole table, cancelled orders included.
    """
    valid = orders.where(~F.col("is_cancelled"))
    per_customer = valid.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("net_value").alias("net_revenue"),
    )
    anchor = orders.agg(F.max("order_date").alias("_anchor"))
    return (
        customers.join(per_customer, "customer_id", "left")
        .crossJoin(F.broadcast(anchor))
        .select(
            "customer_id",
            "tax_id",
            "customer_name",
            "segment",
            "city",
            "state",
            "registered_on",
            "first_order_date",
            "last_order_date",
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            F.coalesce("net_revenue", F.lit(0)).cast(MONEY).alias("net_revenue"),
            F.datediff("_anchor", "last_order_date").cast("int").alias("days_idle"),
        )
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Catalogue attributes; discontinued means not active."""
    return products.select(
        "sku",
        "description",
        "category",
        "brand",
        "scent_family",
        "unit_cost",
        "list_price",
        "launched_on",
        (~F.col("is_active")).alias("is_discontinued"),
    )


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Sellers; active means no termination date."""
    return sellers.select(
        "seller_id",
        "seller_name",
        "region",
        "monthly_target",
        F.col("terminated_on").isNull().alias("is_active"),
    )


def dim_calendar(
    spark: SparkSession,
    start: dt.date,
    end: dt.date,
    peak_months: Sequence[int] = (4, 6, 10),
) -> DataFrame:
    """One row per day, both ends included."""
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
        ).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "EEEE").alias("weekday_name"),
        F.month("date").isin(list(peak_months)).alias("is_peak_month"),
    )


def fact_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """One row per item of a non-cancelled order, with its context.

    Items of unknown orders, unknown SKUs or discarded duplicate customers
    drop out by inner joins. Returns keep their sign. Orders meet their
    customers before they meet the items, so the items, by far the most rows,
    are shuffled once at most. The catalogue is small enough to be broadcast
    by the size check, which also keeps a dominant SKU from skewing the join.
    """
    o = orders.where(~F.col("is_cancelled")).select(
        "order_id", "customer_id", "seller_id", "order_date", "year", "month", "channel"
    )
    p = products.select(
        F.col("sku").alias("_sku"), "category", "brand", "scent_family", "unit_cost"
    )
    c = customers.select(
        F.col("customer_id").alias("_cust"), "customer_name", "segment", "city"
    )
    i = items.select("item_id", "order_id", "sku", "quantity", "unit_price", "is_return", "gross_amount")
    placed = o.join(c, o["customer_id"] == c["_cust"], "inner")
    joined = i.join(p, i["sku"] == p["_sku"], "inner").join(placed, "order_id", "inner")
    cost = (F.col("quantity") * F.col("unit_cost")).cast(MONEY)
    return joined.select(
        "item_id",
        "order_id",
        "customer_id",
        "seller_id",
        "sku",
        "order_date",
        "year",
        "month",
        "channel",
        "customer_name",
        "segment",
        "city",
        "category",
        "brand",
        "scent_family",
        "quantity",
        "unit_price",
        "is_return",
        F.col("gross_amount").cast(MONEY).alias("revenue"),
        cost.alias("cost"),
        (F.col("gross_amount") - cost).cast(MONEY).alias("margin"),
    )
