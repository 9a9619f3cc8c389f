"""Where sales are lost: products out of stock, and customers whom no seller looks after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.measures import count_where, money_ratio, money_round

SNAPSHOT_DAYS = 7


def stockout_lost_revenue(stock: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue that products probably lost in weeks without stock.

    ``sales`` has revenue per sku and order_date, without returns. A snapshot stands for
    its day and the six that follow, and counts once those are over. What a product earns
    in a week with stock is expected of its weeks without, where buyers wait or leave
    rather than take another fragrance. Snapshots are laid out over their days and meet
    the sales by equality; a sale on a day of two snapshots that agree counts once.
    """
    latest = sales.agg(F.max("order_date").alias("_latest"))
    last_day = F.date_add("snapshot_date", SNAPSHOT_DAYS - 1)
    weeks = (
        stock.where(F.col("snapshot_date").isNotNull())
        .groupBy("sku", "snapshot_date")
        .agg(F.bool_or("is_stockout").alias("is_stockout"))
        .crossJoin(F.broadcast(latest))
        .where(last_day <= F.col("_latest"))
    )
    out = F.col("is_stockout")
    counts = weeks.groupBy("sku").agg(count_where(out).alias("weeks_out"), count_where(~out).alias("weeks_in"))
    days = weeks.select("sku", "is_stockout", F.explode(F.sequence("snapshot_date", last_day)).alias("order_date")).distinct()
    earned = sales.join(days, ["sku", "order_date"]).groupBy("sku").agg(
        F.sum(F.when(out, F.col("revenue"))).alias("_out"), F.sum(F.when(~out, F.col("revenue"))).alias("_in")
    )
    expected = money_ratio(F.col("weeks_out") * F.col("revenue_in"), "weeks_in")
    return (
        counts.where("weeks_out > 0")
        .join(products.select("sku", "brand"), "sku")
        .join(earned, "sku", "left")
        .select(
            "sku", "brand", "weeks_out", "weeks_in",
            money_round(F.coalesce("_out", F.lit(0))).alias("revenue_out"),
            money_round(F.coalesce("_in", F.lit(0))).alias("revenue_in"),
        )
        .withColumn("expected_revenue", expected)
        .withColumn("lost_revenue", money_round(F.col("expected_revenue") - F.col("revenue_out")))
    )


def portfolio_gaps(dim_customer: DataFrame, assignments: DataFrame, sellers: DataFrame) -> DataFrame:
    """Customers without a current assignment to a known seller, and the first cause that holds.

    They can't enter the call queue. Assignments are only read: repairing them is up to
    the sales managers whom this list is for.
    """
    known = sellers.select("seller_id", F.lit(True).alias("_known"))
    found = F.col("_known").isNotNull()
    held = assignments.join(known, "seller_id", "left").groupBy("customer_id").agg(
        F.bool_or(F.col("is_current") & found).alias("_usable"),
        F.bool_or("is_orphaned").alias("_orphaned"),
        F.bool_or(F.col("is_current") & ~found).alias("_unknown"),
    )
    cause = (
        F.when(F.col("_orphaned"), "orphaned")
        .when(F.col("_unknown"), "unknown_seller")
        .when(F.col("_usable").isNotNull(), "ended")
        .otherwise("never_assigned")
    )
    return (
        dim_customer.join(held, "customer_id", "left")
        .where(~F.coalesce("_usable", F.lit(False)))
        .select("customer_id", "customer_name", cause.alias("cause"), "last_order_date", "days_idle", "net_revenue")
    )
