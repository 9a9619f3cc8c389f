"""Point-in-time customer features.

Every source is cut strictly before ``cutoff`` on its own date, so a row
dated on or after the cutoff never changes a feature. "Last N days" means
``[cutoff - N, cutoff)``. The fact is reduced to one row per order (and per
distinct order date for the gaps) before any per-customer work; the gap
window therefore holds at most one row per calendar day per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.config import DEFAULT, Settings
from salesflow.functions.measures import count_where

FEATURES = (
    "recency_days",
    "order_count",
    "total_revenue",
    "avg_ticket",
    "total_margin",
    "margin_ratio",
    "mean_gap_days",
    "gap_stddev_days",
    "relative_delay",
    "orders_90d",
    "open_opportunities",
    "won_opportunities",
    "win_rate",
    "visits_90d",
    "visit_conversion",
    "distinct_skus",
    "distinct_categories",
    "distinct_brands",
    "top_brand_share",
    "bought_launch",
)


def before(fact: DataFrame, cutoff: dt.date, date_col: str = "order_date") -> DataFrame:
    """Fact rows strictly before ``cutoff``; the year bound lets Spark prune partitions."""
    cond = F.col(date_col) < F.lit(cutoff)
    if "year" in fact.columns and date_col == "order_date":
        cond = cond & (F.col("year") <= cutoff.year)
    return fact.where(cond)


def _orders_before(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    return before(fact, cutoff).groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("order_date"),
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
    )


def rfm_features(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Recency, distinct orders, revenue, ticket, margin and margin ratio, as doubles."""
    per = _orders_before(fact, cutoff).groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("revenue").alias("_rev"),
        F.sum("margin").alias("_mar"),
    )
    rev = F.col("_rev").cast("double")
    return per.select(
        "customer_id",
        F.datediff(F.lit(cutoff), F.col("_last")).cast("int").alias("recency_days"),
        F.col("order_count").cast("bigint"),
        rev.alias("total_revenue"),
        (rev / F.col("order_count")).alias("avg_ticket"),
        F.col("_mar").cast("double").alias("total_margin"),
        F.when(F.col("_rev") != 0, F.col("_mar").cast("double") / rev).alias("margin_ratio"),
    )


def rhythm_features(fact: DataFrame, cutoff: dt.date, recent_days: int = 90) -> DataFrame:
    """Mean gap, gap deviation, delay against the own rhythm, and recent orders.

    The mean gap counts orders; the deviation is over gaps between distinct
    order dates and needs three dates. The delay is capped at 10.
    """
    orders = _orders_before(fact, cutoff)
    start = F.date_sub(F.lit(cutoff), recent_days)
    per = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.count(F.lit(1)).alias("_orders"),
        count_where(F.col("order_date") >= start).alias("orders_90d"),
    )
    dates = orders.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (
        dates.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
        .groupBy("customer_id")
        .agg(F.count("_gap").alias("_gaps"), F.stddev_samp("_gap").alias("_sd"))
    )
    joined = per.join(gaps, "customer_id", "left")
    mean_gap = F.when(
        F.col("_orders") > 1,
        F.datediff("_last", "_first").cast("double") / (F.col("_orders") - 1),
    )
    recency = F.datediff(F.lit(cutoff), F.col("_last")).cast("double")
    return joined.select(
        "customer_id",
        mean_gap.alias("mean_gap_days"),
        F.when(F.col("_gaps") >= 2, F.col("_sd")).alias("gap_stddev_days"),
        F.when(mean_gap > 0, F.least(recency / mean_gap, F.lit(10.0))).alias("relative_delay"),
        F.col("orders_90d").cast("bigint"),
    )


def opportunity_features(
    opportunities: DataFrame, cutoff: dt.date, strict: bool = False
) -> DataFrame:
    """Open and won opportunities opened before the cutoff, and the win rate.

    By default each opportunity counts with its final stage. With
    ``strict`` one that closed on or after the cutoff counts as open.
    """
    o = opportunities.where(F.col("opened_on") < F.lit(cutoff))
    won, lost = F.col("is_won"), F.col("is_lost")
    if strict:
        closed_in_time = F.col("closed_on").isNotNull() & (F.col("closed_on") < F.lit(cutoff))
        won, lost = won & closed_in_time, lost & closed_in_time
    per = o.groupBy("customer_id").agg(
        count_where(~won & ~lost).alias("open_opportunities"),
        count_where(won).alias("won_opportunities"),
        F.count(F.lit(1)).alias("_all"),
    )
    return per.select(
        "customer_id",
        "open_opportunities",
        "won_opportunities",
        (F.col("won_opportunities") / F.col("_all")).alias("win_rate"),
    )


def visit_features(
    visits: DataFrame, cutoff: dt.date, recent_days: int = 90, order_result: str = "order_placed"
) -> DataFrame:
    """Recent visits and whole-history visit conversion; repeats count each time."""
    v = visits.where(F.col("visited_on") < F.lit(cutoff))
    start = F.date_sub(F.lit(cutoff), recent_days)
    per = v.groupBy("customer_id").agg(
        count_where(F.col("visited_on") >= start).alias("visits_90d"),
        count_where(F.col("result") == F.lit(order_result)).alias("_conv"),
        F.count(F.lit(1)).alias("_all"),
    )
    return per.select(
        "customer_id", "visits_90d", (F.col("_conv") / F.col("_all")).alias("visit_conversion")
    )


def mix_features(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Distinct SKUs, categories and brands, and the top brand's revenue share.

    The fact is reduced to one row per customer and SKU first; a SKU has one
    brand and one category. A customer's rows are brought together once, so none
    of the steps after that needs a shuffle.
    """
    together = before(fact, cutoff).select("customer_id", "sku", "brand", "category", "revenue").repartition("customer_id")
    by_sku = together.groupBy("customer_id", "sku", "brand", "category").agg(F.sum("revenue").alias("_rev"))
    of_brand = F.sum("_rev").over(Window.partitionBy("customer_id", "brand"))
    per = by_sku.withColumn("_brand", of_brand).groupBy("customer_id").agg(
        F.size(F.collect_set("sku")).alias("distinct_skus"),
        F.size(F.collect_set("category")).alias("distinct_categories"),
        F.size(F.collect_set(F.struct("brand"))).alias("distinct_brands"),
        F.max("_brand").alias("_top"),
        F.sum("_rev").alias("_total"),
    )
    return per.select(
        "customer_id",
        F.col("distinct_skus").cast("bigint"),
        F.col("distinct_categories").cast("bigint"),
        F.col("distinct_brands").cast("bigint"),
        F.when(F.col("_total") != 0, F.col("_top").cast("double") / F.col("_total").cast("double")).alias(
            "top_brand_share"
        ),
    )


def launch_buyer_flag(
    fact: DataFrame, products: DataFrame, cutoff: dt.date, days: int = 120
) -> DataFrame:
    """Customers with a prior fact row, returns included, for a SKU launched in the window."""
    launched = products.where(
        (F.col("launched_on") >= F.date_sub(F.lit(cutoff), days))
        & (F.col("launched_on") < F.lit(cutoff))
    ).select("sku")
    return (
        before(fact, cutoff)
        .select("customer_id", "sku")
        .join(launched, "sku", "left_semi")
        .select("customer_id")
        .distinct()
        .withColumn("bought_launch", F.lit(1))
    )


def customer_features(
    fact: DataFrame,
    opportunities: DataFrame,
    visits: DataFrame,
    products: DataFrame,
    cutoff: dt.date,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """All 20 features and the cutoff for every customer with a prior fact row."""
    rfm = rfm_features(fact, cutoff)
    rhythm = rhythm_features(fact, cutoff, settings.recent_days)
    opp = opportunity_features(opportunities, cutoff)
    vis = visit_features(visits, cutoff, settings.recent_days, settings.visit_order_result)
    mix = mix_features(fact, cutoff)
    launch = launch_buyer_flag(fact, products, cutoff, settings.launch_window_days)
    joined = (
        rfm.join(rhythm, "customer_id", "left")
        .join(opp, "customer_id", "left")
        .join(vis, "customer_id", "left")
        .join(mix, "customer_id", "left")
        .join(launch, "customer_id", "left")
    )
    zero = {
        "open_opportunities": "bigint",
        "won_opportunities": "bigint",
        "win_rate": "double",
        "visits_90d": "bigint",
        "visit_conversion": "double",
        "top_brand_share": "double",
        "bought_launch": "int",
    }
    cols = []
    for name in FEATURES:
        if name in zero:
            cols.append(F.coalesce(F.col(name), F.lit(0)).cast(zero[name]).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select("customer_id", F.lit(cutoff).alias("cutoff"), *cols)


def purchase_labels(fact: DataFrame, cutoff: dt.date, horizon_days: int = 7) -> DataFrame:
    """Customers with a fact row dated in ``[cutoff, cutoff + horizon - 1]``."""
    end = F.date_add(F.lit(cutoff), horizon_days - 1)
    cond = (F.col("order_date") >= F.lit(cutoff)) & (F.col("order_date") <= end)
    if "year" in fact.columns:
        last = cutoff + dt.timedelta(days=horizon_days - 1)
        cond = cond & F.col("year").between(cutoff.year, last.year)
    return fact.where(cond).select("customer_id").distinct().withColumn("label", F.lit(1))


def training_set(
    features: DataFrame, fact: DataFrame, cutoff: dt.date, horizon_days: int = 7
) -> DataFrame:
    """Features at ``cutoff`` with label 1 when the customer buys within the horizon."""
    labels = purchase_labels(fact, cutoff, horizon_days)
    return features.join(labels, "customer_id", "left").withColumn(
        "label", F.coalesce(F.col("label"), F.lit(0)).cast("int")
    )
