"""The weekly call queue: eligibility, one global top k, then per-seller order.

Every ordering ends with a unique key. The top k is a bounded
``TakeOrderedAndProject``; per-seller numbering then runs over at most k
rows. The fact is narrowed to the queued customers with a broadcast of the
k ids (bounded by k) before preferred brands and candidates are computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.latest import first_per_key


def eligible_customers(
    scores: DataFrame, customers: DataFrame, assignments: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Scored survivors with a current assignment to a known seller, one seller each.

    When several assignments are current, the latest start wins (NULL
    last), then the higher assignment id.
    """
    s = sellers.select("seller_id", "seller_name")
    current = assignments.where(F.col("is_current")).join(s, "seller_id", "inner")
    one = first_per_key(
        current,
        ["customer_id"],
        [F.col("started_on").desc_nulls_last(), F.col("assignment_id").desc()],
    ).select("customer_id", "seller_id", "seller_name")
    return (
        scores.join(customers.select("customer_id"), "customer_id", "left_semi")
        .join(one, "customer_id", "inner")
        .select("customer_id", "seller_id", "seller_name", "score", "band")
    )


def rank_queue(eligible: DataFrame, k: int = 200) -> DataFrame:
    """The k best scores overall (ties: lower id), numbered per seller by score."""
    top = eligible.orderBy(F.col("score").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.partitionBy("seller_id").orderBy(F.col("score").desc(), F.col("customer_id").asc())
    return top.withColumn("call_order", F.row_number().over(w).cast("int")).select(
        "customer_id", "seller_id", "seller_name", "score", "band", "call_order"
    )


def preferred_brand(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Each customer's brand with the highest net revenue; ties by brand."""
    f = fact
    if customers is not None:
        f = f.join(F.broadcast(customers.select("customer_id")), "customer_id", "left_semi")
    per = f.groupBy("customer_id", "brand").agg(F.sum("revenue").alias("brand_revenue"))
    top = first_per_key(
        per, ["customer_id"], [F.col("brand_revenue").desc(), F.col("brand").asc_nulls_last()]
    )
    return top.select("customer_id", "brand", F.col("brand_revenue").cast("decimal(18,2)"))


def replenishment_candidates(
    fact: DataFrame, brands: DataFrame, as_of: dt.date, idle_days: int = 90
) -> DataFrame:
    """SKUs of the preferred brand last bought before ``as_of - idle_days``, by quantity."""
    sold = fact.where(~F.col("is_return")).select("customer_id", "brand", "sku", "quantity", "order_date")
    mine = sold.join(brands.select("customer_id", "brand"), ["customer_id", "brand"], "inner")
    per = mine.groupBy("customer_id", "sku").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.max("order_date").alias("last_purchase"),
    )
    kept = per.where(F.col("last_purchase") < F.date_sub(F.lit(as_of), idle_days))
    w = Window.partitionBy("customer_id").orderBy(F.col("total_quantity").desc(), F.col("sku").asc())
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "customer_id", "sku", "total_quantity", "last_purchase", "rank"
    )


def latest_stock(stock: DataFrame) -> DataFrame:
    """The newest snapshot per SKU, with no date bound."""
    return first_per_key(stock, ["sku"], [F.col("snapshot_date").desc_nulls_last()]).select(
        "sku", "snapshot_date", "balance", "is_stockout"
    )


def call_reasons(features: DataFrame) -> DataFrame:
    """The first matching reason to call each featured customer."""
    reason = (
        F.when(F.col("open_opportunities") > 0, "open_opportunity")
        .when(F.col("relative_delay").isNotNull() & (F.col("relative_delay") >= 1.5), "behind_rhythm")
        .when((F.col("orders_90d") == 0) & (F.col("order_count") > 0), "idle_90_days")
        .when(F.col("bought_launch") == 1, "bought_launch")
        .when((F.col("visits_90d") > 0) & (F.col("visit_conversion") == 0), "visited_not_converted")
        .otherwise("high_score")
    )
    return features.select("customer_id", reason.alias("reason"))


def call_queue(
    ranked: DataFrame,
    dim_customer: DataFrame,
    features: DataFrame,
    fact: DataFrame,
    dim_product: DataFrame,
    stock: DataFrame,
    as_of: dt.date,
    idle_days: int = 90,
) -> DataFrame:
    """Queue rows with profile, reason and the top replenishment suggestion."""
    ids = ranked.select("customer_id")
    mine = fact.join(F.broadcast(ids), "customer_id", "left_semi")
    brands = preferred_brand(mine)
    top = replenishment_candidates(mine, brands, as_of, idle_days).where(F.col("rank") == 1)
    latest = latest_stock(stock)
    prof = dim_customer.select("customer_id", "customer_name", "city", "state")
    feats = features.join(F.broadcast(ids), "customer_id", "left_semi")
    reasons = call_reasons(feats)
    p = dim_product.select(F.col("sku").alias("suggestion_sku"), F.col("description").alias("_desc"))
    s = latest.select(F.col("sku").alias("suggestion_sku"), F.col("balance").alias("suggestion_balance"))
    out = (
        ranked.join(prof, "customer_id", "left")
        .join(feats.select("customer_id", "avg_ticket"), "customer_id", "left")
        .join(reasons, "customer_id", "left")
        .join(top.select("customer_id", F.col("sku").alias("suggestion_sku")), "customer_id", "left")
        .join(p, "suggestion_sku", "left")
        .join(s, "suggestion_sku", "left")
    )
    return out.select(
        "seller_id",
        "seller_name",
        "call_order",
        "customer_id",
        "customer_name",
        "city",
        "state",
        "score",
        "band",
        "avg_ticket",
        F.coalesce("reason", F.lit("high_score")).alias("reason"),
        "suggestion_sku",
        F.when(F.col("suggestion_sku").isNotNull(), F.coalesce("_desc", "suggestion_sku")).alias(
            "suggestion_description"
        ),
        "suggestion_balance",
    )


def suggestion_text(queue: DataFrame) -> DataFrame:
    """Adds a readable suggestion line, falling back when there is no candidate or snapshot."""
    text = (
        F.when(F.col("suggestion_sku").isNull(), F.lit("no replenishment candidate"))
        .when(
            F.col("suggestion_balance").isNull(),
            F.concat_ws(" ", F.lit("offer"), "suggestion_description", F.lit("(no stock snapshot)")),
        )
        .otherwise(
            F.concat_ws(
                " ",
                F.lit("offer"),
                "suggestion_description",
                F.concat(F.lit("(balance "), F.col("suggestion_balance").cast("string"), F.lit(")")),
            )
        )
    )
    return queue.withColumn("suggestion", text)


def seller_priorities(queue: DataFrame, seller_id: int, n: int = 5) -> DataFrame:
    """A seller's first ``n`` calls, in call order."""
    return (
        queue.where((F.col("seller_id") == F.lit(seller_id)) & (F.col("call_order") <= n))
        .select("call_order", "customer_id", "customer_name", "city", "score", "band", "reason", "suggestion_sku")
        .orderBy("call_order")
    )


def busiest_seller(queue: DataFrame) -> DataFrame:
    """The seller with the most queue rows (ties: lowest id), as a one-row frame."""
    return (
        queue.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("seller_id").asc())
        .limit(1)
        .select("seller_id")
    )


def customer_context(
    dim_customer: DataFrame, scores: DataFrame, features: DataFrame, queue: DataFrame
) -> DataFrame:
    """Profile, buying summary, score, CRM activity and queue status per customer."""
    q = queue.select("customer_id", F.lit(True).alias("_queued"), "reason")
    return (
        dim_customer.join(scores.select("customer_id", "score", "band"), "customer_id", "left")
        .join(features.select("customer_id", "open_opportunities", "visits_90d"), "customer_id", "left")
        .join(q, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "city",
            "state",
            "days_idle",
            "order_count",
            "net_revenue",
            "score",
            "band",
            "open_opportunities",
            "visits_90d",
            F.coalesce("_queued", F.lit(False)).alias("in_queue"),
            "reason",
        )
    )


def suggest_products(
    queue: DataFrame,
    fact: DataFrame,
    dim_product: DataFrame,
    stock: DataFrame,
    as_of: dt.date,
    idle_days: int = 90,
    limit: int = 5,
) -> DataFrame:
    """Up to ``limit`` replenishment suggestions per queued customer."""
    ids = queue.select("customer_id")
    mine = fact.join(F.broadcast(ids), "customer_id", "left_semi")
    cands = replenishment_candidates(mine, preferred_brand(mine), as_of, idle_days).where(
        F.col("rank") <= limit
    )
    p = dim_product.select("sku", "description", "brand")
    s = latest_stock(stock).select("sku", "balance")
    return cands.join(p, "sku", "left").join(s, "sku", "left").select(
        "customer_id", "rank", "sku", "description", "brand", "total_quantity", "last_purchase", "balance"
    )


def check_availability(dim_product: DataFrame, stock: DataFrame) -> DataFrame:
    """Every product with its discontinued flag and latest snapshot (NULLs if never seen)."""
    return dim_product.select("sku", "description", "is_discontinued").join(
        latest_stock(stock), "sku", "left"
    )
