"""Reports that explain or look ahead: margin against the year before, cash to come, portfolio coverage, drift."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.measures import money_round
from salesflow.operators.ranking import with_group_running_total


def margin_bridge(fact: DataFrame, start: dt.date) -> DataFrame:
    """Why each brand's margin in the year from ``start`` differs from the year before.

    Products sold in both years explain it by volume (more or fewer units), mix (other
    products among them) and price (margin per unit); products that came or went are
    the assortment. The effects add up to the difference.
    """
    before, after = start.replace(year=start.year - 1), start.replace(year=start.year + 1)
    day, later = F.col("order_date"), F.col("order_date") >= F.lit(start)
    year = lambda column, is_later: F.coalesce(F.sum(F.when(later == F.lit(is_later), F.col(column))), F.lit(0))
    per_sku = fact.where((day >= F.lit(before)) & (day < F.lit(after))).groupBy("brand", "sku").agg(*[
        year(column, is_later).cast("decimal(20,2)" if column != "quantity" else "decimal(12,0)").alias(f"{column}_{k}")
        for column in ("quantity", "revenue", "margin") for k, is_later in enumerate((False, True))
    ])
    goes_on = F.col("_goes_on")
    part = lambda column, held: F.coalesce(F.sum(F.when(held, F.col(column))), F.lit(0))
    # Later units at the margin per unit of the year before.
    expected = F.try_divide(F.col("quantity_1") * F.col("margin_0"), F.col("quantity_0"))
    per = per_sku.withColumn("_goes_on", (F.col("quantity_0") > 0) & (F.col("quantity_1") > 0)).withColumn("_expected", expected)
    sums = per.groupBy("brand").agg(
        *[F.sum(f"{column}_{k}").alias(f"{column}_{k}") for column in ("revenue", "margin") for k in (0, 1)],
        part("quantity_0", goes_on).cast("decimal(16,0)").alias("u"), part("quantity_1", goes_on).cast("decimal(16,0)").alias("v"),
        part("margin_0", goes_on).cast("decimal(20,2)").alias("m"), part("margin_1", goes_on).alias("n"),
        part("_expected", goes_on).alias("e"), (part("margin_1", ~goes_on) - part("margin_0", ~goes_on)).alias("assortment"),
    )
    at_old_mix = lambda units: F.coalesce(F.try_divide((units * F.col("m")).cast("decimal(24,2)"), F.col("u").cast("decimal(12,0)")), F.lit(0))
    return sums.select(
        "brand",
        money_round("revenue_0").alias("earlier_revenue"),
        money_round("revenue_1").alias("later_revenue"),
        money_round("margin_0").alias("earlier_margin"),
        money_round("margin_1").alias("later_margin"),
        money_round(at_old_mix(F.col("v") - F.col("u"))).alias("volume_effect"),
        money_round(F.col("e") - at_old_mix(F.col("v"))).alias("mix_effect"),
        money_round(F.col("n") - F.col("e")).alias("price_effect"),
        money_round("assortment").alias("assortment_effect"),
    )


def cash_forecast(payments: DataFrame, orders: DataFrame, cutoff: dt.date, days: int = 30, settled_days: int = 90) -> DataFrame:
    """Cash due, and cash to be expected, on each of the ``days`` after ``cutoff``.

    An open payment comes in on a day as often as earlier payments of its method did that
    were as late by then and hadn't been paid before. Earlier ones are due ``settled_days``
    or more before the cutoff; those never paid count as such. Both sides are counted per
    method and day first, so what is joined doesn't grow with the payments.
    """
    valid = payments.where("due_on is not null").join(orders.where("not is_cancelled").select("order_id"), "order_id", "left_semi")
    history = (
        valid.where(F.col("due_on") <= F.date_sub(F.lit(cutoff), settled_days))
        .groupBy("method", F.datediff("paid_on", "due_on").alias("delay")).agg(F.count("*").alias("n"))
    )
    due = valid.where("status = 'open' and paid_on is null").groupBy("method", "due_on").agg(F.sum("net_amount").alias("amount"))
    past = due.withColumn("past", F.datediff(F.lit(cutoff), "due_on"))
    known = past.join(history, "method").where("delay is null or delay > past")
    still_open = known.groupBy("method", "past").agg(F.sum("n").alias("still_open"))
    arriving = known.withColumn("ahead", F.col("delay") - F.col("past")).where(F.col("ahead") <= days)
    expected = (
        arriving.join(still_open, ["method", "past"])
        .groupBy(F.date_add(F.lit(cutoff), F.col("ahead")).alias("day"))
        .agg(F.sum(F.col("amount").cast("double") * F.col("n") / F.col("still_open")).alias("expected"))
    )
    due_then = due.groupBy(F.col("due_on").alias("day")).agg(F.sum("amount").alias("due"))
    ahead = payments.sparkSession.range(1, days + 1).select(F.date_add(F.lit(cutoff), F.col("id").cast("int")).alias("day"))
    return ahead.join(due_then, "day", "left").join(expected, "day", "left").select(
        "day", money_round(F.coalesce("due", F.lit(0))).alias("due_amount"), F.coalesce("expected", F.lit(0.0)).alias("expected_amount")
    )


def portfolio_coverage(assignments: DataFrame, sellers: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """How much of each seller's portfolio bought in each month, through whatever seller.

    ``sales`` has revenue per customer_id and order_date. A customer belongs to a portfolio
    from the assignment's start to its end or the seller's leaving, so a handover within a
    month splits the customer's purchases by day.
    """
    bounds = sales.agg(F.trunc(F.min("order_date"), "month").alias("_first"), F.last_day(F.max("order_date")).alias("_last"))
    start, end = F.greatest("started_on", "_first"), F.least("ended_on", "terminated_on", "_last")
    held = (
        assignments.join(sellers.select("seller_id", "terminated_on"), "seller_id")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .crossJoin(F.broadcast(bounds))
        .select("seller_id", "customer_id", start.alias("start"), end.alias("end"))
        .where("start <= end")
    )
    month = F.explode(F.sequence(F.trunc("start", "month"), "end", F.expr("INTERVAL 1 MONTH"))).alias("month")
    portfolio = held.select("seller_id", "customer_id", month).distinct()
    # A customer has few assignments, so the dates are compared for few pairs of each customer.
    bought = (
        sales.join(held, "customer_id")
        .where("order_date between start and end")
        .select("seller_id", "customer_id", "order_date", "revenue")
        .distinct()
        .groupBy("seller_id", "customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    per = portfolio.join(bought, ["seller_id", "customer_id", "month"], "left").groupBy("seller_id", "month").agg(
        F.count("*").alias("customers"), F.count("revenue").alias("buyers"), F.sum("revenue").alias("_revenue")
    )
    return per.select(
        "seller_id", F.year("month").alias("year"), F.month("month").alias("month"), "customers", "buyers",
        money_round(F.coalesce("_revenue", F.lit(0))).alias("revenue"), (F.col("buyers") / F.col("customers")).alias("coverage"),
    )


#: A share of rows counts as at least this much, so that an empty bin has a finite weight.
LEAST_SHARE = 0.0001


def feature_drift(training: DataFrame, scoring: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """Population stability index of each feature between training and scoring rows.

    Bins end at the deciles of the training values; missing values are a bin of their own.
    """
    def long(df: DataFrame) -> DataFrame:
        values = F.array(*[F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("value")) for f in features])
        return df.select(F.explode(values).alias("v")).groupBy("v.feature", "v.value").agg(F.count("*").alias("n"))

    old, new = long(training), long(scoring)
    known = old.where("value is not null")
    upto = with_group_running_total(known, ["feature"], [F.col("value").asc()], "n", "upto")
    sizes = known.groupBy("feature").agg(F.sum("n").alias("all"))
    ends = F.exists(
        F.sequence(F.lit(1), F.lit(bins - 1)),
        lambda k: F.ceil(k * F.col("all") / bins).between(F.col("upto") - F.col("n") + 1, F.col("upto")),
    )
    edges = upto.join(F.broadcast(sizes), "feature").where(ends).groupBy("feature").agg(F.collect_set("value").alias("edges"))
    below = F.when(F.col("value").isNotNull(), F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("value"))), F.lit(0)))
    both = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    held = both.join(F.broadcast(edges), "feature", "left").groupBy("feature", below.alias("bin")).agg(
        F.sum(F.when(~F.col("is_new"), F.col("n")).otherwise(0)).alias("t"), F.sum(F.when(F.col("is_new"), F.col("n")).otherwise(0)).alias("s")
    )
    rows = training.agg(F.count("*").alias("rows_t")).crossJoin(scoring.agg(F.count("*").alias("rows_s")))
    shares = held.crossJoin(F.broadcast(rows)).select(
        "feature", "bin", *[F.coalesce(F.try_divide(F.col(c).cast("double"), f"rows_{c}"), F.lit(0.0)).alias(c) for c in ("t", "s")]
    )
    t, s = F.greatest("t", F.lit(LEAST_SHARE)), F.greatest("s", F.lit(LEAST_SHARE))
    missing = lambda c: F.sum(F.when(F.col("bin").isNull(), F.col(c)).otherwise(0.0))
    return shares.groupBy("feature").agg(
        missing("t").alias("training_null_share"), missing("s").alias("scoring_null_share"), F.sum((s - t) * F.log(s / t)).alias("psi")
    )
