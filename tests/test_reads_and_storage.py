"""How often jobs read their largest source, and what they leave on disk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesflow.jobs import gold
from salesflow.jobs.context import Run
from salesflow.plans import marts, reports
from salesflow.plans.features import mix_features
from salesflow.sources.lake import Lake, new_run_id, stage


def shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_storing_a_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    summed = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.sum("id").alias("total")).repartition(3, "total")
    staged = stage(Lake.of(spark), summed, "work", "sums", new_run_id())
    assert shuffle_files(spark) <= before
    assert staged.read().agg(F.sum("total")).first()[0] == 499500


@pytest.mark.parametrize("mart", [marts.brand_ranking, marts.category_margin])
def test_marts_read_the_items_once(spark, small, mart):
    assert plan(mart(Run(spark, small).fact)).count("Relation [item_id") == 1


def test_product_mart_is_built_from_stored_sums(spark, small):
    assert "Relation [item_id" not in plan(gold._product_month(Run(spark, small)))


def test_items_meet_orders_that_know_their_customers(spark, small):
    """The items stand in two joins, with products and with placed orders, whatever the sizes."""
    lines = plan(Run(spark, small).fact).splitlines()
    items = next(line for line in lines if "Relation [item_id" in line)
    joins = [line for line in lines[: lines.index(items)] if "Join Inner" in line]
    assert len(joins) == 2


def test_brand_ranking_counts_orders_and_products(spark):
    rows = [("a", "x", 1, 10, 4), ("a", "y", 1, 5, 1), ("a", "x", 2, -3, -1), (None, "z", 1, 8, 2), (None, "z", 1, 2, 0)]
    fact = spark.createDataFrame(rows, "brand string, sku string, order_id long, revenue long, margin long")
    money = fact.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("revenue", "margin")})
    got = {r["brand"]: (r["revenue"], r["skus"], r["orders"], r["share"]) for r in marts.brand_ranking(money).collect()}
    assert got == {"a": (12, 2, 2, 0.5455), None: (10, 1, 1, 0.4545)}


def test_brands_of_a_stored_fact_are_summed_before_the_shuffle(spark):
    rows = [("a", "x", 1, 10, 4), ("a", "y", 1, 5, 1), ("a", "x", 2, -3, -1), (None, "z", 1, 8, 2), (None, "z", 1, 2, 0)]
    fact = spark.createDataFrame(rows, "brand string, sku string, order_id long, revenue long, margin long")
    run = Run(spark, "unused")
    run.read_stored_fact(fact.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("revenue", "margin")}))
    ranking = gold.VIEW_BUILDERS["brand_ranking"](run)
    first = plan(ranking).splitlines()[::-1]
    assert next(line for line in first if "Aggregate" in line or "Window" in line).strip(" +-:").startswith("Aggregate")
    assert sorted(map(tuple, ranking.collect()), key=str) == sorted(map(tuple, marts.brand_ranking(run.fact).collect()), key=str)


def test_product_mix_shuffles_purchases_once(spark):
    rows = [(1, "x", "a", "c", 2.0), (1, "y", "b", "c", 6.0), (1, "x", "a", "c", 1.0), (2, "z", None, "d", 5.0)]
    fact = spark.createDataFrame(rows, "customer_id long, sku string, brand string, category string, revenue double")
    mix = mix_features(fact.withColumn("order_date", F.lit("2026-01-05").cast("date")), dt.date(2026, 2, 1))
    assert mix._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, mix.collect())) == [(1, 2, 1, 2, 6 / 9), (2, 1, 1, 1, 1.0)]


@pytest.mark.parametrize("measure", ["revenue", "margin", "margin_ratio"])
def test_a_ranked_breakdown_needs_no_orders(spark, small, measure):
    fact = Run(spark, small).fact
    sums = {r["brand"]: r[measure] for r in reports.sales_measures(fact, ["brand"]).collect()}
    rows = reports.ranked_breakdown(fact.drop("order_id"), "brand", measure).collect()
    assert {r["brand"]: r[measure] for r in rows} == sums
    assert [r["rank"] for r in rows] == list(range(1, len(sums) + 1))
