"""Jobs for the reports that explain the past year or look ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.config import DEFAULT, Settings
from salesflow.jobs.context import Run
from salesflow.jobs.features import features_at
from salesflow.plans import analysis, cross_sell
from salesflow.plans.features import FEATURES
from salesflow.plans.queue import latest_stock


def margin_bridge(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each brand's margin of the calendar's last twelve months against the twelve before."""
    end = settings.calendar_end + dt.timedelta(days=1)
    return analysis.margin_bridge(Run(spark, root, settings).fact, end.replace(year=end.year - 1))


def cash_forecast(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Cash of the 30 days after the end of the calendar."""
    run = Run(spark, root, settings)
    return analysis.cash_forecast(run.payments, run.orders, settings.calendar_end)


def portfolio_coverage(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Buyers among the customers of each seller's portfolio, by month."""
    run = Run(spark, root, settings)
    per_day = run.fact.groupBy("customer_id", "order_date").agg(F.sum("revenue").alias("revenue"))
    return analysis.portfolio_coverage(run.assignments, run.sellers, run.customers, run.stored(per_day, "customer_days"))


def feature_drift(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """How far the customers to be scored have moved from those the model was trained on."""
    run = Run(spark, root, settings)
    return analysis.feature_drift(features_at(run, settings.train_cutoff), features_at(run, settings.score_cutoff), FEATURES)


def cross_sell_suggestions(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Products that each customer never bought but customers with similar purchases do."""
    run = Run(spark, root, settings)
    purchases = run.stored(run.fact.where(~F.col("is_return")).select("customer_id", "sku").distinct(), "purchases")
    likeness = run.stored(cross_sell.product_likeness(purchases), "product_likeness")
    return cross_sell.cross_sell_suggestions(purchases, likeness, run.dim_product, latest_stock(run.stock), settings.max_suggestions)
