"""Feature jobs: point-in-time customer features and the training set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesflow.config import DEFAULT, Settings
from salesflow.jobs.context import Run
from salesflow.plans import features as ft
from salesflow.plans.docs import TABLE_DOCS, column_docs
from salesflow.sources.lake import register, stage


def features_at(run: Run, cutoff: dt.date) -> DataFrame:
    """The features at ``cutoff``, computed once in a run."""
    if cutoff not in run.features:
        plan = ft.customer_features(run.stored_fact, run.opportunities, run.visits, run.products, cutoff, run.settings)
        run.features[cutoff] = run.stored(plan, f"features_{cutoff:%Y%m%d}")
    return run.features[cutoff]


def training_frame(run: Run) -> DataFrame:
    """Features at the training cutoff with the 7-day purchase label."""
    s = run.settings
    return ft.training_set(features_at(run, s.train_cutoff), run.stored_fact, s.train_cutoff, s.horizon_days)


def rfm_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recency, frequency and monetary features at the training cutoff."""
    return ft.rfm_features(Run(spark, root, settings).fact, settings.train_cutoff)


def rhythm_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Purchase-rhythm features at the training cutoff."""
    return ft.rhythm_features(Run(spark, root, settings).fact, settings.train_cutoff, settings.recent_days)


def opportunity_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Opportunity counts and win rate at the training cutoff."""
    return ft.opportunity_features(Run(spark, root, settings).opportunities, settings.train_cutoff)


def visit_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Recent visits and visit conversion at the training cutoff."""
    run = Run(spark, root, settings)
    return ft.visit_features(run.visits, settings.train_cutoff, settings.recent_days, settings.visit_order_result)


def mix_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Product-mix breadth and brand concentration at the training cutoff."""
    return ft.mix_features(Run(spark, root, settings).fact, settings.train_cutoff)


def launch_buyer_flag(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Buyers of SKUs launched in the 120 days before the training cutoff."""
    run = Run(spark, root, settings)
    return ft.launch_buyer_flag(run.fact, run.products, settings.train_cutoff, settings.launch_window_days)


def customer_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """All 20 features at the scoring cutoff."""
    return features_at(Run(spark, root, settings), settings.score_cutoff)


def training_set(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Labelled customers at the training cutoff; stored with all features."""
    run = Run(spark, root, settings)
    stored = publish_features(run, training_frame(run), "customer_features_train")
    return stored.select("customer_id", "order_count", "orders_90d", "recency_days", "relative_delay", "label")


def publish_features(run: Run, df: DataFrame, name: str) -> DataFrame:
    staged = stage(run.lake, df, "gold", name, run.run_id)
    return register(staged, TABLE_DOCS.get(name), column_docs(df.columns))


def customer_feature_snapshots(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Store the labelled training snapshot and the scoring snapshot; return the latter."""
    run = Run(spark, root, settings)
    publish_features(run, training_frame(run), "customer_features_train")
    scoring = features_at(run, settings.score_cutoff)
    return publish_features(run, scoring, "customer_features_score").select(*scoring.columns)
