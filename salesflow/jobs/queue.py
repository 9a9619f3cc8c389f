"""Queue jobs: eligibility, the weekly queue, and the table functions on it.

Jobs that need scores take them as a frame with ``customer_id``, ``score``
and ``band``; without one they read the published score table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.config import DEFAULT, Settings
from salesflow.jobs.context import Run
from salesflow.jobs.features import features_at
from salesflow.plans import queue as cq
from salesflow.plans.docs import TABLE_DOCS, column_docs
from salesflow.plans.quality import check_queue as queue_checks
from salesflow.plans.quality import enforce
from salesflow.sources.lake import register, stage


def _scores(run: Run, scores: DataFrame | None) -> DataFrame:
    return scores if scores is not None else run.lake.table("gold", "customer_scores")


def eligible(run: Run, scores: DataFrame | None = None) -> DataFrame:
    return cq.eligible_customers(_scores(run, scores), run.customers, run.assignments, run.sellers)


def ranked(run: Run, scores: DataFrame | None = None) -> DataFrame:
    return cq.rank_queue(eligible(run, scores), run.settings.queue_size)


def queue_frame(run: Run, scores: DataFrame | None = None) -> DataFrame:
    """The weekly queue, planned from scores and the star."""
    s = run.settings
    return cq.call_queue(
        ranked(run, scores),
        run.dim_customer,
        features_at(run, s.score_cutoff),
        run.stored_fact,
        run.dim_product,
        run.stock,
        s.score_cutoff,
        s.idle_days,
    )


def publish_queue(run: Run, scores: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Build, check and replace the queue table; a failed check raises and leaves last week's queue.

    The queue holds its full size, or every eligible customer if there are fewer.
    ``keep`` names columns of the scores that it takes along.
    """
    q = queue_frame(run, scores)
    if keep:
        q = q.join(_scores(run, scores).select("customer_id", *keep), "customer_id").select(*q.columns, *keep)
    staged = stage(run.lake, cq.suggestion_text(q), "gold", "call_queue", run.run_id)
    checked(run, staged.read(), min(run.settings.queue_size, eligible(run, scores).count()))
    columns = [*q.columns, "suggestion"]
    return register(staged, TABLE_DOCS["call_queue"], column_docs(columns)).select(*q.columns)


def checked(run: Run, queue: DataFrame, size: int) -> DataFrame:
    """The stored check report of a queue of ``size`` rows; raises after storing it when a check fails."""
    report = stage(run.lake, queue_checks(queue, size), "gold", "call_queue_checks", run.run_id).read()
    return enforce(report)


def eligible_customers(spark: SparkSession, root: str, scores: DataFrame | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Scored customers with one current, known seller."""
    return eligible(Run(spark, root, settings), scores)


def rank_queue(spark: SparkSession, root: str, scores: DataFrame | None = None,
               settings: Settings = DEFAULT) -> DataFrame:
    """The k best eligible customers, numbered per seller."""
    return ranked(Run(spark, root, settings), scores)


def call_queue(spark: SparkSession, root: str, scores: DataFrame | None = None,
               settings: Settings = DEFAULT) -> DataFrame:
    """The queue rows with profile, reason and suggestion (no write)."""
    return queue_frame(Run(spark, root, settings), scores)


def weekly_call_queue(spark: SparkSession, root: str, scores: DataFrame | None = None,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Build, check and publish the weekly call queue."""
    return publish_queue(Run(spark, root, settings), scores)


def model_call_queue(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The weekly queue from the published scores of the promoted model, with that model's version."""
    return publish_queue(Run(spark, root, settings), keep=("version",))


def check_queue(spark: SparkSession, root: str, scores: DataFrame | None = None,
                settings: Settings = DEFAULT) -> DataFrame:
    """The checks of a queue of full size; raises after reporting a failure."""
    run = Run(spark, root, settings)
    q = stage(run.lake, queue_frame(run, scores), "gold", "call_queue_candidate", run.run_id).read()
    return checked(run, q, settings.queue_size)


def seller_priorities(spark: SparkSession, root: str, scores: DataFrame | None = None,
                      settings: Settings = DEFAULT, n: int = 5) -> DataFrame:
    """The busiest seller's first n calls."""
    run = Run(spark, root, settings)
    q = stage(run.lake, queue_frame(run, scores), "gold", "call_queue_candidate", run.run_id).read()
    top = cq.busiest_seller(q).first()
    if top is None:
        return cq.seller_priorities(q, -1, n)
    return cq.seller_priorities(q, int(top["seller_id"]), n)


def context_frame(run: Run, queue: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    return cq.customer_context(run.dim_customer, _scores(run, scores), features_at(run, run.settings.score_cutoff), queue)


def suggestion_frame(run: Run, queue: DataFrame) -> DataFrame:
    s = run.settings
    return cq.suggest_products(
        queue, run.stored_fact, run.dim_product, run.stock, s.score_cutoff, s.idle_days, s.max_suggestions
    )


def availability_frame(run: Run) -> DataFrame:
    return cq.check_availability(run.dim_product, run.stock)


def customer_context(spark: SparkSession, root: str, scores: DataFrame | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """One context row per surviving customer."""
    run = Run(spark, root, settings)
    return context_frame(run, queue_frame(run, scores), scores)


def suggest_products(spark: SparkSession, root: str, scores: DataFrame | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Up to five replenishment suggestions per queued customer."""
    run = Run(spark, root, settings)
    return suggestion_frame(run, ranked(run, scores))


def check_availability(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each product's discontinued flag and latest stock snapshot."""
    return availability_frame(Run(spark, root, settings))


def latest_stock(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The newest snapshot per SKU."""
    return cq.latest_stock(Run(spark, root, settings).stock)


def preferred_brand(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each customer's top brand by net revenue."""
    return cq.preferred_brand(Run(spark, root, settings).fact)


def replenishment_candidates(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Replenishment candidates of every customer at the scoring date."""
    run = Run(spark, root, settings)
    return cq.replenishment_candidates(
        run.fact, cq.preferred_brand(run.fact), settings.score_cutoff, settings.idle_days
    )


def call_reasons(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The call reason of every featured customer at the scoring date."""
    run = Run(spark, root, settings)
    return cq.call_reasons(features_at(run, settings.score_cutoff))


def queued(run: Run, scores: DataFrame | None = None) -> DataFrame:
    """The queue written once for this run and read back, for the reports on it."""
    return stage(run.lake, queue_frame(run, scores), "gold", "call_queue_candidate", run.run_id).read()


def at_risk(run: Run) -> DataFrame:
    from salesflow.plans.marts import at_risk_customers

    return at_risk_customers(run.dim_customer, run.settings.idle_days)
