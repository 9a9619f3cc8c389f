"""Exact, distributed evaluation of scores against binary labels.

ROC AUC is the Mann-Whitney statistic: for each distinct score, positives
times the negatives scoring lower, plus half the tied pairs. Scores are
grouped first, so the running count runs over distinct scores only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.ranking import (
    with_global_position,
    with_group_position,
    with_group_running_total,
)


def _score_counts(df: DataFrame, groups: Sequence[str], score: str, label: str) -> DataFrame:
    return (
        df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
        .groupBy(*groups, score)
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("_pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("_neg"),
        )
    )


def grouped_roc_auc(
    df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label"
) -> DataFrame:
    """One row per group: positives, negatives and exact AUC (NULL for one class)."""
    counts = _score_counts(df, groups, score, label)
    run = with_group_running_total(
        counts, groups, [F.col(score).asc()], "_neg", "_neg_upto"
    )
    pairs = run.groupBy(*groups).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(
            F.col("_pos").cast("double") * (F.col("_neg_upto") - F.col("_neg")).cast("double")
            + 0.5 * F.col("_pos").cast("double") * F.col("_neg").cast("double")
        ).alias("_wins"),
    )
    return pairs.select(
        *groups,
        F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("auc"),
    )


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: positives, negatives, AUC; an empty input still gives the row."""
    g = df.withColumn("_all", F.lit(0))
    per = grouped_roc_auc(g, ["_all"], score, label)
    one = df.sparkSession.range(1).select(F.lit(0).alias("_all"))
    return one.join(per, "_all", "left").select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.col("auc"),
    )


def lift_at_k(
    df: DataFrame, k: int, score: str = "score", label: str = "label", id_col: str = "customer_id"
) -> DataFrame:
    """Base rate, buyers among the k best scores (ties by id), and their lift.

    The top k is a ``TakeOrderedAndProject``: each task keeps its own k best
    and one task merges them, so the work is bounded by k per task.
    """
    top = df.orderBy(F.col(score).desc(), F.col(id_col).asc()).limit(k)
    hits = top.agg(
        F.coalesce(F.sum(F.col(label)), F.lit(0)).cast("bigint").alias("hits"),
        F.count(F.lit(1)).alias("_taken"),
    )
    base = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.col(label)), F.lit(0)).cast("bigint").alias("positives"),
    )
    return (
        base.crossJoin(hits)
        .withColumn("base_rate", F.try_divide(F.col("positives").cast("double"), F.col("rows")))
        .withColumn("top_rate", F.try_divide(F.col("hits").cast("double"), F.col("_taken")))
        .withColumn(
            "lift",
            F.when(F.col("base_rate") > 0, F.col("top_rate") / F.col("base_rate")),
        )
        .select("rows", "positives", "base_rate", "hits", "top_rate", "lift")
    )


def score_bands(
    df: DataFrame,
    band_names: Sequence[str],
    score: str = "score",
    id_col: str = "customer_id",
    band: str = "band",
) -> DataFrame:
    """Quartile band by score rank: ``max(1, ceil(4 (rank - 1) / (n - 1)))``, 1 when n = 1.

    This equals quantile cuts over first-occurrence ranks; ties in score are
    broken by id. The rank is computed without a single-partition window.
    """
    q = len(band_names)
    ranked = with_global_position(df, [F.col(score).asc(), F.col(id_col).asc()], "_rank")
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    b = F.when(F.col("_n") <= 1, F.lit(1)).otherwise(
        F.greatest(
            F.lit(1),
            F.ceil(F.lit(q) * (F.col("_rank") - 1) / (F.col("_n") - 1)).cast("int"),
        )
    )
    names = F.array(*[F.lit(x) for x in band_names])
    return (
        ranked.crossJoin(n)
        .withColumn(band, F.element_at(names, b.cast("int")))
        .drop("_rank", "_n")
    )


def stratified_split(
    df: DataFrame,
    label: str = "label",
    id_col: str = "customer_id",
    test_fraction: float = 0.25,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Add ``is_holdout`` and ``fold`` so that each label keeps its share.

    Rows are ordered inside each label by a seeded hash of the id, so the
    assignment depends only on the seed and the ids. The first
    ``round(test_fraction * n)`` of each label are the holdout, and folds
    deal rows out in turn.
    """
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")))
    ranked = with_group_position(
        df.withColumn("_h", h), [label], [F.col("_h").asc(), F.col(id_col).asc()], "_r"
    )
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(F.col(label).alias("_lab"), "_n")
    out = ranked.join(sizes, ranked[label].eqNullSafe(sizes["_lab"])).drop("_lab")
    holdout_n = F.round(F.col("_n") * F.lit(test_fraction), 0)
    return (
        out.withColumn("is_holdout", (F.col("_r") - 1) < holdout_n)
        .withColumn("fold", ((F.col("_r") - 1) % folds).cast("int"))
        .drop("_h", "_r", "_n")
    )
