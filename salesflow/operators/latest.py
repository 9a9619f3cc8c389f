"""First row per key, and keep-oldest deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``.

    ``row_number() = 1`` is planned as a window group limit, which keeps only
    each map task's leading row per key before the shuffle, so a hot key
    does not ship all its rows to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_keep_oldest(
    df: DataFrame,
    key: str,
    date_col: str,
    id_col: str,
    others_col: str = "duplicate_ids",
) -> DataFrame:
    """Keep one row per ``key``: earliest ``date_col`` (NULL first), then lowest ``id_col``.

    The survivor lists the group's other ids, ascending (empty when none).
    All NULL keys form one group. The survivor is found by a grouped ``min``
    over a struct, which Spark combines map-side, so a large group costs one
    partial row per task before the shuffle.
    """
    pick = F.struct(
        F.col(date_col).isNotNull().alias("has_date"),
        F.col(date_col).alias("d"),
        F.col(id_col).alias("i"),
    )
    groups = df.groupBy(key).agg(
        F.min(pick).alias("_first"), F.collect_list(id_col).alias("_ids")
    )
    survivors = groups.select(
        F.col("_first.i").alias("_survivor"),
        F.array_sort(F.array_remove(F.col("_ids"), F.col("_first.i"))).alias(others_col),
    )
    return df.join(survivors, df[id_col] == survivors["_survivor"], "inner").drop("_survivor")
