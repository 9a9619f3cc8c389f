"""Buckets of rows that follow an order, for jobs that need neighbours or running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_range_bucket(df: DataFrame, key: str, name: str = "bucket", buckets: int | None = None) -> DataFrame:
    """Add ``name``: rows of a higher bucket have higher keys, equal keys share one.

    The bounds are quantiles of the key column alone, so no row's other columns
    are read or computed twice. Missing keys are in bucket 0.
    """
    n = buckets or bucket_count(df)
    shares = [k / n for k in range(1, n)]
    bounds = df.agg(F.percentile_approx(key, F.array(*map(F.lit, shares)), F.lit(100 * n))).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    held = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<bigint>")
    return df.withColumn(name, F.coalesce(F.size(F.filter(held, lambda b: b < F.col(key))), F.lit(0)))
