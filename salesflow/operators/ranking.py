"""Global positions and running totals without a single-partition window.

An unpartitioned ``Window.orderBy`` moves every row into one task. Here the
rows are range-partitioned on the ordering instead, numbered inside each
sorted partition, and shifted by the totals of the earlier partitions. The
table of those totals has one row per partition, so its broadcast is bounded
by the partition count, not by the data.

The ordering must be total (end it with a unique key) for positions to be
reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.sources.lake import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record index in its low 33 bits.


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _tag(df: DataFrame, order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition and sort, then tag each row with (partition, local index).

    The tagged rows are read twice (for the partition totals and for the
    rows themselves), so they are checkpointed once: a recomputation could
    otherwise sample other range bounds, for instance when the input holds
    floating-point sums whose last bits depend on the order of addition.
    A reliable checkpoint also survives the loss of an executor.
    """
    n = _partitions(df, num_partitions)
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = (
        ranged.withColumn("_mid", mid)
        .withColumn("_part", F.shiftrightunsigned(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    return tagged.checkpoint(eager=True)


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, … following ``order`` over the whole frame."""
    tagged = _tag(df, order, num_partitions)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_before") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_before")
    )


def with_running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    name: str = "running_total",
    position: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to and including this one.

    With ``position`` the global 1-based position is added as well.
    """
    tagged = _tag(df, order, num_partitions)
    totals = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before_n"),
        F.sum("_s").over(w).alias("_before_s"),
    )
    local = Window.partitionBy("_part").orderBy("_local").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = tagged.withColumn("_local_sum", F.sum(value).over(local)).join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, F.col("_local_sum") + F.coalesce(F.col("_before_s"), F.lit(0)))
    if position:
        out = out.withColumn(position, (F.col("_before_n") + F.col("_local") + 1).cast("bigint"))
    return out.drop("_part", "_local", "_local_sum", "_before_n", "_before_s")


def with_group_position(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """1-based position inside each group, without sending a group to one task.

    Rows are ordered by the group keys and then ``order``; each group's
    start is subtracted from the global position.
    """
    keyed = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    pos = with_global_position(df, keyed, "_gpos", num_partitions)
    starts = pos.groupBy(*groups).agg(F.min("_gpos").alias("_gstart"))
    starts = starts.select(
        *[F.col(g).alias(f"_key{i}") for i, g in enumerate(groups)], "_gstart"
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_key{i}")) for i, g in enumerate(groups)]
    return (
        pos.join(starts, cond)
        .drop(*[f"_key{i}" for i in range(len(groups))])
        .withColumn(name, (F.col("_gpos") - F.col("_gstart") + 1).cast("bigint"))
        .drop("_gpos", "_gstart")
    )


def with_group_running_total(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` inside each group, distributed as above."""
    keyed = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    run = with_running_total(df, keyed, value, "_grun", "_gp", num_partitions)
    base = run.groupBy(*groups).agg(
        F.min_by(F.col("_grun") - F.col(value), F.col("_gp")).alias("_gbase")
    )
    base = base.select(*[F.col(g).alias(f"_key{i}") for i, g in enumerate(groups)], "_gbase")
    cond = [F.col(g).eqNullSafe(F.col(f"_key{i}")) for i, g in enumerate(groups)]
    return (
        run.join(base, cond)
        .drop(*[f"_key{i}" for i in range(len(groups))])
        .withColumn(name, F.col("_grun") - F.col("_gbase"))
        .drop("_grun", "_gbase", "_gp")
    )
