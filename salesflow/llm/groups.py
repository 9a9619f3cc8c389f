"""Connected groups of linked rows, and a small filter that thins a table before a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import written

#: Bits of the filter; its broadcast table has one 64-bit row for every 64 of them.
FILTER_BITS = 1 << 22


def connected(links: DataFrame) -> DataFrame:
    """Groups of the graph of links (a, b): id, root, where root is the group's smallest id.

    Each turn hangs every node's larger neighbours on its smallest one, then its
    smaller ones too, until only stars are left. A turn's links are written, so the
    plan stays short. Nodes without a link have no row.
    """
    edges = written(_turned(links.select("a", "b")), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _turned(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").select("b", "least").unionByName(low.select(F.col("a").alias("b"), "least"))
        edges = written(_turned(small.select(F.col("b").alias("a"), F.col("least").alias("b"))), "links")
        row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if row == state:
            break
        state = row
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(roots)


def _turned(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller id, each once."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def thinned(df: DataFrame, key: Column, keys: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the single column of ``keys``; few others pass.

    The keys' hashes are marked in a bitmap of fixed size, the only thing that is
    broadcast, so most rows that find no partner never reach the shuffle of a join.
    """
    mark = F.pmod(F.xxhash64(F.col(keys.columns[0])), F.lit(bits))
    bitmap = keys.select(mark.alias("_m")).groupBy(F.shiftright("_m", 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_m").bitwiseAND(F.lit(63)).cast("int"))).alias("_bits")
    )
    own = F.pmod(F.xxhash64(key), F.lit(bits))
    found = df.withColumn("_m", own).join(F.broadcast(bitmap), F.shiftright(F.col("_m"), 6) == F.col("_word"))
    marked = F.call_function("shiftright", F.col("_bits"), F.col("_m").bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1)) == 1
    return found.where(marked).drop("_m", "_word", "_bits")
