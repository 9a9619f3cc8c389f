"""Document fingerprints that keep a fixed share of all word shingles.

A shingle is five neighbouring words. Its hash is kept if it lies below a fixed
share of the hash range, so the choice doesn't depend on the document: sketches of
parts merge into the sketch of the whole, and the part of a short document that
stands in a very long one can be estimated from the two sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.ordering import bucket_count, with_range_bucket

WORDS = 5
SHARE = 1 / 8
_POSITIVE = (1 << 63) - 1


def with_sketch(docs: DataFrame, text: str, name: str, share: float = SHARE, words: int = WORDS) -> DataFrame:
    """Add ``name``: the sorted distinct hashes of ``text`` that lie below ``share``.

    A text of fewer words is one shingle. One that keeps none has its smallest
    hash instead, and a text without words (or a missing one) has no hashes.
    """
    split = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")
    hashed = docs.withColumn("_words", F.transform(split, lambda w: F.xxhash64(w)))
    last = F.greatest(F.size("_words") - words, F.lit(0))
    shingles = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(words)]).bitwiseAND(F.lit(_POSITIVE)),
    )
    limit = F.lit(int(share * _POSITIVE))
    all_hashes = hashed.withColumn("_all", F.when(F.size("_words") > 0, shingles).otherwise(F.array().cast("array<bigint>")))
    few = all_hashes.withColumn("_few", F.array_sort(F.array_distinct(F.filter("_all", lambda h: h < limit))))
    least = F.when(F.size("_all") > 0, F.array(F.array_min("_all"))).otherwise(F.col("_few"))
    return few.withColumn(name, F.when(F.size("_few") > 0, F.col("_few")).otherwise(least)).drop("_words", "_all", "_few")


def merged(sketches: Column) -> Column:
    """Aggregate: the sketch of all texts of a group together."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(sketches))))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller sketch that stands in the other, 0 to 1; two empty ones are alike."""
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(smaller > 0, shared / smaller).otherwise((F.size(a) == F.size(b)).cast("double"))


def as_text(sketch: Column) -> Column:
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.hex(h)), ","))


def with_next(docs: DataFrame, key: str, tie: str, values: list[str]) -> DataFrame:
    """Add ``next_<value>`` from the row with the next lower ``key``; the last row takes the first's.

    Rows are sorted in buckets of neighbouring keys. The first row of each bucket
    is also sent to the bucket before it, so no order over all rows is needed.
    """
    spread = with_range_bucket(docs.withColumn("_key", F.coalesce(key, F.lit(-(1 << 63)))), "_key", "_bucket", 4 * bucket_count(docs))
    tops = sorted(
        spread.groupBy("_bucket").agg(F.max(F.struct("_key", tie)).alias("top")).collect(), key=lambda r: r["_bucket"]
    )  # a row for each bucket
    hosts = [r["_bucket"] for r in tops[1:] + tops[:1]]
    guests = docs.sparkSession.createDataFrame(
        [(r["top"][0], r["top"][1], host) for r, host in zip(tops, hosts)], "_key long, _tie long, _host int"
    )
    sent = spread.join(F.broadcast(guests), (spread["_key"] == guests["_key"]) & (spread[tie] == guests["_tie"]), "left").drop(
        guests["_key"], guests["_tie"]
    )
    own, guest = F.struct(F.col("_bucket").alias("at"), F.lit(False).alias("guest")), F.struct(F.col("_host").alias("at"), F.lit(True).alias("guest"))
    rows = sent.withColumn("_to", F.explode(F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    order = Window.partitionBy("_to.at").orderBy("_to.guest", F.desc("_key"), F.desc(tie))
    rows = rows.withColumns({f"next_{v}": F.lead(v).over(order) for v in values})
    return rows.where(~F.col("_to.guest")).drop("_key", "_bucket", "_host", "_to")


def compare_with_edits(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """How a fingerprint holds up when the second half of a text changes.

    Each text (a missing one is empty) loses its last half of characters to the
    start of the next document by falling doc_id; repeated ids follow their texts'
    hashes. Returns doc_id, text, edited, sketch, edited_sketch and the containment
    of the sketch in the edited text's (near_edited) and the next one's (near_next).
    """
    text = F.coalesce("text", F.lit(""))
    own = with_sketch(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie")), "text", "sketch", share)
    pairs = with_next(own, "doc_id", "tie", ["text", "sketch"])
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.char_length("text") - half), F.substring(F.col("next_text"), F.lit(1), half)
    )
    pairs = with_sketch(pairs.withColumn("edited", edited), "edited", "edited_sketch", share)
    return pairs.select(
        "doc_id", "text", "edited", "sketch", "edited_sketch",
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
