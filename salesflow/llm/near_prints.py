"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Two fingerprints that differ in at most four bits agree in all but four of any blocks
the 64 bits are cut into. Each fingerprint therefore gets a key for every choice of
agreeing blocks, keys are joined, and the bits of each pair are counted.

Where very many fingerprints share a key, no pairs are made. Two fingerprints at most
four bits apart have one between them that is at most two bits from both, and all those
within two bits of it belong together. So every crowded fingerprint goes to all values
within two bits, and those that meet are linked to the smallest one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.groups import connected
from salesflow.llm.storage import written

WORDS = 4
MOST_BITS = 4
SEED = 42
#: Shingles hashed at a time, which bounds the memory a very long text takes.
_STEP = 1 << 16
#: Fingerprints under one key beyond which they are linked through the values between them.
CROWD = 256
#: Copies of one fingerprint beyond which its documents are joined apart from the others.
HEAVY = 1000


def simhash(text: bytes | None) -> int:
    """The majority of the bits of all hashes of ``WORDS`` words in a row; 0 without words.

    Only A-Z are lowered, and words end at ASCII white space. A shorter text is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, count = b" ".join(words), max(len(words) - WORDS + 1, 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:count]
    ends, ones = ends[-count:], np.zeros(64, np.int64)
    for k in range(0, count, _STEP):
        cuts = zip(starts[k : k + _STEP].tolist(), ends[k : k + _STEP].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes())


def fingerprint(text: Column | str) -> Column:
    """The SimHash of each text as a signed long."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        held = texts.cast(pa.large_binary())
        return pa.array(np.array([simhash(t.as_py()) for t in held], np.uint64).view(np.int64))

    return hashed(text)


def block_count(rows: int) -> int:
    """The fewest blocks whose keys are long enough to part ``rows`` unlike fingerprints."""
    blocks = MOST_BITS + 2
    while blocks < 16 and rows > 8 << (64 * (blocks - MOST_BITS) // blocks):
        blocks += 1
    return blocks


def _keys(value: Column, blocks: int) -> Column:
    """A struct (choice, bits) for each choice of blocks that may agree."""
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    choices = [sum(kept) for kept in combinations(masks, blocks - MOST_BITS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    return F.array(*[
        F.struct(F.lit(k).alias("choice"), value.bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for k, m in enumerate(signed)
    ])


def _between(crowded: DataFrame) -> DataFrame:
    """Links (a, b) among fingerprints that have a common value within two bits."""
    bit = lambda k: F.when(F.col(k) < 64, F.call_function("shiftleft", F.lit(1).cast("long"), F.col(k))).otherwise(F.lit(0).cast("long"))
    flipped = (
        crowded.select("*", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i"))
        .select("*", F.explode(F.sequence("i", F.lit(64))).alias("j"))
        .where("i < j or i = 64")
        .select("node", F.col("value").bitwiseXOR(bit("i")).bitwiseXOR(bit("j")).alias("middle"))
    )
    met = flipped.groupBy("middle").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    return met.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a < b").distinct()


def close_links(prints: DataFrame, blocks: int) -> DataFrame:
    """Links (a, b) that join all nodes whose values differ in at most ``MOST_BITS`` bits.

    ``prints`` has one row (value, node) for each value. Apart from crowded keys, every
    close pair is a link.
    """
    keyed = prints.select("value", "node", F.explode(_keys(F.col("value"), blocks)).alias("k")).select("value", "node", "k.*")
    key = ["choice", "bits"]
    crowds = written(keyed.groupBy(*key).count().where(F.col("count") > CROWD).select(*key), "crowds")
    calm = keyed.join(crowds, key, "left_anti")
    other = calm.select(*key, F.col("value").alias("value_b"), F.col("node").alias("b"))
    apart = F.bit_count(F.col("value").bitwiseXOR(F.col("value_b")))
    pairs = calm.join(other, key).where((F.col("value") < F.col("value_b")) & (apart <= MOST_BITS))
    crowded = keyed.join(crowds, key, "left_semi").select("value", "node").distinct()
    return pairs.select(F.col("node").alias("a"), "b").distinct().unionByName(_between(crowded))


def near_prints(docs: DataFrame) -> DataFrame:
    """Each row's fingerprint (a signed long) and its component's smallest doc_id.

    Missing and empty texts have fingerprint 0 and are linked like any other. Rows without
    a doc_id link nothing and have no component. Texts whose smallest doc_id is the same
    are one document. Columns: doc_id, fingerprint, component_id; others are left out.
    """
    marked = written(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    known = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    known = written(known, "known-fingerprints")
    links = close_links(known.select(F.col("fingerprint").alias("value"), "node"), block_count(known.count()))
    groups = connected(links)
    named = written(
        known.join(groups, F.col("node") == F.col("id"), "left")
        .select("fingerprint", "copies", F.coalesce("root", "node").alias("component_id")),
        "components",
    )
    # A fingerprint with many copies would send all of them to one task of a join by fingerprint.
    heavy = named.where(F.col("copies") > HEAVY).select("fingerprint", F.col("component_id").alias("heavy_id"))
    first = marked.join(heavy, "fingerprint", "left")
    rest = first.where("heavy_id is null").join(named.where(F.col("copies") <= HEAVY), "fingerprint", "left")
    ids = rest.select("doc_id", "fingerprint", "component_id").unionByName(
        first.where("heavy_id is not null").select("doc_id", "fingerprint", F.col("heavy_id").alias("component_id"))
    )
    return ids.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
