"""Documents whose word shingles overlap: every link of a Jaccard similarity join, summed up by document.

MinHash values propose groups of documents that may be linked. Inside a group all
pairs are compared a few values at a time, and a pair is dropped as soon as the
chance that it reaches the threshold, given the matches so far, is below a
tolerance. The rest are verified on their whole shingle sets. Pairs never leave the
task that compares them: it returns a row for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.groups import connected, thinned
from salesflow.llm.shingles import minhashes, mixed, parts, shingle_hashes
from salesflow.llm.storage import written

THRESHOLD = 0.8
BANDS, ROWS = 25, 5
STEP = 25
TOLERANCE = 1e-6
BLOCK = 512


@lru_cache(maxsize=8)
def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE, values: int = BANDS * ROWS, step: int = STEP) -> list[int]:
    """For each number of compared values, the matches below which a pair is dropped.

    With a uniform prior the similarity after m matches among n values follows a
    beta distribution; its part above the threshold is summed on a fine grid.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(step, values + 1, step):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() / weight.sum() >= tolerance:
                break
        out.append(m)
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in parts(batch.column("text")):
            ids = batch.column("doc_id").slice(at, len(texts))
            at += len(texts)
            hashes, counts = shingle_hashes(texts)
            values = minhashes(hashes, counts, BANDS * ROWS)
            ends = np.cumsum(counts)
            same = []
            for a, b in zip(ends - counts, ends):
                own = np.unique(hashes[a:b])
                sums = (mixed(own).sum(dtype=np.uint64), mixed(own ^ np.uint64(len(own))).sum(dtype=np.uint64))
                same.append(np.array(sums, np.uint64).tobytes())
            bands = mixed(values.reshape(len(values), BANDS, ROWS).astype(np.uint64) + np.arange(1, ROWS + 1, dtype=np.uint64) * np.uint64(1 << 33))
            keys = mixed(bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            some = pa.array(counts > 0)
            columns = [
                ids, pa.array(same, pa.binary()), pa.array([v.tobytes() for v in values], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "same", "minhash", "bands"]).filter(some)


def linked(left: list[np.ndarray], right: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of documents reach the threshold; rows of ``a`` and ``b`` are MinHash values."""
    alive, matches, at = None, None, 0
    for least in least_matches(threshold):
        span = slice(at, at + STEP)
        if alive is None:
            matches = np.zeros((len(a), len(b)), np.int16)
            for k in range(at, at + STEP):
                matches += a[:, k, None] == b[None, :, k]
            alive = np.argwhere(matches >= least)
            matches = matches[alive[:, 0], alive[:, 1]]
        else:
            matches = matches + (a[alive[:, 0], span] == b[alive[:, 1], span]).sum(axis=1)
            kept = matches >= least
            alive, matches = alive[kept], matches[kept]
        at += STEP
    out = np.zeros((len(a), len(b)), bool)
    if len(alive):
        rows, cols = np.unique(alive[:, 0]), np.unique(alive[:, 1])
        shared = overlaps([left[i] for i in rows], [right[j] for j in cols])
        sizes = np.add.outer([len(left[i]) for i in rows], [len(right[j]) for j in cols])
        alike = np.zeros_like(out)
        alike[np.ix_(rows, cols)] = shared >= threshold * (sizes - shared) - 1e-9
        out[alive[:, 0], alive[:, 1]] = alike[alive[:, 0], alive[:, 1]]
    return out


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the common parts of all pairs of sets, from products of slabs of their incidence."""
    if len(left) * len(right) <= 4:
        return np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in right] for x in left], np.float64)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)))
    for at in range(0, len(shared), 8192):
        slab = shared[at : at + 8192]
        sides = []
        for sets in (left, right):
            table = np.zeros((len(sets), len(slab)), np.float32)
            for k, own in enumerate(sets):
                place = np.minimum(np.searchsorted(slab, own), len(slab) - 1)
                table[k, place[slab[place] == own]] = 1
            sides.append(table)
        out += sides[0] @ sides[1].T
    return out


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("root", "low", "high", "block", "id", "copies", "minhash", "shingles")))

    for (_, low, high), group in groupby(rows(), key=lambda r: r[:3]):
        members = list(group)
        sides = [[m for m in members if m[3] == x] for x in (low, high)]
        sets = [[np.frombuffer(m[7], np.uint64) for m in side] for side in sides]
        values = [np.array([np.frombuffer(m[6], np.uint32) for m in side]).reshape(len(side), BANDS * ROWS) for side in sides]
        found = linked(sets[0], sets[1], values[0], values[1], threshold)
        ids = [np.array([m[4] for m in side], np.int64) for side in sides]
        copies = [np.array([m[5] for m in side], np.int64) for side in sides]
        if low == high:
            np.fill_diagonal(found, False)
        far = np.iinfo(np.int64).max
        root = [x.copy() for x in ids]
        while True:  # the smallest id within reach, by links inside this block
            a = np.minimum(root[0], np.where(found, root[1][None, :], far).min(axis=1, initial=far))
            b = np.minimum(root[1], np.where(found, a[:, None], far).min(axis=0, initial=far))
            if low == high:
                a = b = np.minimum(a, b)
            if (a == root[0]).all() and (b == root[1]).all():
                break
            root = [a, b]
        links = [(found * copies[1][None, :]).sum(axis=1), (found * copies[0][:, None]).sum(axis=0)]
        for k in range(1 if low == high else 2):
            some = links[k] > 0
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[k][some]), pa.array(root[k][some]), pa.array(links[k][some])], ["id", "root", "links"])


def near_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of each document and its links: doc_id, class_id, n_links.

    Two documents are linked if their sets of five-word shingles (lower case) have a
    Jaccard similarity of ``threshold`` or more. ``class_id`` is the smallest doc_id
    that links lead to, and ``n_links`` counts the other rows linked to this one,
    copies included. A text without words is linked to nothing and is its own
    class; so is a row without a doc_id, whose class is missing. Rows that share a
    doc_id share a class and count as one each.
    """
    texts = docs.select("doc_id", F.lower("text").alias("text")).where("doc_id is not null and text is not null")
    sketches = written(texts.mapInArrow(_sketched, "doc_id long, same binary, minhash binary, bands array<long>"), "sketches")
    classes = sketches.groupBy("same").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    member = written(sketches.select("doc_id", "same").join(classes, "same").select("doc_id", "id", "copies"), "classes")
    heads = member.where("doc_id = id").select("id", "copies").distinct()
    one = sketches.join(heads, F.col("doc_id") == F.col("id")).dropDuplicates(["id"]).drop("doc_id", "same")
    one = written(one, "heads")
    keys = one.select("id", F.explode("bands").alias("key"))
    leads = keys.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).where("lead < last")
    groups = written(connected(keys.join(leads, "key").select(F.col("id").alias("a"), F.col("lead").alias("b"))), "groups")
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = groups.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for some in parts(batch.column("text")):
                hashes, counts = shingle_hashes(some)
                ends = np.cumsum(counts)
                packed = [np.unique(hashes[a:b]).tobytes() for a, b in zip(ends - counts, ends)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(some)), pa.array(packed, pa.binary())], ["id", "shingles"])
                at += len(some)

    shingles = thinned(texts, F.col("doc_id"), groups.select("id")).mapInArrow(sets, "id long, shingles binary")
    full = dealt.join(one.drop("bands"), "id").join(shingles.dropDuplicates(["id"]), "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = full.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    together = pairs.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high")
    compared = written(
        together.select("root", "low", "high", "block", "id", "copies", "minhash", "shingles").mapInArrow(
            lambda batches: _compare(batches, threshold), "id long, root long, links long"
        ),
        "links",
    )
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = member.join(links, "id", "left").join(roots, "id", "left")
    by_id = found.groupBy("doc_id").agg(
        F.min(F.coalesce("root", "id")).alias("class_id"), F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return docs.select("doc_id").join(by_id, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
