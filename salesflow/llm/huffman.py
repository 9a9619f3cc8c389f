"""Token ids on disk as canonical Huffman codes of limited length.

One code serves the whole corpus: its lengths come from the global counts of the
ids. A written corpus is two Parquet tables. ``codes`` has the code length of each
id. ``blocks`` has rows that decode alone, each with the bits of whole documents
in ascending key order and a checkpoint (a bit offset) at every 256th id, from
which decoding runs on many places of a block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.ordering import with_range_bucket

STEP = 256
BLOCK_IDS = 1 << 18
MAX_BITS = 18
BLOCKS = (
    "file int, first long, keys array<long>, counts array<long>, marks binary, bits binary"
)


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit in codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, row, packed = [], weights, np.zeros(len(weights), bool)
    for _ in range(max_bits):
        levels.append(packed)
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        row = np.concatenate([weights, pairs])
        at = np.argsort(row, kind="stable")
        row, packed = row[at], at >= len(weights)
    take = 2 * (len(weights) - 1)
    for packed in reversed(levels):
        packages = int(packed[:take].sum())
        lengths[order[: take - packages]] += 1
        take = 2 * packages
    return lengths


@dataclass
class Code:
    """The canonical code of given lengths: shorter codes first, then smaller ids."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        used = np.flatnonzero(self.lengths)
        order = used[np.lexsort((used, self.lengths[used]))]
        sizes = self.lengths[order].astype(np.int64)
        self.width = int(sizes.max(initial=1))
        spans = np.int64(1) << (self.width - sizes)
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = (starts >> (self.width - sizes)).astype(np.uint64)
        #: For each run of ``width`` bits: the id it starts with and that code's length.
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[: spans.sum()] = np.repeat(order << 5 | sizes, spans)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of consecutive documents, each from a whole byte on.

        Returns the bits, each document's first byte (and the end), and the bit
        offsets of its checkpoints from there, document after document.
        """
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        firsts = np.concatenate([[0], np.cumsum(counts)])
        n_bits = ends[firsts[1:]] - ends[firsts[:-1]]
        starts = np.concatenate([[0], np.cumsum((n_bits + 7) // 8)])
        within = ends[:-1] - np.repeat(ends[firsts[:-1]], counts)
        at = within + np.repeat(starts[:-1] * 8, counts)
        marks = within[(np.arange(len(ids)) - np.repeat(firsts[:-1], counts)) % STEP == 0]
        out = np.zeros(int(starts[-1]) // 8 + 2, np.uint64)
        if len(ids):
            word, shift = at >> 6, (at & 63).astype(np.uint64)
            left = self.codes[ids] << (64 - sizes).astype(np.uint64)
            heads = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[heads]] = np.bitwise_or.reduceat(left >> shift, heads)
            over = np.flatnonzero((at & 63) + sizes > 64)
            out[word[over] + 1] |= left[over] << (np.uint64(64) - shift[over])
        return out.astype(">u8").tobytes()[: int(starts[-1])], starts, marks

    def decode(self, bits: bytes, marks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of a block, from all its checkpoints side by side."""
        lanes = (counts + STEP - 1) // STEP
        within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        sizes = np.minimum(np.repeat(counts, lanes) - within * STEP, STEP)
        to = np.repeat(np.cumsum(counts) - counts, lanes) + within * STEP
        order = np.argsort(-sizes, kind="stable")
        to, at, left = to[order], marks[order].astype(np.int64), -sizes[order]
        raw = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out, mask = np.zeros(int(counts.sum()), np.uint32), (1 << self.width) - 1
        for k in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(left, -k))
            to, at = to[:n], at[:n]
            found = self.table[(windows[at >> 3] >> (32 - self.width - (at & 7))) & mask]
            out[to + k] = found >> 5
            at = at + (found & 31)
        return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        ids = np.frombuffer(b"".join(x for x in batch.column(0).to_pylist() if x), "<u2")
        more = np.bincount(ids, minlength=len(total))
        more[: len(total)] += total
        total = more
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about BLOCK_IDS ids each, so that work arrays stay small."""
    group = np.cumsum([len(x) // 2 if x else 0 for x in batch.column("ids").to_pylist()]) // BLOCK_IDS
    cuts = [0, *np.flatnonzero(np.diff(group)) + 1, batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def global_lengths(encoded: DataFrame, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code lengths from the counts of all ids; the driver gets one row for each id in use."""
    parts = encoded.select("ids").mapInArrow(_counted, "id long, n long")
    rows = parts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = rows["id"].to_numpy(), rows["n"].to_numpy()
    counts = np.zeros(int(ids.max(initial=-1)) + 1, np.int64)
    counts[ids] = n
    return code_lengths(counts, max_bits)


def write_ids(encoded: DataFrame, path: str, max_bits: int = MAX_BITS) -> None:
    """Write rows (doc_id, ids, tie) as a Huffman-coded corpus below ``path``.

    ``ids`` holds packed little-endian 16-bit ids and is read twice, so it should
    be a stored table. Documents are written in ascending doc_id order, missing ids
    first; ``tie`` orders rows that share one. A document without ids keeps its place.
    """
    spark = encoded.sparkSession
    lengths = global_lengths(encoded, max_bits)
    spark.createDataFrame([(bytes(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in (some for whole in batches for some in _slices(whole)):
            packed = [x or b"" for x in batch.column("ids").to_pylist()]
            counts = np.array([len(x) // 2 for x in packed], np.int64)
            bits, starts, marks = code.encode(np.frombuffer(b"".join(packed), "<u2"), counts)
            cuts = np.cumsum((counts + STEP - 1) // STEP)[:-1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("tie"), batch.column("bucket"), pa.array(counts),
                    pa.array([m.astype("<i8").tobytes() for m in np.split(marks, cuts)][: len(packed)], pa.binary()),
                    pa.array([bits[a:b] for a, b in zip(starts, starts[1:])], pa.binary()),
                ],
                ["doc_id", "tie", "bucket", "n", "marks", "bits"],
            )

    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, first, held, size = None, 0, [], 0

        def block() -> pa.RecordBatch:
            keys, counts, marks, bits = zip(*held)
            before = np.cumsum([0, *map(len, bits)])[:-1] * 8
            moved = b"".join((np.frombuffer(m, "<i8") + b).tobytes() for m, b in zip(marks, before))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([file], pa.int32()), pa.array([first]), pa.array([list(keys)], pa.list_(pa.int64())),
                    pa.array([list(counts)], pa.list_(pa.int64())), pa.array([moved], pa.binary()), pa.array([b"".join(bits)], pa.binary()),
                ],
                ["file", "first", "keys", "counts", "marks", "bits"],
            )

        for batch in batches:
            for key, bucket, n, marks, bits in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "bucket", "n", "marks", "bits"))):
                if held and (bucket != file or size + n > BLOCK_IDS):
                    yield block()
                    first, held, size = first + size, [], 0
                if bucket != file:
                    file, first = bucket, 0
                held.append((key, n, marks, bits))
                size += n
        if held:
            yield block()

    rows = with_range_bucket(encoded.select("doc_id", "tie", "ids"), "doc_id").mapInArrow(
        coded, "doc_id long, tie long, bucket int, n long, marks binary, bits binary"
    )
    ordered = rows.repartition(F.col("bucket")).sortWithinPartitions("bucket", "doc_id", "tie")
    ordered.mapInArrow(blocked, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a written corpus: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it and ``ids`` are packed
    little-endian 32-bit integers. An empty corpus gives no rows.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first()["lengths"], np.uint8)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    totals = blocks.select("file", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    files = totals.groupBy("file").agg(F.sum("n").alias("n"))  # a row for each file
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["counts"], np.int64)
                ids = code.decode(row["bits"], np.frombuffer(row["marks"], "<i8"), counts).astype("<u4").tobytes()
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["keys"], pa.int64()), pa.array(ends - counts + row["before"] + row["first"]), pa.array(counts),
                        pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends, counts)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.join(F.broadcast(offsets), "file").mapInArrow(
        decoded, "doc_id long, start long, n_tokens long, ids binary"
    )
