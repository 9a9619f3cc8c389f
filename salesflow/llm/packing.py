"""Training sequences of several lengths, packed without padding.

Every context size is a power of two. Long documents fill windows of the largest
size; what is left of each goes to the smallest size that holds it. A size's
windows are filled with its own documents first, then with the largest fitting
ones of the shorter sizes, and a last gap with a piece cut to measure. The
sequences are dealt to training steps of even length.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SIZES = (256, 512, 1024, 2048)
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, step long"
)

Piece = tuple[int, int, int]  # document's number in the buffer, start, length


class Shelf:
    """Pieces by length; finds the longest that fits in constant time."""

    def __init__(self, longest: int):
        self.by_length: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.lengths = 0  # bit n: there is a piece of length n

    def put(self, piece: Piece) -> None:
        if piece[2]:
            self.by_length[piece[2]].append(piece)
            self.lengths |= 1 << piece[2]

    def longest(self, room: int) -> int:
        return (self.lengths & ((1 << (room + 1)) - 1)).bit_length() - 1

    def take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            self.lengths ^= 1 << length
        return piece

    def cut(self, room: int) -> Piece | None:
        """``room`` ids from the start of the longest piece there is; the rest stays."""
        length = self.lengths.bit_length() - 1
        if length < room or length < 1:
            return None
        doc, start, _ = self.take(length)
        self.put((doc, start + room, length - room))
        return doc, start, room


def pack(lengths: Sequence[int], sizes: Sequence[int] = SIZES) -> list[list[Piece]]:
    """Sequences of pieces that hold every id of the documents once.

    Each sequence is as long as one of ``sizes``; only the last few, made of what
    fills none, have smaller powers of two. Documents without ids have no piece.
    """
    sizes, out = sorted(sizes), []
    shelf = Shelf(sizes[-1])
    for doc, length in enumerate(lengths):
        whole = length // sizes[-1]
        out.extend([(doc, k * sizes[-1], sizes[-1])] for k in range(whole))
        shelf.put((doc, whole * sizes[-1], length % sizes[-1]))
    for k in range(len(sizes) - 1, -1, -1):
        size, shortest = sizes[k], sizes[k - 1] if k else 0
        while (first := shelf.longest(size)) > shortest:
            window, room = [shelf.take(first)], size - first
            while room and (fit := shelf.longest(room)) > 0:
                window.append(shelf.take(fit))
                room -= fit
            if room and (piece := shelf.cut(room)):
                window.append(piece)
                room = 0
            if room:  # nothing is left to fill it: powers of two hold the rest
                out.extend(_remainder(window))
            else:
                out.append(window)
    return out


def _remainder(pieces: list[Piece]) -> Iterator[list[Piece]]:
    left = sum(p[2] for p in pieces)
    queue = pieces[::-1]
    while left:
        size = 1 << (left.bit_length() - 1)
        left, window = left - size, []
        while size:
            doc, start, length = queue.pop()
            used = min(length, size)
            window.append((doc, start, used))
            if used < length:
                queue.append((doc, start + used, length - used))
            size -= used
        yield window


def steps(lengths: Sequence[int], step_tokens: int) -> list[int]:
    """A step for each sequence: longest first, always to the step with the fewest ids."""
    n = max(1, round(sum(lengths) / step_tokens))
    heap, out = [(0, k) for k in range(n)], [0] * len(lengths)
    for at in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        held, k = heap[0]
        out[at] = k
        heapq.heapreplace(heap, (held + lengths[at], k))
    return out


def pack_documents(
    docs: DataFrame, encode: Callable[[str | None], bytes], sizes: Sequence[int] = SIZES,
    buffer_tokens: int = 1 << 22, step_tokens: int = 1 << 19,
) -> DataFrame:
    """Pack rows (doc_id, text) into sequences; one row for each piece of a document.

    ``encode`` turns a text into packed little-endian 32-bit ids. It runs in the task
    that packs them, so ids never travel between workers. A task packs about
    ``buffer_tokens`` ids at a time and no document moves between tasks, so
    nothing is shuffled and memory stays bounded. Sequence and step ids are unique
    over all tasks. Documents without ids give no row; repeated rows are packed
    each time. Other columns are ignored.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        sequence = step = base
        keys: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, step
            windows = pack([len(t) // 4 for t in texts], sizes)
            totals = [sum(p[2] for p in w) for w in windows]
            groups = steps(totals, step_tokens)
            rows = []
            for window, total, group in zip(windows, totals, groups):
                offset = 0
                for doc, start, length in window:
                    ids = texts[doc]
                    rows.append((keys[doc], start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset, total, step + group))
                    offset += length
                sequence += 1
            step += max(groups, default=-1) + 1
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step"]
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names
            )

        for batch in batches:
            for key, text in zip(batch.column("doc_id"), batch.column("text")):
                keys.append(key.as_py())
                texts.append(encode(text.as_py()))
                size += len(texts[-1]) // 4
                if size >= buffer_tokens:
                    yield flush()
                    keys, texts, size = [], [], 0
        if texts:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)
