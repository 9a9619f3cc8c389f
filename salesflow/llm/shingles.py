"""Hashes of word shingles and MinHash values, for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x2545F4914F6CDD1D
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)


def shingle_hashes(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, text after text, and how many each text has.

    Words are parted by white space. A text of fewer words is one shingle, and one
    without words (or a missing one) has none. A word's hash comes from sums over
    the bytes before its ends, so no text is cut into strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[ends[0] : ends[-1]] if held else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    seen = np.concatenate([data > 32, [False]])
    before = np.concatenate([[False], seen[:-1]])
    edge = np.zeros(len(seen), bool)
    edge[ends] = True
    starts = np.flatnonzero(seen & (~before | edge))
    stops = np.flatnonzero(before & (~seen | edge))
    up, down = _powers(1 << max(20, int(len(seen)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * up[: len(data)], dtype=np.uint64)])
    hashed = mixed((sums[stops] - sums[starts]) * down[starts])
    per_text = np.diff(np.searchsorted(starts, ends))
    counts = np.where(per_text > 0, np.maximum(per_text - words + 1, 1), 0)
    first = np.repeat(np.cumsum(per_text) - per_text, counts)
    at = first + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.repeat(np.cumsum(per_text), counts)
    padded, out = np.concatenate([hashed, np.zeros(words, np.uint64)]), np.zeros(len(at), np.uint64)
    for k in range(words):
        out = (out + np.where(at + k < last, padded[at + k], np.uint64(k))) * _ODD
    return mixed(out), counts


@lru_cache(maxsize=2)
def _multipliers(values: int) -> np.ndarray:
    return mixed(np.arange(1, values + 1, dtype=np.uint64) * _ODD) | np.uint64(1)


def minhashes(hashes: np.ndarray, counts: np.ndarray, values: int) -> np.ndarray:
    """``values`` MinHash values (32 bits) for each text; texts without shingles have the highest."""
    out = np.full((len(counts), values), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[full]
    if len(full):
        for k, by in enumerate(_multipliers(values)):
            moved = hashes * by
            out[full, k] = np.minimum.reduceat(moved ^ (moved >> np.uint64(32)) & np.uint64(0xFFFFFFFF), starts) >> np.uint64(32)
    return out


def parts(texts: pa.Array, size: int = 1 << 20) -> list[pa.Array]:
    """Slices of about ``size`` bytes, so that work arrays stay small; a longer text is alone."""
    lengths = np.array([len(t) if t else 0 for t in texts.cast(pa.large_binary()).to_pylist()]) if len(texts) else np.zeros(0, int)
    group = np.cumsum(lengths) // size
    cuts = [0, *np.flatnonzero(np.diff(group)) + 1, len(texts)]
    return [texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
