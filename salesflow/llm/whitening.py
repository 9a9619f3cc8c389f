"""Embeddings turned and scaled so that their components are uncorrelated, each with variance 1.

The rows are rounded to whole steps and their scatter matrix is summed exactly in Spark. All
that follows on the driver depends on the number of dimensions alone: the characteristic
polynomial of the whole-number matrix is found modulo many primes from its Hessenberg forms
and put together by Chinese remaindering. Its roots are real, so the sign changes of the
polynomial moved by a count the roots above a exactly (Descartes), and halving isolates each.
Inverse iteration with long decimals gives the vector of each root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext
from functools import lru_cache, reduce
from itertools import accumulate, pairwise
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import written

STEPS = 64
COMPONENTS = 32
#: Bits to which roots are isolated, counted from the top of the largest one.
_ROOT_BITS = 96
#: Decimal digits of inverse iteration.
_DIGITS = 40
_PRIME_BITS = 28


# The polynomial.

def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top``; fewer if a window of 64 numbers for each holds fewer."""
    low = max(top - 64 * count, 2)
    free = np.ones(top - low, bool)
    for q in range(2, int(top**0.5) + 1):
        free[max(-low % q, q * q - low if q * q > low else 0) :: q] = False
    return (low + np.flatnonzero(free))[::-1][:count].tolist()


def _modular(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix), lowest first, modulo each of the primes."""
    d, each, p = len(matrix), np.arange(len(primes)), primes[:, None]
    a = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    for k in range(d - 2):
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(1)
        a[each, pivot], a[each, k + 1] = a[each, k + 1], a[each, pivot]
        a[each, :, pivot], a[each, :, k + 1] = a[each, :, k + 1], a[each, :, pivot]
        inverse = np.array([pow(int(h), -1, int(q)) if h else 0 for h, q in zip(a[:, k + 1, k], primes)])
        factor = a[:, k + 2 :, k] * inverse[:, None] % p
        a[:, k + 2 :] = (a[:, k + 2 :] - factor[:, :, None] * a[:, None, k + 1]) % p[:, None]
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * factor[:, None] % p[:, None]).sum(2)) % p
    out = np.zeros((d + 1, len(primes), d + 1), np.int64)
    out[0, :, 0] = 1
    for k in range(1, d + 1):
        moved = np.roll(out[k - 1], 1, 1) - a[:, k - 1, k - 1, None] * out[k - 1] % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, 0, -1):
            below = below * a[:, i, i - 1] % primes
            moved -= (below * a[:, i - 1, k - 1] % primes)[:, None] * out[i - 1] % p
        out[k] = moved % p
    return out[d]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), lowest first, of a whole-number matrix without negative roots."""
    d = len(matrix)
    # The mean root bounds the sum of all coefficients' sizes, which is the product of all 1 + root.
    bound = 2 * (int(np.trace(matrix)) // d + 2) ** d
    primes = primes_below(1 << _PRIME_BITS, bound.bit_length() // (_PRIME_BITS - 1) + 1)
    whole = prod(primes)
    parts = [whole // q * pow(whole // q, -1, q) for q in primes]
    residues = _modular(matrix, np.array(primes))
    sums = [sum(int(r) * part for r, part in zip(column, parts)) % whole for column in residues.T]
    return [s - whole if 2 * s > whole else s for s in sums]


# Its roots.

def roots_above(polynomial: list[int], a: int) -> int:
    """How many roots (counted as often as they occur) of a polynomial with real roots exceed ``a`` >= 0."""
    d = len(polynomial) - 1
    held = polynomial[::-1]
    if a:
        held = [c * power for c, power in zip(held, list(accumulate([a] * d, int.__mul__, initial=1))[::-1])]
        for k in range(d + 1, 1, -1):
            held[:k] = accumulate(held[:k])
    signs = [c > 0 for c in held if c]
    return sum(x != y for x, y in pairwise(signs))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots, falling, each rounded up to a whole number.

    An interval is halved by the exact count; once it holds a single root, the sign suffices.
    """
    above = lru_cache(None)(lambda a: roots_above(polynomial, a))
    found = []
    top = -polynomial[-2]  # the sum of all roots
    for k in range(min(count, above(0))):
        low, high = 0, found[-1] if found else top
        while high - low > 1 and above(low) - above(high) > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) > k else (low, middle)
        sign = -1 if above(high) % 2 else 1
        while high - low > 1:
            middle = (low + high) // 2
            value = reduce(lambda total, c: total * middle + c, reversed(polynomial))
            low, high = (middle, high) if value * sign < 0 else (low, middle)
        found.append(high)
    return found


# Its vectors.

def _solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solves matrix x = b for decimals; a pivot of nothing counts as next to nothing."""
    a, d, swaps = matrix.copy(), len(matrix), []
    for k in range(d):
        pivot = k + int(np.abs(a[k:, k]).argmax())
        a[[k, pivot]] = a[[pivot, k]]
        swaps.append(pivot)
        a[k, k] = a[k, k] or Decimal(10) ** -_DIGITS
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for k, pivot in enumerate(swaps):
            x[[k, pivot]] = x[[pivot, k]]
        for k in range(d):
            x[k + 1 :] -= a[k + 1 :, k] * x[k]
        for k in reversed(range(d)):
            x[k] = x[k] / a[k, k]
            x[:k] -= a[:k, k] * x[k]
        return x

    return solve


def principal_axes(scatter: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive roots of a whole-number scatter matrix, falling, and their unit vectors (columns).

    A root that occurs several times has as many vectors, at right angles.
    """
    d, trace = len(scatter), int(np.trace(scatter))
    shift = max(_ROOT_BITS - trace.bit_length(), 0)
    polynomial = [c << shift * (d - k) for k, c in enumerate(characteristic_polynomial(scatter))]
    roots, vectors, pick = [], [], np.random.default_rng(1)
    with localcontext() as context:
        context.prec = _DIGITS
        scaled = np.vectorize(Decimal, otypes=[object])(scatter)
        for root in largest_roots(polynomial, count):
            value = Decimal(root) / Decimal(1 << shift)
            solve = _solver(scaled - np.diag([value] * d))
            vector = np.array([Decimal(int(x)) for x in pick.integers(-999, 1000, d)])
            for turn in range(3):
                vector = solve(vector) if turn else vector
                for other in vectors:
                    vector = vector - other * (vector @ other)
                vector = vector / (vector @ vector).sqrt()
            roots.append(float(value))
            vectors.append(vector)
    return np.array(roots), np.array(vectors, float).T.reshape(d, len(roots))


# The rows.

def _rounded(column: pa.Array, dims: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors in a batch: their rows, and whole steps as doubles."""
    lengths = np.diff(column.offsets.to_numpy())
    values, starts = column.flatten().to_numpy(), np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]) if dims is None else [dims]:
        rows = np.flatnonzero(lengths == size)
        if len(rows):
            yield rows, np.floor(values[starts[rows][:, None] + np.arange(size)] * STEPS)


def _whole(values: np.ndarray) -> np.ndarray:
    return np.vectorize(int, otypes=[object])(values)


def _scatter_sums(vectors: DataFrame) -> DataFrame:
    """dims, at, total: exact sums of the products of all entries of (1, vector), row after row."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in _rounded(batch.column("vector")):
                held = np.hstack([np.ones((len(steps), 1)), steps])
                exact = np.abs(held).max() ** 2 * len(held) < 2**53
                product = _whole(held.T @ held) if exact else _whole(held).T @ _whole(held)
                size = steps.shape[1]
                sums[size] = sums.get(size, 0) + product
        for size, total in sums.items():
            yield pa.record_batch(
                [pa.array([size] * total.size, pa.int32()), pa.array(range(total.size), pa.int32()),
                 pa.array([Decimal(x) for x in total.ravel()], pa.decimal128(38, 0))],
                ["dims", "at", "total"],
            )

    parts = vectors.mapInArrow(summed, "dims int, at int, total decimal(38,0)")
    return parts.groupBy("dims", "at").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


def whitened(table: DataFrame, components: int = COMPONENTS, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Every vector on the ``components`` axes along which the vectors vary most, each with variance 1.

    Entries are rounded down to a 64th. Vectors that are missing, empty or hold missing or
    infinite entries are left out, as are those of another length than most (ties: the
    longer). Axes along which nothing varies have no rows, so equal vectors give none.
    Repeated rows count each time. Columns: vec_id, component, n, deviation (a decimal),
    whitened, explained, identity_error.
    """
    entry = lambda c: F.coalesce(F.abs(c.cast("double") * STEPS) < float("inf"), F.lit(False))
    vectors = table.where(F.forall(vector, entry)).select(F.col(key).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sums = written(_scatter_sums(vectors), "scatter")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = sums.where("at = 0").orderBy(F.desc("total"), F.desc("dims")).first()
    if common is None:
        return table.sparkSession.createDataFrame([], schema)
    d = common["dims"]
    moments = np.array([int(r["total"]) for r in sums.where(F.col("dims") == d).orderBy("at").collect()], object).reshape(d + 1, d + 1)
    n, total = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(total, total)
    roots, axes = principal_axes(scatter, components)
    k, mean = len(roots), total.astype(float) / n
    scale = axes * (n / np.sqrt(roots))
    explained = roots / max(float(np.trace(scatter)), 1.0)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((k + 1, k + 1))
        for batch in batches:
            for _, steps in _rounded(batch.column("vector"), d):
                white = np.hstack([np.ones((len(steps), 1)), (steps - mean) @ scale])
                held += white.T @ white
        yield pa.record_batch([pa.array(range(held.size), pa.int32()), pa.array(held.ravel())], ["at", "total"])

    products = vectors.mapInArrow(covariance, "at int, total double").groupBy("at").agg(F.sum("total").alias("total"))
    spread = np.array([r["total"] for r in products.orderBy("at").collect()]).reshape(k + 1, k + 1) / n
    error = float(np.abs(spread[1:, 1:] - np.outer(spread[0, 1:], spread[0, 1:]) - np.eye(k)).max(initial=0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, steps in _rounded(batch.column("vector"), d):
                size = len(rows) * k
                yield pa.record_batch(
                    [
                        batch.column("vec_id").take(pa.array(np.repeat(rows, k))),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                        pa.array(np.full(size, n, np.int64)),
                        _deviations(steps, n, total).take(pa.array(np.repeat(np.arange(len(rows)), k))),
                        pa.array(((steps - mean) @ scale).ravel()),
                        pa.array(np.tile(explained, len(rows))),
                        pa.array(np.full(size, error)),
                    ],
                    [c.split()[0] for c in schema.split(", ")],
                )

    return vectors.mapInArrow(projected, schema)


def _deviations(steps: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """The exact sum of (n * step - total)² of each row."""
    most = n * int(np.abs(steps).max()) + max(abs(t) for t in total)
    if most * most * len(total) < 2**63:
        away = n * steps.astype(np.int64) - total.astype(np.int64)
        return pa.array((away * away).sum(1)).cast(pa.decimal128(38, 0))
    away = n * _whole(steps) - total
    return pa.array([Decimal(int(x)) for x in (away * away).sum(1)], pa.decimal128(38, 0))
