"""Near fingerprints, spelling variants and whitened vectors against brute force on made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import near_prints, spelling, whitening


# Near fingerprints.

def plain_simhash(text: str | None) -> int:
    from xxhash import xxh64

    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_takes_the_majority_of_each_bit():
    pick = random.Random(1)
    texts = ["", " \n", "One", "ÀB c", "a b c d", "a b c d a b c d", *(" ".join(pick.choices("abÉ", k=k)) for k in range(3, 30))]
    for text in texts:
        assert near_prints.simhash(text.encode()) == plain_simhash(text)
    assert near_prints.simhash(None) == 0
    long = "x y z " * 60_000
    assert near_prints.simhash(long.encode()) == plain_simhash(long)


def components(values: dict[int, int]) -> dict[int, int]:
    """The smallest node that each can reach over values at most four bits apart."""
    least = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.permutations(values, 2):
            if (values[a] ^ values[b]).bit_count() <= 4 and least[a] < least[b]:
                least[b], changed = least[a], True
    return least


@pytest.mark.parametrize("blocks, crowd", [(6, 256), (7, 256), (6, 1)])
def test_all_close_fingerprints_are_linked(spark, monkeypatch, blocks, crowd):
    """Also where keys are crowded: no link is lost and none is added."""
    from salesflow.llm.groups import connected

    monkeypatch.setattr(near_prints, "CROWD", crowd)
    pick = random.Random(blocks * crowd)
    seeds = [pick.getrandbits(64) for _ in range(8)]
    values = {}
    for node in range(60):
        value = pick.choice(seeds)
        for bit in pick.sample(range(64), pick.randint(0, 6)):
            value ^= 1 << bit
        if value not in values.values():
            values[node] = value
    rows = [(v - (1 << 64) if v >> 63 else v, k) for k, v in values.items()]
    links = near_prints.close_links(spark.createDataFrame(rows, "value long, node long"), blocks)
    for a, b in links.collect():
        assert (values[a] ^ values[b]).bit_count() <= 4
    roots = {r["id"]: r["root"] for r in connected(links).collect()}
    assert {k: roots.get(k, k) for k in values} == components(values)


def test_near_prints_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(near_prints, "HEAVY", 2)
    body = " ".join(f"w{k}" for k in range(300))
    rows = [(9, body), (4, body + " end"), (7, body), (8, body), (2, None), (3, ""), (5, "other words that stand alone"), (None, body), (6, None)]
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in rows], "doc_id long, text string, fingerprint int, node int")
    got = {(r["doc_id"], r["component_id"]) for r in near_prints.near_prints(docs).collect()}
    assert got == {(9, 4), (4, 4), (7, 4), (8, 4), (2, 2), (3, 2), (6, 2), (5, 5), (None, None)}
    assert near_prints.near_prints(docs.limit(0)).count() == 0


# Spelling variants.

def one_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_all_near_words_are_found(spark):
    pick = random.Random(5)
    words = sorted({"".join(pick.choices("abé", k=pick.randint(6, 8))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "aaaaaab"})
    got = {tuple(r) for r in spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a, b in itertools.combinations(words, 2) if one_apart(a, b)}


def test_signatures_of_words_are_not_broadcast(spark):
    pairs = spelling.near_words(spark.createDataFrame([("garden",), ("gardens",)], "word string"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_variants_follow_to_their_root(spark):
    texts = [
        "Colour " * 30 + "kolour " * 150, "colur " * 5, "KOLOUR-colour\nÉtudier étudier",  # É isn't lowered
        None, "", "short " * 50, "letters " * 7 + "lettres " * 40, "planet " * 25 + "planes " * 25 + "planem " * 5,
    ]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs, least_letters=6).collect()}
    assert got == {
        "kolour": (None, "kolour", 151, 1, None),
        "colour": (None, "colour", 31, 1, None),
        "letters": (None, "letters", 7, 0, None),
        "lettres": (None, "lettres", 40, 0, None),
        "planet": (None, "planet", 25, 2, None),
        "planes": (None, "planes", 25, 2, None),
        "planem": ("planes", "planes", 5, 2, 25),
    }
    chain = spark.createDataFrame([("qwerty " * 5 + "qwertx " * 25 + "qwerzx " * 125 + "qwezzx " * 625,)], "text string")
    assert {r["word"]: r["root"] for r in spelling.spelling_variants(chain).collect()} == dict.fromkeys(["qwerty", "qwertx", "qwerzx", "qwezzx"], "qwezzx")
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


# Whitened vectors.

def test_polynomial_and_axes_of_a_known_matrix():
    pick = np.random.default_rng(2)
    half = pick.integers(-9, 9, (7, 7)).astype(object)
    half[5] = half[4]
    matrix = half @ half.T
    polynomial = whitening.characteristic_polynomial(matrix)
    assert np.allclose(np.array(polynomial[::-1], float), np.poly(matrix.astype(float)), rtol=1e-6, atol=1e-3)
    roots, axes = whitening.principal_axes(matrix, 9)
    known = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    assert len(roots) == np.linalg.matrix_rank(matrix.astype(float)) and np.allclose(roots, known[: len(roots)])
    assert np.allclose(matrix.astype(float) @ axes, axes * roots) and np.allclose(axes.T @ axes, np.eye(len(roots)))
    again, both = whitening.principal_axes(np.diag([4, 9, 4]).astype(object))
    assert again.tolist() == [9, 4, 4] and np.allclose(both.T @ both, np.eye(3))


def test_whitened_rows_of_odd_vectors(spark):
    pick = np.random.default_rng(3)
    good = (pick.normal(size=(40, 4)) * [1, 2, 3, 0]).round(3)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(good)] + [(0, good[0].tolist(), 0)]
    odd = [None, [], [1.0, None, 0.0, 0.0], [1.0, float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(99, v, 0) for v in odd], "vec_id long, embedding array<double>, n int")
    got = whitening.whitened(table, components=5).toPandas()
    x = np.floor(64 * np.vstack([good, good[:1]])).astype(int) + 1_000_000
    n, variance = len(x), np.cov(x.T, bias=True)
    assert set(got["vec_id"]) == set(range(40)) and set(got["component"]) == {1, 2, 3} and len(got) == 3 * n
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    want = {k: int(((n * r - x.sum(0)) ** 2).sum()) for k, r in enumerate(x[:40])}
    assert {r.vec_id: int(r.deviation) for r in got.itertuples()} == want
    values, vectors = np.linalg.eigh(variance)
    for k in (1, 2, 3):
        part = got[got["component"] == k].drop_duplicates("vec_id").sort_values("vec_id")
        plain = (x[:40] - x.mean(0)) @ vectors[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(part["whitened"] - plain).max(), np.abs(part["whitened"] + plain).max()) < 1e-9
        assert np.allclose(part["explained"], values[-k] / np.trace(variance))
    huge = spark.createDataFrame([(1, [1e12, 0.5]), (2, [-1e12, 7.25])], "vec_id long, embedding array<double>")
    assert {int(r["deviation"]) for r in whitening.whitened(huge).collect()} == {(2**7 * 10**12) ** 2 + (32 * 2 - 496) ** 2}
    assert whitening.whitened(table.limit(0)).count() == 0
    assert whitening.whitened(table.where("vec_id = 5")).count() == 0
