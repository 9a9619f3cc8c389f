"""Words that are one letter apart from a much more frequent one, as their spelling variants.

A word's letters, each numbered among its equals, are the set places of a binary vector.
One inserted, deleted or replaced letter changes at most two places. The places are dealt
into ``PARTS`` parts, and a word gets a signature for each choice of all parts but two, so
two close words share one; equal signatures are joined and the pairs verified. Close words
also begin or end alike, since only one place differs; each signature is therefore taken
once with the first letters and once with the last, which keeps the joined groups small.

Tables of words grow with the texts and are several times larger in memory than their files,
so they are always joined by a shuffle, not broadcast through Spark's driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.shingles import mixed
from salesflow.llm.storage import written

PARTS = 5
#: Least letters of a word; half of them are the first or last letters that are compared.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent the proper form is at least.
TIMES = 5
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Distinct words a task holds before it passes on their counts.
_HELD = 400_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """How often each word occurs in all texts: word, n. Only A-Z are lowered."""
    find = re.compile(letters).findall

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def passed() -> pa.RecordBatch:
            return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                seen.update(find((text.as_py() or b"").lower().decode()))
                if len(seen) > _HELD:
                    yield passed()
                    seen.clear()
        yield passed()

    parts = docs.select("text").mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: list[str], parts: int = PARTS, ends: int = LEAST_LETTERS // 2) -> np.ndarray:
    """A row of 64-bit signatures for each word; words one letter apart have one in common."""
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    order = np.lexsort([letters, word])
    run = np.concatenate([[True], (np.diff(letters[order].astype(np.int64)) != 0) | (np.diff(word) != 0)])
    at = np.arange(len(order))
    number = at - np.maximum.accumulate(np.where(run, at, 0))
    place = mixed((letters[order] << np.uint64(32) | number.astype(np.uint64)) * _ODD)
    sums = np.zeros((len(words), parts), np.uint64)
    np.add.at(sums, (word, (place % np.uint64(parts)).astype(int)), place)
    tails = []
    for first in (starts, starts + lengths - ends):
        tail = np.zeros(len(words), np.uint64)
        for k in range(ends):
            tail = mixed(tail * _ODD + letters[first + k])
        tails.append(tail)
    tails[1] = ~tails[1]
    chosen = [sums[:, kept].sum(1, dtype=np.uint64) + np.uint64(k) for k, kept in enumerate(combinations(range(parts), parts - 2))]
    return np.stack([mixed(s * _ODD ^ t) for s in chosen for t in tails], 1)


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """All pairs (a, b), a < b, of different words that one inserted, deleted or replaced letter parts.

    ``words`` has each word once, in column ``word``, with at least ``least_letters`` letters.
    Each word has twenty signatures, but Spark takes their table to be as small as that of the words.
    """
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                held = signatures(batch.column(0).to_pylist(), ends=least_letters // 2)
                rows = pa.array(np.repeat(np.arange(len(batch)), held.shape[1]))
                yield pa.record_batch([batch.column(0).take(rows), pa.array(held.ravel().view(np.int64))], ["a", "signature"])

    one = words.select("word").mapInArrow(signed, "a string, signature long")
    two = one.select(F.col("a").alias("b"), "signature")
    close = F.levenshtein("a", "b", 1) == 1
    return one.join(two.hint("merge"), "signature").where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def spelling_variants(docs: DataFrame, least_count: int = LEAST_COUNT, least_letters: int = LEAST_LETTERS, times: int = TIMES) -> DataFrame:
    """Words of all texts with the form that each is probably a variant of.

    Words have at least ``least_letters`` letters and ``least_count`` occurrences. A word's
    form is its most frequent near word (ties: the first by code points), if that one is
    ``times`` as frequent; the root follows forms to the last one. Missing and empty texts
    have no words. Columns: word, form, root, n, n_near, form_n.
    """
    counts = word_counts(docs).where((F.col("n") >= least_count) & (F.char_length("word") >= least_letters))
    words = written(counts, "words")
    pairs = written(near_words(words, least_letters), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (
        both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")).hint("merge"), "b")
        .groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "b")).alias("first"))
        .select(F.col("a").alias("word"), "n_near", F.col("first.b").alias("near"), (-F.col("first.col1")).alias("near_n"))
    )
    proper = F.col("near_n") >= times * F.col("n")
    formed = written(
        words.join(best, "word", "left").select(
            "word", F.when(proper, F.col("near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(proper, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    return formed.join(_roots(formed).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(formed: DataFrame) -> DataFrame:
    """word, root of all words with a form. Every turn doubles the steps that are followed."""
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(steps.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if steps.where("next is not null").isEmpty():
            return steps.drop("next")
        steps = steps.drop("next")
