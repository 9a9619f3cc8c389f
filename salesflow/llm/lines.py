"""Lines that stand in the corpus more than once, apart from small edits.

Lines are compared without case and punctuation. Exact copies meet by the hash of
their words. Of a line's pairs of neighbouring words, a few edits leave some whole, so
lines that differ a little share one of so many pairs that come first in an order of all
pairs. Those that share one are compared word by word and linked if few edits lie between
them, and of each connected group of links one occurrence stays. No link is lost, however
many lines share a pair. Everything is a DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.groups import connected
from salesflow.llm.storage import written

SIMILARITY = 0.8
#: Shorter lines only count as repeated if they are the same.
LEAST_WORDS = 5
#: Lines under one key are compared in blocks of about this size, which tasks share.
BLOCK = 1000
#: Lines are compared in so many turns, each with the shuffle files of its own part only.
TURNS = 3


def _placed(docs: DataFrame) -> DataFrame:
    """Every line: doc_id, line (its number), raw."""
    return docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "raw"))


def _signs(words: Column) -> Column:
    """A text with one character for each word, so that edits of characters are edits of words.

    A character is one of the million of two UTF-16 units: three bits for the word's
    length, which tell common words from rare ones, and 17 of its hash.
    """
    def code(word: Column) -> Column:
        length = F.least(F.shiftright(F.char_length(word), 1), F.lit(7)).cast("long")
        return F.hex(F.xxhash64(word).bitwiseAND(F.lit(0x007F03FF)) + F.shiftleft(length, 23) + F.lit(0xD800DC00))

    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def _worded(lines: DataFrame) -> DataFrame:
    """Lines with a word: doc_id, line, id (hash of its words), n (their number), signs.

    The words pass through a generator: the optimizer would copy a plain column into
    each use and split every line again. Short lines have no signs.
    """
    words = F.array_remove(F.split(F.lower("raw"), r"[^\p{L}\p{N}]+"), "")
    cut = lines.where("raw != ''").select("doc_id", "line", F.explode(F.array(words)).alias("words")).where(F.size("words") > 0)
    return cut.select(
        "doc_id", "line", F.xxhash64("words").alias("id"), F.size("words").alias("n"),
        F.when(F.size("words") >= LEAST_WORDS, _signs(F.col("words"))).alias("signs"),
    )


def _keys(codes: Column, similarity: float) -> Column:
    """The first pairs of neighbouring words in an order of all pairs, longest words first.

    An edit changes at most two pairs, so 2 * edits + 1 of them can't all be changed: of
    two lines, the one whose keys end first in the order has a key that the other has too.
    A line's partner may be longer than itself and allow more edits than its own length does.
    """
    def pair(i: Column) -> Column:
        one, other = F.get(codes, i), F.get(codes, i + 1)
        long = (F.shiftright(one - 0x10000, 17) + F.shiftright(other - 0x10000, 17)).cast("long")
        return F.shiftleft(long, 58) + F.shiftrightunsigned(F.xxhash64(one, other), 6)

    pairs = F.transform(F.sequence(F.lit(0), F.size(codes) - 2), pair)
    edits = F.floor((1 / similarity - 1) * F.size(codes) + 1e-9).cast("int")
    return F.array_distinct(F.slice(F.sort_array(pairs, asc=False), 1, 2 * edits + 1))


def _parities(codes: Column) -> list[Column]:
    """Two times 64 bits, each telling whether an odd number of the line's words fall to it.

    An edit takes one word away, adds one or both, so it turns at most two bits.
    """
    def turned(half: int) -> Column:
        bit = F.filter(codes, lambda c: F.shiftright(c, 6).bitwiseAND(F.lit(1)) == half)
        return F.aggregate(bit, F.lit(0).cast("long"), lambda s, c: s.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), c)))

    return [turned(0).alias("even"), turned(1).alias("odd")]


def _shared(lines: DataFrame, similarity: float) -> DataFrame:
    """Lines under each key that different lines share: key, id, n, even, odd."""
    codes = F.transform(F.split("signs", ""), lambda sign: F.ascii(sign))
    coded = lines.where("signs is not null").select("id", "n", F.explode(F.array(codes)).alias("codes"))
    keyed = coded.select("id", F.explode(_keys(F.col("codes"), similarity)).alias("key"))
    under = Window.partitionBy("key")
    met = keyed.withColumns({"low": F.min("id").over(under), "high": F.max("id").over(under)}).where("low != high")
    shared = written(met.select("key", "id").distinct(), "shared")
    marks = written(coded.select("id", "n", *_parities(F.col("codes"))).dropDuplicates(["id"]), "marks")
    return shared.join(marks, "id")


def _near(similarity: float) -> Column:
    """Whether lines l and r may be alike by their lengths and words."""
    edits = F.floor((1 - similarity) * F.greatest("l.n", "r.n") + 1e-9)
    turned = sum(F.bit_count(F.col(f"l.{half}").bitwiseXOR(F.col(f"r.{half}"))) for half in ("even", "odd"))
    return (F.abs(F.col("l.n") - F.col("r.n")) <= edits) & (turned <= 2 * edits)


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()


def _neighbours(shared: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of lines that stand together in an order of each key's own."""
    line = F.struct("id", "n", "even", "odd")
    order = Window.partitionBy("key").orderBy(F.xxhash64("id", "key"))
    return _pairs(shared.select(line.alias("l"), F.lag(line).over(order).alias("r")).where("r is not null").where(_near(similarity)))


def _apart(shared: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of lines that share a key and aren't in one group yet."""
    blocks = F.ceil(F.count("*").over(Window.partitionBy("key")) / BLOCK).cast("int")
    grouped = shared.join(groups, "id", "left").withColumns({"root": F.coalesce("root", "id"), "blocks": blocks})
    met = (F.col("l.key") == F.col("r.key")) & (F.col("l.root") < F.col("r.root")) & _near(similarity)
    small, large = grouped.where("blocks = 1"), grouped.where("blocks > 1")  # small keys lie together already
    left = large.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).alias("l")
    right = large.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("r")
    pairs = _pairs(small.alias("l").join(small.alias("r"), met))
    return pairs.unionByName(_pairs(left.join(right, met & (F.col("l.block") == F.col("r.block"))))).distinct()


def _in_turns(rows: DataFrame, column: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` makes of ``rows``, a part of the values of ``column`` at a time.

    A turn's result is stored, and then its shuffle files go, before the next turn begins.
    """
    turn = F.pmod(F.xxhash64(column), F.lit(TURNS))
    return reduce(DataFrame.unionByName, [written(work(rows.where(turn == i)), "turn") for i in range(TURNS)])


def _alike(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) that few enough edits part."""
    pairs = written(pairs.distinct(), "pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    signs = written(lines.select("id", "signs").where("signs is not null").join(ends, "id", "left_semi").dropDuplicates(["id"]), "signs")
    left, right = signs.toDF("a", "x"), signs.toDF("b", "y")
    edits = F.floor((1 - similarity) * F.greatest(F.char_length("x"), F.char_length("y")) + 1e-9).cast("int")
    alike = F.call_function("levenshtein", F.col("x"), F.col("y"), edits) >= 0
    return _in_turns(pairs, "a", lambda part: part.join(left, "a").join(right, "b").where(alike).select("a", "b"))


def _groups(lines: DataFrame, similarity: float) -> DataFrame:
    """Groups of lines that are alike, directly or through others: id, root.

    Neighbours are linked first. So of many variants of one line most are in a group
    before all lines under a key are compared, and only pairs between groups are left.
    """
    shared = _shared(lines, similarity)
    first = connected(_alike(_in_turns(shared, "key", lambda part: _neighbours(part, similarity)), lines, similarity))
    more = _alike(_in_turns(shared, "key", lambda part: _apart(part, first, similarity)), lines, similarity)
    return connected(first.toDF("a", "b").unionByName(more))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Occurrences of lines that go: doc_id, line (from 0), and where the one kept stands.

    Lines with the same words count as one. So do lines of five words or more if
    1 - (word edits / words of the longer line) is ``similarity`` or more, directly or
    through others. The occurrence with the smallest doc_id and line number stays.
    Lines without a letter or digit are left alone, and so are rows without a doc_id.
    Missing texts have no lines. Rows that share a doc_id count as one document.
    Every link is found for a ``similarity`` from 0.8 on; below, some may be missed.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    placed = written(_worded(_placed(texts)), "lines")
    groups = _groups(placed, similarity)
    grouped = placed.select("doc_id", "line", "id").join(groups, "id", "left").withColumn("group", F.coalesce("root", "id"))
    kept_doc = grouped.groupBy("group").agg(F.min("doc_id").alias("kept_doc"), F.count("*").alias("n")).where("n > 1")
    rows = written(grouped.join(kept_doc, "group").select("doc_id", "line", "group", "kept_doc"), "repeats")
    kept_line = rows.where("doc_id = kept_doc").groupBy("group").agg(F.min("line").alias("kept_line"))
    return rows.join(kept_line, "group").where("doc_id != kept_doc or line != kept_line").select("doc_id", "line", "kept_doc", "kept_line")


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with those lines cut from ``text`` and their number in ``lines_removed``.

    All other columns stay as they are. A text of which nothing is left is empty.
    """
    gone = repeated_lines(docs, similarity).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc"), "left")
    joined = joined.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return joined.withColumns({
        "text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(text),
        "lines_removed": F.coalesce(F.size("_gone"), F.lit(0)),
    }).drop("_doc", "_gone", "_lines")
