"""Corpus operators against the tokenizers' own libraries, brute force and hand-made rows."""

from __future__ import annotations

import heapq
import itertools
import random
import time
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import content, fingerprints, huffman, lines, near_documents, packing, pieces, private_data, quality
from salesflow.llm.graphs import nearest
from salesflow.llm.storage import written
from salesflow.llm.tokens import WORD_BPE, encode_text, encoder, token_ids, tokenizer_file

DOCS = "doc_id long, text string, source string, bucket int"
#: Made-up texts: missing, empty, repeated, without words, very long, and in several scripts.
TEXTS = [
    None, "", " ", "\n\n", "Hello, World!", "Hello, World!", "it's 5.5%%% of <|endoftext|> 'S", "a\x1cb  c", "É é ÉTÉ ΣΑΣ İ",
    "日本語 テキスト 😀", "....,,,, ?! a.b", "word " * 30_000, "one two three four five six seven", "▁x  y\t\r\nz",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(TEXTS)] + [(3, "again", "s", 1), (None, "no id", "s", 1)], DOCS)


def test_word_ids_equal_the_librarys():
    from tokenizers import Tokenizer

    path = tokenizer_file(WORD_BPE)
    tokenizer = Tokenizer.from_file(path)
    for text in TEXTS:
        assert np.frombuffer(encode_text(text, path), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_piece_ids_equal_the_librarys():
    encoder = pieces.PieceEncoder(tokenizer_file(pieces.PIECE_BPE))
    pick = random.Random(3)
    texts = TEXTS + ["".join(pick.choice(letters) for _ in range(40)) for letters in ("ab ", "th e.,", "= -_ ", "的一是 \n") for _ in range(100)]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == [encoder.begin, *encoder.model.encode(text or ""), encoder.end]


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, 1, 1, 2, 4, 8, 16, 32, 64, 128])
    lengths = huffman.code_lengths(counts, 5).astype(int)
    assert lengths[0] == 0 and lengths.max() <= 5
    assert sum(2.0 ** -x for x in lengths[1:]) == 1
    free = huffman.code_lengths(counts, 18).astype(int)
    heap, total = sorted(counts[1:].tolist()), 0  # the optimal code without a limit joins the two rarest
    while len(heap) > 1:
        joined = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, joined)
        total += joined
    assert (free * counts).sum() == total
    assert huffman.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_coded_corpus_round_trip(spark, docs, tmp_path):
    rows = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie"), token_ids("text", 1, dtype="<u2").alias("ids"))
    huffman.write_ids(written(rows, "test"), str(tmp_path / "coded"))
    got = sorted(huffman.read_ids(spark, str(tmp_path / "coded")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in rows.collect()), key=lambda k: -1 if k is None else k)
    at = 0
    for r in got:
        assert (r["start"], len(r["ids"])) == (at, 4 * r["n_tokens"])
        at += r["n_tokens"]
    want = sorted((r["doc_id"] or -1, np.frombuffer(r["ids"], "<u2").tolist()) for r in rows.collect())
    assert sorted((r["doc_id"] or -1, np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == want
    huffman.write_ids(written(rows.limit(0), "none"), str(tmp_path / "none"))
    assert huffman.read_ids(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_packing_holds_every_id_once(seed):
    pick = random.Random(seed)
    lengths = [pick.choice([0, 1, 3, 200, 255, 256, 257, 900, 2048, 5000]) for _ in range(pick.randint(0, 60))]
    windows = packing.pack(lengths)
    held = sorted((doc, start, start + n) for w in windows for doc, start, n in w)
    for doc, length in enumerate(lengths):
        cuts = [x[1:] for x in held if x[0] == doc]
        assert [a for a, _ in cuts] == [0, *[b for _, b in cuts[:-1]]][: len(cuts)] and sum(b - a for a, b in cuts) == length
    totals = [sum(p[2] for p in w) for w in windows]
    assert all(n & (n - 1) == 0 and n <= 2048 for n in totals)
    even = packing.steps([2048] * 12, 4096)
    assert sorted(even.count(k) for k in set(even)) == [2] * 6


def test_packed_pieces_join_to_whole_documents(spark):
    texts = ["a short text", None, "", "word " * 5000, "a short text", "one"]
    rows = spark.createDataFrame([(k, t, k, 0) for k, t in enumerate(texts)], "doc_id long, text string, start long, step int")
    got = packing.pack_documents(rows.repartition(2), encoder(1)).collect()
    for k, text in enumerate(texts):
        pieces = sorted((r for r in got if r["doc_id"] == k), key=lambda r: r["start"])
        whole = encode_text(text, tokenizer_file(WORD_BPE)) + np.array([1], "<u4").tobytes()
        assert b"".join(r["ids"] for r in pieces) == whole and {r["doc_tokens"] for r in pieces} == {len(whole) // 4}
    for sequence in {r["sequence_id"] for r in got}:
        window = sorted((r for r in got if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert [r["offset"] for r in window] == [sum(r["length"] for r in window[:k]) for k in range(len(window))]
    assert packing.pack_documents(rows.limit(0), encoder(1)).count() == 0


def test_fingerprints_of_copies_parts_and_odd_rows(spark, docs):
    body = " ".join(f"w{i}" for i in range(4000))
    rows = spark.createDataFrame([(1, body), (2, body), (3, " ".join(body.split()[:400])), (4, ""), (5, None), (6, "one two")], "id int, text string")
    sketch = {r["id"]: r["s"] for r in fingerprints.with_sketch(rows, "text", "s").collect()}
    assert sketch[1] == sketch[2] and sketch[4] == sketch[5] == [] and len(sketch[6]) == 1
    assert set(sketch[3]) <= set(sketch[1]) and 0.09 < len(sketch[1]) / 3996 < 0.16
    ordered = sorted(((r["doc_id"], r["text"] or "") for r in docs.where("doc_id is not null and doc_id != 3").collect()), reverse=True)
    got = {r["doc_id"]: r["edited"] for r in fingerprints.compare_with_edits(docs.where("doc_id is not null and doc_id != 3")).collect()}
    for k, (doc, text) in enumerate(ordered):
        after, half = ordered[(k + 1) % len(ordered)][1], len(text) // 2
        assert got[doc] == text[: len(text) - half] + after[:half]
    assert fingerprints.compare_with_edits(docs).count() == docs.count()


def test_private_data_is_found_checked_and_replaced(spark):
    # Made-up personal data for the test; card and account numbers are published test numbers.
    texts = [
        "mail x.y@mail.example.com, card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "+1 (555) 555-0100 and 300.1.1.1 or 10.0.0.1; a@b.c_d@e.f",
        "IBAN GB82 WEST 1234 5698 7654 32, ssn 123-45-6789", "order 123-45-6789", "é" * 5 + " 1.2.3.4", "a" * 50_000, "", None,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("s", private_data.private_spans("text"))
    got = {r["id"]: r for r in rows.select("id", private_data.listed(F.col("s")).alias("spans"), private_data.redacted("text", "s").alias("text")).collect()}
    assert got[0]["spans"] == "email:5:25,card:32:51"
    assert got[0]["text"] == "mail [EMAIL], card [CARD] not 4111 1111 1111 1112"
    kinds = [x.split(":")[0] for x in got[1]["spans"].split(",")]
    assert kinds == ["phone", "ip", "email", "email"]
    assert got[2]["spans"] == "iban:5:32,ssn:38:49" and got[3]["spans"] == ""
    assert got[4]["spans"] == "ip:6:13" and got[5]["spans"] == got[6]["spans"] == got[7]["spans"] == ""
    assert got[7]["text"] is None and len(got[5]["text"]) == 50_000


def test_account_numbers_end_before_the_next_word(spark):
    # Published example numbers; the words and numbers behind them are made up for the test.
    texts = ["DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", "GB82 WEST 1234 5698 7654 32 2024", "DE89370400440532013000 GB82WEST12345698765432"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.withColumn("s", private_data.private_spans("text"))
    spans = {r["id"]: r["spans"].split(",") for r in found.select("id", private_data.listed(F.col("s")).alias("spans")).collect()}
    assert "iban:0:27" in spans[0] and "iban:0:27" in spans[1]
    assert {"iban:0:22", "iban:23:45"} <= set(spans[2])


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(2)
    for _ in range(200):
        n = pick.randint(1, 7)
        costs = [pick.choice([-3, -1, -0.5, 0.2, 1, 2]) for _ in range(n)]
        ties = [(pick.randrange(n), pick.randrange(n), pick.choice([0.4, 0.8, 1.7])) for _ in range(pick.randint(0, 12))]

        def total(labels):
            return sum(abs(c) for c, kept in zip(costs, labels) if (c > 0) != kept) + sum(w for a, b, w in ties if labels[a] != labels[b])

        best = min(map(total, itertools.product([True, False], repeat=n)))
        assert total(content.minimum_cut(costs, ties)) == pytest.approx(best)


def test_page_text_without_frames():
    page = """<body><div class="header"><a href="/">Home</a></div><div id=main><h2>Tea &amp; cake</h2>
    <p>We went out <i>early</i> that day and it was raining
    for all of us.<div class="ad">Buy this now, a long advert text with many words in it. It is good.</div><p>Short.</div>
    <section id="comments"><article><p>First! A reader comment that is long enough to pass.</article></section><script>var t="</p>"</script></body>"""
    assert content.main_text(page) == "Tea & cake\nWe went out early that day and it was raining for all of us.\nShort."
    assert content.main_text(None) == content.main_text("") == content.main_text("<p></p></div></b>") == ""


def test_page_whose_article_stands_in_a_form_or_named_wrapper():
    long = "We went out early that day and it was raining for all of us, " * 4 + "so we stayed."
    body = f"<h1>Rain</h1><p>{long}</p><p>Nobody minded.</p><p>{long}</p>"
    want = f"Rain\n{long}\nNobody minded.\n{long}"
    frame = "<nav><a href=/>Home</a></nav><div class=ad>Buy this now, a long advert text.</div>"
    for start in ("<div class='content with-sidebar'>", "<form><div>", "<form><article>", "<div class=banner><article>"):
        assert content.main_text(f"<body>{start}{body}") == want, start
        assert content.main_text(f"<body>{frame}{start}{body}") == want, start
    assert content.main_text(f"<div class=sidebar><p>{long}</p><p>{long}</p></div>") == f"{long}\n{long}"


@pytest.mark.parametrize("name", ["ad", "cookie-notice", "sidebar", "newsletter", "related", "header"])
def test_long_notices_go_and_short_articles_stay(name):
    notice = f"<div class='{name}'>{'We use this box to tell you something else that you may like. ' * 4}</div>"
    long = "We went out early that day and it was raining for all of us, so we stayed in the end."
    recipe = "<h1>Pancakes</h1><p>2 eggs</p><p>1 cup of flour</p><p>Some milk</p><p>Fry it all.</p>"
    lines = "Pancakes\n2 eggs\n1 cup of flour\nSome milk\nFry it all."
    for start, body, want in [
        ("<article>", f"<h1>Rain</h1><p>{long}</p></article>", f"Rain\n{long}"), ("<article>", f"{recipe}</article>", lines),
        ("<div class=content>", f"{recipe}</div>", lines), ("<div>", f"{recipe}</div>", lines),
    ]:
        assert content.main_text(f"<body>{notice}{start}{body}") == want, start
        assert content.main_text(f"<body>{start}{body}{notice}") == want, start
        assert content.main_text(f"<body><nav><a href=/>Home</a></nav>{start}{body}") == want, start


def test_broken_markup_takes_time_in_proportion():
    for part in ("<div>x</span>", "<b>x<hr>", "<li><b>x</i>"):
        start = time.process_time()
        content.main_text(part * 40_000)
        assert time.process_time() - start < 20, part


def test_page_without_the_end_of_its_head():
    text = "We went out early that day and it was raining for all of us."
    for start in ("<body>", "<div>", "<body><div>"):
        assert content.main_text(f"<html><head><title>Rain</title><meta charset=utf-8>{start}<p>{text}</p>") == text


def test_quality_model_learns_from_whole_documents(spark):
    pick = random.Random(5)
    words = ["".join(pick.choice("aeioutnrs") for _ in range(pick.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(300):
        text = [pick.choice(words) for _ in range(200)]
        if i % 3 == 0:  # one bad passage among good ones
            text[64:128] = [pick.choice(words).upper() + "!!" for _ in range(64)]
        rows.append((i, " ".join(text), int(i % 3 != 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.with_quality(docs, quality.fit_quality(docs, labels)).collect()}
    held = [(scores[i], good) for i, _, good in rows if i % 2 == 0]
    good, bad = [s for s, g in held if g], [s for s, g in held if not g]
    assert np.mean([a > b for a in good for b in bad]) > 0.97
    assert 0 <= scores[900] == scores[901] <= 1
    assert quality.fit_quality(docs, labels.limit(0)) is None


def test_repeated_lines_keep_one_occurrence(spark):
    base = "the weather report for northern harbours mentions strong winds tonight along with unusually heavy rainfall"
    rows = [
        (1, f"Unique opening line about several different matters\n{base}", "s", 1), (2, f"{base.upper()}!\nshort line", "s", 1),
        (3, f"short line\n{base.replace('tonight', 'today')}\nshort line", "s", 1), (4, None, "s", 1), (5, "", "s", 1), (None, base, "s", 1),
    ]
    got = {r["doc_id"]: r for r in lines.without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1]["text"] == rows[0][1] and got[2]["text"] == "short line"
    assert got[4]["text"] is None and got[5]["text"] == "" and got[None]["text"] == base
    assert lines.without_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_spans_that_start_together_stand_by_kind(spark):
    rows = spark.createDataFrame([("10.0.0.1@host.example.com",)], "text string")
    got = rows.select(private_data.listed(private_data.private_spans("text")).alias("spans")).first()["spans"]
    assert got == "email:0:25,ip:0:8"


def _edited(pick, words, edits, vocabulary):
    """A copy with so many words replaced, added or cut, and never longer edits than that."""
    out = words[:]
    for _ in range(edits):
        at, kind = pick.randrange(len(out)), pick.choice("rrac")
        out[at : at + (kind != "a")] = [] if kind == "c" else [pick.choice(vocabulary)]
    return out


@pytest.fixture(scope="module")
def copied_lines(spark):
    """Made-up lines with one edited copy each: share of copies found for each similarity and length."""
    pick = random.Random(11)
    vocabulary = ["".join(pick.choice("aeioutnrs") for _ in range(pick.randint(2, 9))) for _ in range(3000)]
    rows, kinds = [], []
    for similarity in (0.8, 0.9, 0.95):
        for length in (10, 20, 40, 128, 256):
            for _ in range(40):
                words = pick.choices(vocabulary, [1 / (k + 5) for k in range(len(vocabulary))], k=length)
                edits = int((1 - similarity) * length + 1e-9)
                copy = _edited(pick, words, edits, vocabulary)
                if edits > 0.2 * max(len(copy), length):
                    copy = words[:-1] + ["x"]
                rows += [(2 * len(kinds), " ".join(words)), (2 * len(kinds) + 1, " ".join(copy))]
                kinds.append((similarity, length))
    gone = {r["doc_id"] for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(k % 2 for k in gone)
    return [(kind, 2 * k + 1 in gone) for k, kind in enumerate(kinds)]


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.95])
def test_edited_lines_are_found(copied_lines, similarity):
    assert np.mean([found for kind, found in copied_lines if kind[0] == similarity]) >= 0.98


def test_long_lines_with_one_more_word_are_found(spark):
    pick = random.Random(12)
    bodies = [[f"word{pick.randrange(10**6)}" for _ in range(n)] for n in (128, 256, 384) for _ in range(20)]
    rows = [(2 * k + i, " ".join(b + ["added"] * i)) for k, b in enumerate(bodies) for i in (0, 1)]
    gone = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in gone.collect()} == set(range(1, len(rows), 2))


def test_edited_lines_are_found_among_many_with_the_same_phrase(spark):
    phrase = "all rights are reserved by the owners named"
    rows = []
    for k in range(400):  # unrelated but for the phrase; every tenth has an edited copy far from it
        name = [f"n{k}x{j}" for j in range(4)]
        rows.append((k, " ".join([phrase, *name])))
        if k % 10 == 0:
            rows.append((1000 + k, " ".join([phrase, f"x{k}", *name[1:]])))
    gone = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"] for r in gone.collect()} == {1000 + k for k in range(0, 400, 10)}


def _word_edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


@pytest.mark.parametrize("block", [50, 1000])
def test_repeats_among_many_variants_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lines, "BLOCK", block)
    pick = random.Random(5)
    texts = []  # made-up lines from two templates, some with a copy in which two words differ
    for k in range(240):
        words = [f"t{k % 2}w{j}" for j in range(10)] + [f"own{k}x{j}" for j in range(3)]
        texts.append(words)
        if k % 3 == 0:
            copy = words[:]
            for at in (pick.randrange(10), 10):
                copy[at] = f"new{k}y{at}"
            texts.append(copy)
    pick.shuffle(texts)
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if root[a] != root[b] and len({*texts[a]} & {*texts[b]}) >= 11 and _word_edits(texts[a], texts[b]) <= 2:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    gone = lines.repeated_lines(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert {r["doc_id"]: r["kept_doc"] for r in gone.collect()} == {i: r for i, r in enumerate(root) if i != r}


def test_lines_are_compared_a_part_at_a_time(spark, monkeypatch):
    most, joined = [], lines._neighbours
    monkeypatch.setattr(lines, "_neighbours", lambda shared, similarity: most.append(shared.count()) or joined(shared, similarity))
    # Made-up lines, each with a copy in which one word differs.
    texts = [" ".join(f"w{i}x{j}" if j != odd else "other" for j in range(12)) for i in range(60) for odd in (3, 99)]
    gone = lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in gone.collect()) == list(range(1, 120, 2))
    assert max(most) < sum(most) / 2


def test_short_lines_and_lines_without_spaces_are_repeated_if_equal(spark):
    rows = [(1, "All rights reserved.\n---\n日本語の長い一行です"), (2, "all rights reserved\n---\n日本語の長い一行です\nAll rights"), (3, "\n\n")]
    got = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "---\nAll rights", 3: "\n\n"}


def test_near_documents_equal_brute_force(spark, docs):
    pick = random.Random(9)
    texts = []
    for _ in range(12):
        words = [f"w{pick.randrange(5000)}" for _ in range(pick.choice([3, 8, 60, 300]))]
        for _ in range(pick.choice([1, 2, 9])):
            copy = words[:]
            for _ in range(pick.choice([0, 0, 1, 3, 8])):
                copy[pick.randrange(len(copy))] = "x"
            texts.append(" ".join(copy))
    texts += ["", None, " "]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min([root[i], *(root[j] for j in near[i])]) for i in range(len(texts))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_documents.near_documents(rows).collect()}
    assert got == {i: (root[i], len(near[i])) for i in range(len(texts))}
    assert near_documents.near_documents(docs).count() >= docs.count()
    assert near_documents.near_documents(docs.limit(0)).count() == 0


def test_nearest_vectors_with_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 8)).astype("float32")
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] + [1.0] * 7), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest(frame, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 600, 20):
        score = vectors.astype(float) @ vectors[q].astype(float)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -score))[:10]) & set(got[q]))
    assert set(got) == set(range(0, 600, 20)) and hits / 300 >= 0.9


def test_modules_have_no_python_udf_in_native_operators():
    import inspect

    for module in (fingerprints, lines, private_data):
        assert not re.search("udf|mapIn|applyIn|rdd", inspect.getsource(module))
