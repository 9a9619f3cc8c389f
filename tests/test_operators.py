"""Distributed ranking and evaluation operators against brute-force answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesflow.operators.evaluation import lift_at_k, roc_auc, score_bands, stratified_split
from salesflow.operators.latest import first_per_key
from salesflow.operators.ranking import (
    with_global_position,
    with_group_running_total,
    with_running_total,
)


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_global_position_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20)) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, v int").repartition(7)
    got = {r["id"]: r["p"] for r in with_global_position(df, [F.col("v").desc(), F.col("id").asc()], "p").collect()}
    want = {i: k + 1 for k, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_running_totals_plain_and_grouped(spark):
    rows = [(i, i % 3, float((i * 37) % 11) - 5) for i in range(120)]
    df = spark.createDataFrame(rows, "id bigint, g int, v double").repartition(5)
    run = {r["id"]: r["t"] for r in with_running_total(df, [F.col("id").asc()], "v", "t").collect()}
    acc = 0.0
    for i, _, v in rows:
        acc += v
        assert abs(run[i] - acc) < 1e-9
    grouped = {r["id"]: r["t"] for r in with_group_running_total(df, ["g"], [F.col("id").asc()], "v", "t").collect()}
    sums = {}
    for i, g, v in rows:
        sums[g] = sums.get(g, 0.0) + v
        assert abs(grouped[i] - sums[g]) < 1e-9


def test_auc_with_ties_and_one_class(spark):
    rnd = random.Random(3)
    pairs = [(rnd.choice([0.1, 0.2, 0.3, 0.4]), rnd.randint(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(pairs, "score double, label int")
    assert abs(roc_auc(df).first()["auc"] - brute_auc(pairs)) < 1e-12
    same = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.5, 0)], "score double, label int")
    assert roc_auc(same).first()["auc"] == 0.5
    one = spark.createDataFrame([(0.5, 1), (0.7, 1)], "score double, label int")
    assert roc_auc(one).first()["auc"] is None


def test_bands_for_six_rows(spark):
    df = spark.createDataFrame([(i, 0.1 * i) for i in range(1, 7)], "customer_id bigint, score double")
    sizes = {r["band"]: r["count"] for r in score_bands(df, ("cold", "warm", "hot", "very_hot")).groupBy("band").count().collect()}
    assert sizes == {"cold": 2, "warm": 1, "hot": 1, "very_hot": 2}
    single = spark.createDataFrame([(1, 0.3)], "customer_id bigint, score double")
    assert score_bands(single, ("cold", "warm", "hot", "very_hot")).first()["band"] == "cold"


def test_stratified_split_sizes_and_reproducibility(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "customer_id bigint, label int")
    a = stratified_split(df.repartition(3)).collect()
    b = stratified_split(df.repartition(9).orderBy(F.rand(1))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for label in (0, 1):
        n = sum(1 for _, y in rows if y == label)
        hold = sum(1 for r in a if r["label"] == label and r["is_holdout"])
        assert abs(hold - 0.25 * n) <= 1
        folds = [sum(1 for r in a if r["label"] == label and r["fold"] == k) for k in range(5)]
        assert max(folds) - min(folds) <= 1


def test_lift_ties_break_by_id(spark):
    df = spark.createDataFrame(
        [(1, 0.9, 1), (2, 0.5, 0), (3, 0.5, 1), (4, 0.1, 0)], "customer_id bigint, score double, label int"
    )
    r = lift_at_k(df, 2).first()
    assert r["hits"] == 1 and r["base_rate"] == 0.5 and r["lift"] == 1.0


def test_first_per_key_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [("A", None, 1), ("A", "2026-08-31", 2), ("B", None, 3)], "sku string, d string, v int"
    ).withColumn("d", F.to_date("d"))
    got = {r["sku"]: r["v"] for r in first_per_key(df, ["sku"], [F.col("d").desc_nulls_last()]).collect()}
    assert got == {"A": 2, "B": 3}
