"""Queue ranking and call-outcome rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesflow.functions.measures import ratio
from salesflow.plans import queue as cq
from salesflow.plans.quality import QualityError, check_queue, enforce

SUBMISSION = "customer_id string, seller_name string, status string, comment string, as_of string, submitted_at timestamp"


def test_rank_queue_tie_at_k_admits_lower_id(spark):
    rows = [(3, 1, "Ana", 0.9, "hot"), (2, 1, "Ana", 0.5, "warm"), (1, 2, "Ana", 0.5, "warm")]
    eligible = spark.createDataFrame(rows, "customer_id bigint, seller_id bigint, seller_name string, score double, band string")
    out = {r["customer_id"]: r for r in cq.rank_queue(eligible, 2).collect()}
    assert set(out) == {3, 1}
    # Sellers sharing a name are numbered apart.
    assert out[3]["call_order"] == 1 and out[1]["call_order"] == 1


def test_replenishment_boundary_90_and_91_days(spark):
    as_of = dt.date(2026, 8, 31)
    fact = spark.createDataFrame(
        [
            (1, "B", "S1", 2, as_of - dt.timedelta(days=90), False),
            (1, "B", "S2", 5, as_of - dt.timedelta(days=91), False),
            (1, "B", "S3", 1, as_of - dt.timedelta(days=200), True),
        ],
        "customer_id bigint, brand string, sku string, quantity int, order_date date, is_return boolean",
    ).withColumn("revenue", F.lit(1).cast("decimal(18,2)"))
    brands = cq.preferred_brand(fact)
    got = [r["sku"] for r in cq.replenishment_candidates(fact, brands, as_of, 90).collect()]
    assert got == ["S2"]


def test_queue_check_finds_blank_reason_and_score_out_of_range(spark):
    queue = spark.createDataFrame([(1, "due", 0.4), (2, " ", 1.2)], "customer_id bigint, reason string, score double")
    report = {r["check_name"]: r["passed"] for r in check_queue(queue, 2).collect()}
    assert report == {"row_count": True, "blank_reason": False, "score_out_of_range": False}
    with pytest.raises(QualityError, match="blank_reason, score_out_of_range"):
        enforce(check_queue(queue, 2))


def test_ratio_is_rounded_once(spark):
    row = spark.createDataFrame([("1751549.62", "1000000.00")], "n string, d string").select(
        F.sum(F.col("n").cast("decimal(18,2)")).alias("n"), F.sum(F.col("d").cast("decimal(18,2)")).alias("d")
    ).select(ratio("n", "d", 4).alias("rounded"), ratio("n", "d").alias("full"), ratio("n", F.lit(0), 4).alias("none")).first()
    assert (row["rounded"], row["full"], row["none"]) == (1.7515, 1.75154962, None)
