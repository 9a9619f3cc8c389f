"""The stream of call outcomes over several deliveries, repeats and a stop. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from salesflow.streaming import outcomes as stream

AT = dt.datetime(2026, 8, 24, 12)


def rows(*items: tuple[str, str, int]) -> list[tuple]:
    """(customer, status, minutes after the first call)"""
    return [(c, "Ana", s, None, "2026-08-24", AT + dt.timedelta(minutes=m)) for c, s, m in items]


@pytest.fixture
def deliver(spark, tmp_path):
    """Replaces the one submission table by new rows, as the export does."""
    table = str(tmp_path / "call_submissions.parquet")

    def replace(items: list[tuple]) -> None:
        spark.createDataFrame(items, stream.SUBMISSION).coalesce(1).write.mode("overwrite").parquet(table)

    return replace


def statuses(df) -> dict[int, str]:
    return {r["customer_id"]: r["status"] for r in df.collect()}


def test_new_deliveries_count_and_repeated_ones_do_not(spark, tmp_path, deliver):
    folder = None
    deliver(rows(("1", "sold", 5), ("2", "no_answer", 0), ("x", "sold", 0), ("2", "no_answer", 0)))
    assert statuses(stream.outcome_stream_latest(spark, str(tmp_path))) == {1: "sold", 2: "no_answer"}
    again = stream.outcome_stream_latest(spark, str(tmp_path))
    assert statuses(again) == {1: "sold", 2: "no_answer"}
    folder = again.inputFiles()[0].split("/latest/")[0]
    assert spark.read.parquet(f"{folder}/log").count() == 3 and spark.read.parquet(f"{folder}/quarantine").count() == 1
    # The second delivery has an older call of customer 1, a newer one of customer 2, and a new customer.
    deliver(rows(("1", "considering", 1), ("2", "sold", 9), ("3", "not_interested", 2)))
    assert statuses(stream.outcome_stream_latest(spark, str(tmp_path))) == {1: "sold", 2: "sold", 3: "not_interested"}
    changed = spark.read.parquet(f"{folder}/latest").where("batch > 0 and customer_id = 3")
    assert changed.count() == 1 and spark.read.parquet(f"{folder}/log").count() == 6


def test_a_delivery_without_rows(spark, tmp_path, deliver):
    deliver([])
    assert stream.outcome_stream_latest(spark, str(tmp_path)).count() == 0
