"""Landing gates and the publication of tables, on made-up files and rows."""

from __future__ import annotations

from dataclasses import replace

import pytest

from salesflow.config import DEFAULT
from salesflow.jobs import gold
from salesflow.plans.quality import QualityError
from salesflow.sources.lake import Lake, append_history, discarded_if_stopped, register, replace_table, stage


def write(folder, system: str, feed: str, text: str) -> None:
    (folder / system).mkdir(exist_ok=True)
    (folder / system / f"{feed}.csv").write_text(text)


def test_a_table_changes_from_one_version_to_the_next(spark):
    lake = Lake.of(spark, "versions_")
    one, two = spark.createDataFrame([(1, 5)], "a int, part int"), spark.createDataFrame([("x", 2.5, 5)], "b string, a double, part int")
    append_history(lake, one, "gold", "t")  # a real table of the name gives way
    replace_table(lake, one, "gold", "t", "v1", ["part"], "First", {"a": "It's one"})
    staged = stage(lake, two, "gold", "t", "v2")
    assert lake.table("gold", "t").columns == ["a", "part"]
    register(staged, "Second")
    assert tuple(lake.table("gold", "t").first()) == ("x", 2.5, 5)
    assert spark.catalog.getTable(lake.table_name("gold", "t")).description == "Second"


def test_a_stopped_refresh_keeps_only_what_it_published(spark, tmp_path):
    lake, rows = Lake(spark, str(tmp_path), "stopped_"), spark.range(3)
    earlier = stage(lake, rows, "gold", "earlier", "v1")
    published = replace_table(lake, rows, "gold", "t", "v1")
    with pytest.raises(QualityError), discarded_if_stopped(lake):
        replace_table(lake, rows.limit(1), "gold", "report", "v2")
        stage(lake, rows.limit(2), "gold", "t", "v2")
        raise QualityError("stopped")
    assert sorted(str(p.relative_to(tmp_path)) for p in tmp_path.glob("gold/*/*")) == [
        "gold/earlier/version=v1", "gold/report/version=v2", "gold/t/version=v1",
    ]
    replace_table(lake, rows.limit(1), "gold", "t", "v3")
    assert (published.count(), lake.table("gold", "t").count(), earlier.read().count()) == (3, 1, 3)


def test_failed_assertions_leave_a_report_and_nothing_else(spark, small):
    settings = replace(DEFAULT, fact_rows_range=(0, 0))
    with pytest.raises(QualityError, match="fact_row_count"):
        gold.gold_assertions(spark, small, settings)
    report = {r["check_name"]: r["passed"] for r in Lake.of(spark).table("gold", "assertion_report").collect()}
    assert len(report) == 9 and [n for n, passed in report.items() if not passed] == ["fact_row_count"]
