"""SQL table functions and the audit of descriptions, over small published tables."""

from __future__ import annotations

import pytest

from salesflow.jobs.context import Run
from salesflow.jobs.gold import documentation_audit
from salesflow.jobs.lookups import create_lookups
from salesflow.sources.lake import replace_table


def test_lookups_are_callable_from_sql(spark, small):
    lake = Run(spark, small).lake
    queue = "seller_id bigint, call_order int, customer_id bigint, customer_name string, city string, score double, band string, reason string, suggestion_sku string"
    tables = {
        "call_queue": ([(7, k, 100 + k, "Ana", "Recife", 0.9, "hot", "idle", None) for k in range(1, 8)], queue),
        "customer_contexts": ([(101, "Ana", None), (102, "Rui", 0.5)], "customer_id bigint, customer_name string, score double"),
        "product_suggestions": ([(101, k, f"S{k}") for k in range(1, 4)], "customer_id bigint, rank int, sku string"),
        "product_availability": ([("S1", True, None), ("S2", False, 4)], "sku string, is_discontinued boolean, balance int"),
    }
    for name, (rows, schema) in tables.items():
        replace_table(lake, spark.createDataFrame(rows, schema), "gold", name)
    create_lookups(lake)

    def rows(call: str) -> list[tuple]:
        return sorted(map(tuple, spark.sql(f"SELECT * FROM {call}").collect()))

    assert [r[0] for r in rows("seller_priorities(7)")] == [1, 2, 3, 4, 5]
    assert [r[1] for r in rows("seller_priorities(7, 2)")] == [101, 102]
    assert rows("seller_priorities(8)") == []
    assert rows("customer_context(101)") == [(101, "Ana", None)]
    assert [r[2] for r in rows("suggest_products(101, 2)")] == ["S1", "S2"]
    assert rows("check_availability('S2')") == [("S2", False, 4)]


def test_audit_names_what_has_no_description(spark, small):
    lake = Run(spark, small).lake
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    replace_table(lake, df, "gold", "described", comment="Both", column_comments={"a": "First", "b": "Second"})
    assert documentation_audit(lake, ["described"]).first()["coverage"] == 1.0
    replace_table(lake, df, "gold", "described", column_comments={"a": "First"})
    with pytest.raises(RuntimeError, match=r"without description: described, described\.b$"):
        documentation_audit(lake, ["described"])
