"""Lost revenue, portfolio gaps, confirmed calls and call briefs on rows made up for each rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesflow.jobs import lookups
from salesflow.jobs.context import Run
from salesflow.plans import coverage
from salesflow.sources.lake import replace_table

D = dt.date
MONEY = "decimal(18,2)"


def test_weeks_without_stock_are_measured_by_those_with_stock(spark):
    monday = [D(2026, 6, 1) + dt.timedelta(7 * k) for k in range(5)]
    stock = spark.createDataFrame(
        [
            ("a", monday[0], False), ("a", monday[0], False),  # a repeated snapshot counts once
            ("a", monday[1], True), ("a", monday[2], False), ("a", monday[3], True),
            ("a", monday[4], True),  # this week isn't over yet
            ("b", monday[0], True), ("c", monday[0], False), ("unknown", monday[0], True), ("a", None, True),
        ],
        "sku string, snapshot_date date, is_stockout boolean",
    )
    products = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "sku string, brand string")
    sales = spark.createDataFrame(
        [
            ("a", D(2026, 6, 1), Decimal(10)), ("a", D(2026, 6, 7), Decimal("5.01")), ("a", D(2026, 6, 8), Decimal(2)),
            ("a", D(2026, 5, 31), Decimal(99)), ("c", D(2026, 6, 28), Decimal(1)),
        ],
        f"sku string, order_date date, revenue {MONEY}",
    )
    got = {r["sku"]: tuple(r)[1:] for r in coverage.stockout_lost_revenue(stock, products, sales).collect()}
    money = [Decimal(x) for x in ("2.00", "15.01", "15.01", "13.01")]
    assert got == {"a": ("A", 2, 2, *money), "b": ("B", 1, 0, Decimal(0), Decimal(0), None, None)}


def test_each_customer_without_a_seller_has_the_first_cause(spark):
    customers = spark.createDataFrame(
        [(k, f"c{k}", None, None, Decimal(0)) for k in range(1, 7)],
        f"customer_id long, customer_name string, last_order_date date, days_idle int, net_revenue {MONEY}",
    )
    held = spark.createDataFrame(
        [
            (1, 7, True, False), (1, 8, False, True),  # looked after
            (2, 8, False, True), (2, 9, True, False),  # orphaned comes before an unknown seller
            (3, 9, True, False), (4, 7, False, False), (4, 8, False, False), (99, 7, False, True),
        ],
        "customer_id long, seller_id long, is_current boolean, is_orphaned boolean",
    )
    sellers = spark.createDataFrame([(7,), (8,)], "seller_id long")
    got = {r["customer_id"]: r["cause"] for r in coverage.portfolio_gaps(customers, held, sellers).collect()}
    assert got == {2: "orphaned", 3: "unknown_seller", 4: "ended", 5: "never_assigned", 6: "never_assigned"}


def test_briefs_call_every_lookup_for_every_queued_customer(spark, small):
    lake = Run(spark, small).lake
    tables = {
        "call_queue": (
            [(7, k, 100 + k, "Ana", "Recife", 0.9, "hot", "idle", None) for k in range(1, 8)],
            "seller_id long, call_order int, customer_id long, customer_name string, city string, score double, band string, reason string, suggestion_sku string",
        ),
        "customer_contexts": ([(100 + k, f"c{k}", k, 0) for k in range(1, 9)], "customer_id long, customer_name string, days_idle int, open_opportunities long"),
        "product_suggestions": (
            [(101, k, f"S{k}", "x", 3, D(2026, 1, 1), None) for k in (1, 2)],
            "customer_id long, rank int, sku string, description string, total_quantity long, last_purchase date, balance int",
        ),
        "product_availability": ([("S1", True), ("S2", False)], "sku string, is_discontinued boolean"),
    }
    for name, (rows, schema) in tables.items():
        replace_table(lake, spark.createDataFrame(rows, schema), "gold", name)
    lookups.create_lookups(lake)
    got = spark.sql(lookups.BRIEFS.format(gold=lake.database("gold"))).collect()
    assert sorted((r["customer_id"], r["rank"], r["sku"], r["is_discontinued"]) for r in got) == [
        (101, 1, "S1", True), (101, 2, "S2", False), *[(100 + k, 0, None, None) for k in range(2, 8)]
    ]
    for name, f in lookups.LOOKUPS.items():
        assert spark.sql(f"SELECT * FROM {name}({', '.join(['NULL'] * len(f.parameters))})").isEmpty()
        described = " ".join(r[0] for r in spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect())
        assert f.comment in described and all(text in described for _, text in f.parameters.values())
