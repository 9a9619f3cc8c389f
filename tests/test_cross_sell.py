"""Suggestions from what similar customers buy, on a few made-up purchases."""

from __future__ import annotations

from salesflow.plans.cross_sell import cross_sell_suggestions, product_likeness


def test_suggestions_are_new_offered_and_ranked(spark):
    purchases = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "a"), (3, "b"), (3, "d"), (4, "e"), (5, "a")], "customer_id long, sku string"
    )
    products = spark.createDataFrame(
        [("a", "A", False), ("b", "B", False), ("c", None, False), ("d", "D", True), ("e", "E", False)],
        "sku string, description string, is_discontinued boolean",
    )
    stock = spark.createDataFrame([("b", 0)], "sku string, balance int")
    likeness = product_likeness(purchases)
    assert {(r["sku"], r["other"]): round(r["likeness"], 6) for r in likeness.where("sku < other").collect()} == {
        ("a", "b"): 0.707107, ("a", "c"): 0.5, ("a", "d"): 0.5, ("b", "d"): 0.707107,
    }
    got = sorted(map(tuple, cross_sell_suggestions(purchases, likeness, products, stock).collect()))
    assert got == [  # customer 4 shares nothing with others; d is discontinued
        (1, 1, "c", None, 0.5, None), (2, 1, "b", "B", 0.707107, 0), (3, 1, "c", None, 0.5, None),
        (5, 1, "b", "B", 0.707107, 0), (5, 2, "c", None, 0.5, None),
    ]
    assert len(cross_sell_suggestions(purchases, likeness, products, stock, 1).collect()) == 4
    empty = purchases.limit(0)
    assert cross_sell_suggestions(empty, product_likeness(empty), products, stock).count() == 0


def test_matrices_and_joins_give_the_same(spark):
    purchases = spark.range(4000).selectExpr("id % 97 AS customer_id", "concat('p', cast(pow(id % 211, 2) AS int) % 61) AS sku").distinct()
    products = purchases.selectExpr("sku", "'' AS description", "sku LIKE '%7' AS is_discontinued").distinct()
    stock = spark.createDataFrame([("p1", 3)], "sku string, balance int")
    found = []
    for most_in_matrix in (100, 10):
        likeness = product_likeness(purchases, most_in_matrix)
        rows = cross_sell_suggestions(purchases, likeness, products, stock, 5, most_in_matrix)
        assert ("MapInArrow" in rows._jdf.queryExecution().toString()) == (most_in_matrix == 100)
        found.append(sorted(map(tuple, rows.collect()), key=str))
    assert found[0] == found[1] and len(found[0]) > 97
