"""Edge cases of the silver cleaning functions, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesflow.plans import clean
from salesflow.plans.quality import check_constraints, customer_rules

CUSTOMER_SCHEMA = (
    "customer_id bigint, tax_id string, customer_name string, segment string, city string, "
    "state string, district string, registered_on string, is_active string"
)


def test_dedupe_keeps_oldest_and_lists_the_rest(spark):
    rows = [
        (10, "12.345.678/0001-90", "  casa   ROSA  ltda ", "perfumery", "A", "SP", None, "2020-01-05", "S"),
        (9, "12345678000190", "Casa Rosa", "perfumery", "A", "SP", None, "05/01/2020", "N"),
        (11, " 12345678000190 ", "x", "kiosk", "B", "RJ", None, "2021-01-01", "S"),
    ]
    out = clean.clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()
    assert len(out) == 1
    assert out[0]["customer_id"] == 9
    assert out[0]["duplicate_ids"] == [10, 11]
    assert out[0]["registered_on"] == dt.date(2020, 1, 5)


def test_tax_id_padding_truncation_and_bad_dates(spark):
    rows = [
        (1, "", "a", "s", "c", "SP", None, "31/02/2020", "S"),
        (2, "123456789012345", "b", "s", "c", "SP", None, "2020-2-3", "S"),
        (3, None, "c", "s", "c", "SP", None, "2020-02-03", None),
    ]
    out = {r["customer_id"]: r for r in clean.clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()}
    assert out[1]["tax_id"] == "0" * 14
    assert out[1]["registered_on"] is None
    assert out[2]["tax_id"] == "12345678901234"
    assert out[2]["registered_on"] is None
    assert out[3]["tax_id"] is None and out[3]["is_active"] is None
    report = {r["check_name"]: r for r in check_constraints(
        clean.clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)), customer_rules()
    ).collect()}
    # The NULL tax id breaks the length rule; two customers lack a valid registration date.
    assert report["tax_id_length_14"]["actual"] == 1
    assert report["registered_on_present"]["actual"] == 2


def test_name_normalisation(spark):
    rows = [(1, "1", "  emporio   da  SILVA   ltda ", "s", "c", "SP", None, "2020-01-01", "S")]
    out = clean.clean_customers(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).first()
    assert out["customer_name"] == "Emporio Da Silva Ltda"


def test_orders_cancelled_net_value_and_two_date_formats(spark):
    rows = [
        (1, 5, 7, "2025-03-04", "web", "cancelled", "100.00"),
        (2, 5, 7, "04/03/2025", "web", "invoiced", "-12.50"),
        (3, 5, 7, "2025-02-30", "web", "Cancelled", "1.00"),
    ]
    schema = "order_id bigint, customer_id bigint, seller_id bigint, order_date string, channel string, status string, total string"
    out = {r["order_id"]: r for r in clean.clean_orders(spark.createDataFrame(rows, schema)).collect()}
    assert out[1]["is_cancelled"] and out[1]["net_value"] == 0
    assert out[2]["order_date"] == dt.date(2025, 3, 4) and str(out[2]["net_value"]) == "-12.50"
    assert out[3]["order_date"] is None and out[3]["year"] is None and not out[3]["is_cancelled"]


def test_items_returns_unknown_sku_and_bad_quantity(spark):
    items = spark.createDataFrame(
        [(1, 1, "A", "-2", "10.00", "0.00", "-20.00"), (2, 1, "Z", "3", "1.00", "5.00", "2.85")],
        "item_id bigint, order_id bigint, sku string, quantity string, unit_price string, discount_pct string, gross_amount string",
    )
    products = spark.createDataFrame([("A", "N")], "sku string, is_active string")
    out = {r["item_id"]: r for r in clean.clean_order_items(items, products).collect()}
    assert out[1]["is_return"] and out[1]["abs_quantity"] == 2 and out[1]["is_discontinued"]
    assert not out[2]["is_discontinued"]
    bad = spark.createDataFrame(
        [(3, 1, "A", "x", "1.00", "0.00", "1.00")],
        "item_id bigint, order_id bigint, sku string, quantity string, unit_price string, discount_pct string, gross_amount string",
    )
    with pytest.raises(PySparkException):
        clean.clean_order_items(bad, products).collect()


def test_assignments_flags(spark):
    sellers = spark.createDataFrame(
        [(1, "2025-01-31"), (2, None), (3, "")], "seller_id bigint, terminated_on string"
    )
    rows = [(10, 100, 1, "2020-01-01", None), (11, 100, 2, "2020-01-01", None),
            (12, 101, 2, "2019-01-01", "2020-01-01"), (13, 102, 9, "2020-01-01", None),
            (14, 103, 3, "2020-01-01", None)]
    a = spark.createDataFrame(rows, "assignment_id bigint, customer_id bigint, seller_id bigint, started_on string, ended_on string")
    out = {r["assignment_id"]: r for r in clean.clean_assignments(a, sellers).collect()}
    assert out[10]["is_orphaned"] and not out[10]["is_current"]
    assert out[11]["is_current"] and not out[11]["is_orphaned"]
    assert not out[12]["is_current"] and not out[12]["is_orphaned"]
    assert out[13]["is_current"]  # unknown seller counts as not terminated
    assert out[14]["is_current"]  # empty termination text is not a termination


def test_stock_recomputes_stockout(spark):
    raw = spark.createDataFrame(
        [("2026-08-31", "A", "0", "N"), ("2026-08-31", "A", "0", "N"), ("2026-08-24", "B", "5", "S")],
        "snapshot_date string, sku string, balance string, stockout_flag string",
    )
    out = clean.clean_stock(raw)
    assert out.count() == 3
    assert out.where(F.col("is_stockout")).count() == 2
    assert "stockout_flag" not in out.columns
