"""Silver layer: type, normalise and flag the raw feeds.

Each function maps one raw table (all text, ids as numbers or text) to its
typed form with an explicit projection. Rows are never repaired; flags make
the problems visible instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.config import DEFAULT, Settings
from salesflow.functions import (
    flag,
    identifier,
    integer,
    iso_date,
    money,
    percent,
    person_name,
    tax_id,
    two_format_date,
)
from salesflow.operators.latest import dedupe_keep_oldest


def stamp_lineage(df: DataFrame, source: DataFrame) -> DataFrame:
    """Add processing time and the source table's row count.

    The count is a one-row aggregate joined to every row (a broadcast
    nested-loop join against a single row).
    """
    rows = source.agg(F.count(F.lit(1)).alias("source_rows"))
    return df.crossJoin(F.broadcast(rows)).withColumn("processed_at", F.current_timestamp())


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalise tax id, name, dates and flag; keep one customer per tax id."""
    typed = raw.select(
        identifier("customer_id").alias("customer_id"),
        tax_id("tax_id").alias("tax_id"),
        person_name("customer_name").alias("customer_name"),
        F.col("segment").cast("string").alias("segment"),
        F.col("city").cast("string").alias("city"),
        F.col("state").cast("string").alias("state"),
        F.col("district").cast("string").alias("district"),
        two_format_date("registered_on").alias("registered_on"),
        flag("is_active").alias("is_active"),
    )
    kept = dedupe_keep_oldest(typed, "tax_id", "registered_on", "customer_id", "duplicate_ids")
    return kept.select(
        "customer_id",
        "tax_id",
        "customer_name",
        "segment",
        "city",
        "state",
        "district",
        "registered_on",
        "is_active",
        "duplicate_ids",
    )


def clean_orders(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Type order headers; a cancelled order's net value is 0."""
    typed = raw.select(
        identifier("order_id").alias("order_id"),
        identifier("customer_id").alias("customer_id"),
        identifier("seller_id").alias("seller_id"),
        two_format_date("order_date").alias("order_date"),
        F.col("channel").cast("string").alias("channel"),
        F.col("status").cast("string").alias("status"),
        money("total").alias("total"),
    )
    cancelled = F.coalesce(F.col("status") == F.lit(settings.cancelled_status), F.lit(False))
    return typed.select(
        "*",
        cancelled.alias("is_cancelled"),
        F.when(cancelled, F.lit(0).cast("decimal(18,2)"))
        .otherwise(F.col("total"))
        .cast("decimal(18,2)")
        .alias("net_value"),
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Type the product catalogue; text columns stay exactly as delivered."""
    return raw.select(
        F.col("sku").cast("string").alias("sku"),
        F.col("description").cast("string").alias("description"),
        F.col("category").cast("string").alias("category"),
        F.col("brand").cast("string").alias("brand"),
        F.col("scent_family").cast("string").alias("scent_family"),
        money("list_price").alias("list_price"),
        money("unit_cost").alias("unit_cost"),
        F.col("unit").cast("string").alias("unit"),
        flag("is_active").alias("is_active"),
        iso_date("launched_on").alias("launched_on"),
    )


def type_order_items(raw: DataFrame) -> DataFrame:
    """Typed item columns with the return flag, without the catalogue lookup."""
    return raw.select(
        identifier("item_id").alias("item_id"),
        identifier("order_id").alias("order_id"),
        F.col("sku").cast("string").alias("sku"),
        integer("quantity").alias("quantity"),
        money("unit_price").alias("unit_price"),
        percent("discount_pct").alias("discount_pct"),
        money("gross_amount").alias("gross_amount"),
    ).withColumn("is_return", F.col("quantity") < 0)


def clean_order_items(raw: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Type items; returns keep their negative quantity.

    An item is discontinued when the raw product flag is exactly ``N``; an
    unknown SKU is not. The product side is one row per SKU.
    """
    inactive = raw_products.select(
        F.col("sku").cast("string").alias("_sku"),
        (F.col("is_active") == F.lit("N")).alias("_inactive"),
    )
    items = type_order_items(raw)
    joined = items.join(inactive, items["sku"] == inactive["_sku"], "left")
    return joined.select(
        "item_id",
        "order_id",
        "sku",
        "quantity",
        F.abs("quantity").alias("abs_quantity"),
        "is_return",
        "unit_price",
        "discount_pct",
        "gross_amount",
        F.coalesce(F.col("_inactive"), F.lit(False)).alias("is_discontinued"),
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Type the seller register; a zero target is kept."""
    return raw.select(
        identifier("seller_id").alias("seller_id"),
        F.col("seller_name").cast("string").alias("seller_name"),
        F.col("region").cast("string").alias("region"),
        F.col("state").cast("string").alias("state"),
        iso_date("hired_on").alias("hired_on"),
        iso_date("terminated_on").alias("terminated_on"),
        money("monthly_target").alias("monthly_target"),
    )


def clean_assignments(raw: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Flag current and orphaned assignments without repairing them.

    A seller is terminated when its raw termination text is present and not
    empty; an unknown seller counts as not terminated.
    """
    terminated = raw_sellers.select(
        identifier("seller_id").alias("_seller"),
        (
            F.col("terminated_on").isNotNull() & (F.col("terminated_on") != F.lit(""))
        ).alias("_terminated"),
    )
    typed = raw.select(
        identifier("assignment_id").alias("assignment_id"),
        identifier("customer_id").alias("customer_id"),
        identifier("seller_id").alias("seller_id"),
        iso_date("started_on").alias("started_on"),
        iso_date("ended_on").alias("ended_on"),
    )
    joined = typed.join(terminated, typed["seller_id"] == terminated["_seller"], "left")
    gone = F.coalesce(F.col("_terminated"), F.lit(False))
    open_row = F.col("ended_on").isNull()
    return joined.select(
        "assignment_id",
        "customer_id",
        "seller_id",
        "started_on",
        "ended_on",
        (open_row & ~gone).alias("is_current"),
        (open_row & gone).alias("is_orphaned"),
    )


def clean_opportunities(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Type opportunities; won and lost come from the two closed stages."""
    return raw.select(
        identifier("opportunity_id").alias("opportunity_id"),
        identifier("customer_id").alias("customer_id"),
        identifier("seller_id").alias("seller_id"),
        F.col("origin").cast("string").alias("origin"),
        iso_date("opened_on").alias("opened_on"),
        F.col("stage").cast("string").alias("stage"),
        integer("probability_pct").alias("probability_pct"),
        money("estimated_value").alias("estimated_value"),
        iso_date("closed_on").alias("closed_on"),
        integer("cycle_days").alias("cycle_days"),
        F.col("loss_reason").cast("string").alias("loss_reason"),
        F.coalesce(F.col("stage") == F.lit(settings.won_stage), F.lit(False)).alias("is_won"),
        F.coalesce(F.col("stage") == F.lit(settings.lost_stage), F.lit(False)).alias("is_lost"),
    )


def clean_visits(raw: DataFrame) -> DataFrame:
    """Type visits as delivered; repeated rows stay."""
    return raw.select(
        identifier("visit_id").alias("visit_id"),
        identifier("customer_id").alias("customer_id"),
        identifier("seller_id").alias("seller_id"),
        iso_date("visited_on").alias("visited_on"),
        F.col("result").cast("string").alias("result"),
        integer("minutes").alias("minutes"),
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Type payments; a NULL paid date means unpaid."""
    return raw.select(
        identifier("payment_id").alias("payment_id"),
        identifier("order_id").alias("order_id"),
        F.col("method").cast("string").alias("method"),
        integer("instalments").alias("instalments"),
        money("amount").alias("amount"),
        percent("fee_pct").alias("fee_pct"),
        money("net_amount").alias("net_amount"),
        iso_date("due_on").alias("due_on"),
        iso_date("paid_on").alias("paid_on"),
        F.col("status").cast("string").alias("status"),
    )


def clean_stock(raw: DataFrame) -> DataFrame:
    """Type snapshots; stockout is recomputed from the balance."""
    balance = integer("balance")
    return raw.select(
        iso_date("snapshot_date").alias("snapshot_date"),
        F.col("sku").cast("string").alias("sku"),
        balance.alias("balance"),
        (balance == 0).alias("is_stockout"),
    )
