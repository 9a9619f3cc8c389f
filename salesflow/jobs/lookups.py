"""SQL table functions over the published queue, and the call briefs that assistants build from them.

``SELECT * FROM seller_priorities(1005, 5)`` and the like read tables that the weekly
job has stored, so a call is a filtered scan, and ``LATERAL`` calls one for every row of
a query. A NULL or unknown argument gives no rows. The functions belong to the session:
one that finds the tables published needs ``create_lookups`` alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesflow.config import DEFAULT, Settings
from salesflow.jobs import queue
from salesflow.jobs.context import Run
from salesflow.plans.docs import column_docs
from salesflow.sources.lake import Lake, quoted, replace_table


@dataclass(frozen=True)
class Lookup:
    """A table function over a published table of the gold layer."""

    table: str
    parameters: dict[str, tuple[str, str]]
    """Name -> type, with a default if it has one, and description."""
    comment: str
    condition: str
    """On the table's row ``t``; parameters are named after the function."""
    columns: tuple[str, ...] = ()
    """The columns returned; none means all."""


CUSTOMER = ("BIGINT", "Customer id")
MOST = ("INT DEFAULT 5", "Most rows to return")
LOOKUPS = {
    "seller_priorities": Lookup(
        "call_queue", {"seller_id": ("BIGINT", "Seller id"), "n": MOST}, "The first n queued calls of a seller",
        "t.seller_id = seller_priorities.seller_id AND t.call_order <= seller_priorities.n",
        ("call_order", "customer_id", "customer_name", "city", "score", "band", "reason", "suggestion_sku"),
    ),
    "customer_context": Lookup(
        "customer_contexts", {"customer_id": CUSTOMER}, "Profile, score, activity and queue status of a customer",
        "t.customer_id = customer_context.customer_id",
    ),
    "suggest_products": Lookup(
        "product_suggestions", {"customer_id": CUSTOMER, "n": MOST}, "Products that a queued customer may want again",
        "t.customer_id = suggest_products.customer_id AND t.rank <= suggest_products.n",
    ),
    "check_availability": Lookup(
        "product_availability", {"sku": ("STRING", "Product code")}, "Discontinued flag and latest stock snapshot of a product",
        "t.sku = check_availability.sku",
    ),
}

#: One row for each queued customer and suggested product; rank 0 where there is nothing to suggest.
BRIEFS = """
    SELECT s.seller_id, p.call_order, p.customer_id, p.reason, c.customer_name, c.days_idle, c.open_opportunities,
           COALESCE(w.rank, 0) AS rank, w.sku, w.description, w.total_quantity, w.last_purchase, w.balance,
           a.is_discontinued
    FROM (SELECT seller_id, max(call_order) AS calls FROM {gold}.call_queue GROUP BY seller_id) s
    JOIN LATERAL seller_priorities(s.seller_id, s.calls) p
    JOIN LATERAL customer_context(p.customer_id) c
    LEFT JOIN LATERAL suggest_products(p.customer_id) w
    LEFT JOIN LATERAL check_availability(w.sku) a
"""


def create_lookups(lake: Lake) -> None:
    """Create the four functions with their descriptions; their tables must be published."""
    for name, f in LOOKUPS.items():
        schema = lake.table("gold", f.table).schema
        columns = f.columns or tuple(schema.names)
        docs = column_docs(columns)
        taken = ", ".join(f"{p} {kind} COMMENT {quoted(text)}" for p, (kind, text) in f.parameters.items())
        given = ", ".join(f"{c} {schema[c].dataType.simpleString()} COMMENT {quoted(docs.get(c, ''))}" for c in columns)
        lake.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({taken}) RETURNS TABLE ({given}) COMMENT {quoted(f.comment)} "
            f"RETURN SELECT {', '.join('t.' + c for c in columns)} FROM {lake.table_name('gold', f.table)} t WHERE {f.condition}"
        )


def publish(run: Run, scores: DataFrame | None = None) -> None:
    """Publish the weekly queue with the tables behind the functions, then create them."""
    calls = queue.publish_queue(run, scores)
    tables = {
        "customer_contexts": queue.context_frame(run, calls, scores),
        "product_suggestions": queue.suggestion_frame(run, calls),
        "product_availability": queue.availability_frame(run),
    }
    for name, df in tables.items():
        replace_table(run.lake, df, "gold", name, run.run_id, column_comments=column_docs(df.columns))
    create_lookups(run.lake)


def publish_lookups(
    spark: SparkSession, root: str, scores: DataFrame | None = None, settings: Settings = DEFAULT
) -> None:
    """Publish the lookups of the tables in ``root``."""
    publish(Run(spark, root, settings), scores)


def call_briefs(run: Run, scores: DataFrame | None = None) -> DataFrame:
    """What an assistant tells a seller about each queued customer, by way of the four functions."""
    publish(run, scores)
    return run.spark.sql(BRIEFS.format(gold=run.lake.database("gold")))
