"""What one job run works on: the raw tables, the lake, settings and run id.

The silver and gold frames are built lazily from the raw tables and kept
for the run, so a job that needs the fact twice plans it once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesflow.config import DEFAULT, Settings
from salesflow.plans import clean, star
from salesflow.sources.feeds import RawTables
from salesflow.sources.lake import Lake, delete_at_exit, new_run_id, stage


@dataclass
class Run:
    spark: SparkSession
    root: str
    settings: Settings = DEFAULT
    run_id: str = field(default_factory=new_run_id)
    raw_tables: RawTables | None = None
    features: dict[dt.date, DataFrame] = field(default_factory=dict)
    is_fact_stored: bool = False

    @cached_property
    def raw(self) -> RawTables:
        return self.raw_tables or RawTables(self.spark, self.root)

    @cached_property
    def lake(self) -> Lake:
        return Lake.of(self.spark)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written once for this run and read back, for plans that read it several times.

        The copy is deleted when the process ends.
        """
        staged = stage(self.lake, df, "work", name, self.run_id)
        delete_at_exit(self.lake, staged.path)
        return staged.read()

    # Silver, as lazy plans over the raw tables.
    @cached_property
    def customers(self) -> DataFrame:
        return clean.clean_customers(self.raw.customers)

    @cached_property
    def orders(self) -> DataFrame:
        return clean.clean_orders(self.raw.orders, self.settings)

    @cached_property
    def products(self) -> DataFrame:
        return clean.clean_products(self.raw.products)

    @cached_property
    def order_items(self) -> DataFrame:
        return clean.clean_order_items(self.raw.order_items, self.raw.products)

    @cached_property
    def sellers(self) -> DataFrame:
        return clean.clean_sellers(self.raw.sellers)

    @cached_property
    def assignments(self) -> DataFrame:
        return clean.clean_assignments(self.raw.assignments, self.raw.sellers)

    @cached_property
    def opportunities(self) -> DataFrame:
        return clean.clean_opportunities(self.raw.opportunities, self.settings)

    @cached_property
    def visits(self) -> DataFrame:
        return clean.clean_visits(self.raw.visits)

    @cached_property
    def payments(self) -> DataFrame:
        return clean.clean_payments(self.raw.payments)

    @cached_property
    def stock(self) -> DataFrame:
        return clean.clean_stock(self.raw.stock)

    # Gold.
    @cached_property
    def typed_items(self) -> DataFrame:
        """Order items without the catalogue flag, which the fact doesn't need."""
        return clean.type_order_items(self.raw.order_items)

    @cached_property
    def fact_plan(self) -> DataFrame:
        """The fact as a plan over its sources."""
        return star.fact_sales(self.typed_items, self.orders, self.products, self.customers)

    @cached_property
    def fact(self) -> DataFrame:
        """The fact for jobs that read it once: planned from the sources, pruned to their columns."""
        return self.fact_plan.select(*star.FACT_COLUMNS)

    def read_stored_fact(self, fact: DataFrame) -> None:
        """From here on the run reads the fact from ``fact``, which is stored."""
        self.fact, self.is_fact_stored = fact, True

    @cached_property
    def stored_fact(self) -> DataFrame:
        """What features and queues read of the fact, written once for this run."""
        return self.stored(self.fact_plan.select(*star.ACTIVITY_COLUMNS), "activity")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.customers, self.orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return star.dim_product(self.products)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return star.dim_seller(self.sellers)

    @cached_property
    def calendar(self) -> DataFrame:
        s = self.settings
        return star.dim_calendar(self.spark, s.calendar_start, s.calendar_end, s.peak_months)
