"""Access to the raw feed tables of one delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RawTables:
    """Raw tables stored as ``<root>/<name>.parquet``, one per feed."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def customers(self) -> DataFrame:
        return self.read("crm_customers")

    @property
    def sellers(self) -> DataFrame:
        return self.read("crm_sellers")

    @property
    def assignments(self) -> DataFrame:
        return self.read("crm_assignments")

    @property
    def opportunities(self) -> DataFrame:
        return self.read("crm_opportunities")

    @property
    def visits(self) -> DataFrame:
        return self.read("crm_visits")

    @property
    def orders(self) -> DataFrame:
        return self.read("erp_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.read("erp_order_items")

    @property
    def payments(self) -> DataFrame:
        return self.read("erp_payments")

    @property
    def products(self) -> DataFrame:
        return self.read("erp_products")

    @property
    def stock(self) -> DataFrame:
        return self.read("erp_stock")

    @property
    def call_submissions(self) -> DataFrame:
        return self.read("call_submissions")


@dataclass(frozen=True)
class StagedRawTables(RawTables):
    """Raw tables of a delivery that is stored but not yet published."""

    tables: dict[str, DataFrame]

    def read(self, name: str) -> DataFrame:
        return self.tables[name]
