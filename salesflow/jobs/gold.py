"""Gold jobs: the star, the marts, the business views and their checks.

Each job plans from the raw tables of ``root`` and publishes its own
output; the nightly refresh runs them together behind the assertions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.config import DEFAULT, Settings
from salesflow.jobs import silver
from salesflow.jobs.context import Run
from salesflow.plans import coverage, marts, reports
from salesflow.plans.clean import clean_sellers
from salesflow.plans.docs import TABLE_DOCS, column_docs
from salesflow.plans.quality import documentation_coverage, enforce, gold_assertions as assertions, undocumented
from salesflow.plans.star import FACT_COLUMNS
from salesflow.sources.feeds import StagedRawTables
from salesflow.sources.lake import Lake, Staged, discarded_if_stopped, register, replace_table, stage
from salesflow.sources.landing import check_arrival, publish_feeds, reconcile_gate, stage_feeds


def publish_gold(run: Run, df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """Stage and publish a gold table with its descriptions."""
    return register_gold(stage_gold(run, df, name, partition_by), df.columns)


def stage_gold(run: Run, df: DataFrame, name: str, partition_by=()) -> Staged:
    return stage(run.lake, df, "gold", name, run.run_id, partition_by)


def register_gold(staged: Staged, columns) -> DataFrame:
    return register(staged, TABLE_DOCS.get(staged.name), column_docs(columns)).select(*columns)


# The star.

def fact_sales(run: Run) -> DataFrame:
    """The sales fact, partitioned by year and month."""
    return publish_gold(run, run.fact_plan, "fact_sales", ("year", "month")).select(*FACT_COLUMNS)


def dim_customer(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Customer dimension with lifetime orders and days idle."""
    run = Run(spark, root, settings)
    return publish_gold(run, run.dim_customer, "dim_customer")


def dim_product(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Product dimension with a discontinued flag."""
    run = Run(spark, root, settings)
    return publish_gold(run, run.dim_product, "dim_product")


def dim_seller(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Seller dimension with an active flag."""
    run = Run(spark, root, settings)
    return publish_gold(run, run.dim_seller, "dim_seller")


# Marts.

def seller_month(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly revenue, margin and target attainment per seller."""
    run = Run(spark, root, settings)
    return publish_gold(run, marts.seller_month(run.fact, run.dim_seller), "seller_month")


def seller_month_reach_approx(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sketch-based distinct customers per seller and month."""
    run = Run(spark, root, settings)
    return marts.seller_month_reach_approx(run.fact, run.dim_seller)


def abc_classes(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """ABC class of each SKU by cumulative revenue share."""
    run = Run(spark, root, settings)
    return marts.abc_classes(run.fact, "sku", settings.abc_cuts)


def _product_month(run: Run) -> DataFrame:
    return product_mart(run, run.fact)


def product_mart(run: Run, fact: DataFrame) -> DataFrame:
    """The product mart; ``fact`` is read once, for sums that the classes and the months share."""
    sales = run.stored(marts.product_sales(fact), "product_sales")
    return marts.product_month(sales, run.dim_product, marts.abc_classes(sales, "sku", run.settings.abc_cuts))


def product_month(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly units, revenue and margin per SKU with its ABC class."""
    run = Run(spark, root, settings)
    return publish_gold(run, _product_month(run), "product_month")


def receivables(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly receivables by due month."""
    run = Run(spark, root, settings)
    df = marts.receivables(run.payments, run.orders, settings.received_payment_statuses)
    return publish_gold(run, df, "receivables")


def receivables_aging(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Open and defaulted payments by days past due at the end of the business calendar."""
    run = Run(spark, root, settings)
    return marts.receivables_aging(run.payments, run.orders, settings.calendar_end)


def seller_month_targets(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue beside the monthly target, for sellers of open and of planned territories."""
    run = Run(spark, root, settings)
    planned = clean_sellers(run.raw.read("crm_new_sellers"))
    return marts.seller_month_targets(run.fact, run.sellers.unionByName(planned))


def stockout_lost_revenue(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue that each product probably lost in weeks without stock."""
    run = Run(spark, root, settings)
    per_day = run.fact.where(~F.col("is_return")).groupBy("sku", "order_date").agg(F.sum("revenue").alias("revenue"))
    return coverage.stockout_lost_revenue(run.stock, run.products, run.stored(per_day, "product_days"))


def portfolio_gaps(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Customers whom no active seller looks after, with the cause."""
    run = Run(spark, root, settings)
    return coverage.portfolio_gaps(run.dim_customer, run.assignments, run.sellers)


VIEW_BUILDERS = {
    "monthly_revenue": lambda run: marts.monthly_revenue(run.fact, run.calendar, run.settings.peak_months),
    "brand_ranking": lambda run: marts.brand_ranking(run.fact, run.is_fact_stored),
    "category_margin": lambda run: marts.category_margin(run.fact),
    "at_risk_customers": lambda run: marts.at_risk_customers(run.dim_customer, run.settings.idle_days),
    "launch_effect": lambda run: marts.launch_effect(run.fact, run.dim_product, run.settings.launch_window_days),
    "stockout_by_brand": lambda run: marts.stockout_by_brand(run.stock, run.products),
}


#: What the views read of the fact.
VIEW_COLUMNS = ("order_id", "sku", "order_date", "year", "month", "category", "brand", "quantity", "revenue", "margin")


def _views(run: Run) -> dict[str, DataFrame]:
    return {name: build(run) for name, build in VIEW_BUILDERS.items()}


def _view_job(name: str, doc: str):
    def job(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
        run = Run(spark, root, settings)
        return publish_gold(run, VIEW_BUILDERS[name](run), name)

    job.__name__ = name
    job.__doc__ = doc
    return job


monthly_revenue = _view_job("monthly_revenue", "Monthly revenue, margin, orders and ticket, published as a view.")
brand_ranking = _view_job("brand_ranking", "Revenue, margin, share, SKUs and orders per brand, as a view.")
category_margin = _view_job("category_margin", "Revenue, margin and units per category, as a view.")
at_risk_customers = _view_job("at_risk_customers", "Customers idle over 90 days, as a view.")
launch_effect = _view_job("launch_effect", "Launch-window revenue share per launched SKU, as a view.")
stockout_by_brand = _view_job("stockout_by_brand", "Stockout share and mean balance per brand, as a view.")


def gross_and_net_revenue(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Gross revenue, returns and net revenue per year."""
    return marts.gross_and_net_revenue(Run(spark, root, settings).fact, ("year",))


# Dashboard reports.

def sales_measures(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The five measures by segment for the years 2025 and 2026."""
    fact = Run(spark, root, settings).fact
    return reports.sales_measures(fact, ["segment"], {"year": [2025, 2026], "segment": [], "city": []})


def revenue_trend(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue per month start, ascending."""
    return reports.revenue_trend(Run(spark, root, settings).fact)


def ranked_breakdown(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue by brand, ranked, with no row limit."""
    return reports.ranked_breakdown(Run(spark, root, settings).fact, "brand", "revenue", False)


def top_customers(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The 20 highest-revenue customers."""
    return reports.top_customers(Run(spark, root, settings).fact, 20)


def filter_values(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct year, segment and city values for the dashboard filters."""
    return reports.filter_values(Run(spark, root, settings).fact)


def business_report(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The six saved business questions as one listing."""
    run = Run(spark, root, settings)
    run.read_stored_fact(run.stored(run.fact.select(*VIEW_COLUMNS), "report_sales"))
    v = _views(run)
    return reports.business_report(
        v["stockout_by_brand"],
        v["at_risk_customers"],
        v["brand_ranking"],
        v["monthly_revenue"],
        v["launch_effect"],
        v["category_margin"],
    )


# Checks and the nightly refresh.

#: What the checks and the product mart read of the fact.
CHECKED_COLUMNS = ("order_id", "customer_id", "sku", "order_date", "year", "month", "quantity", "is_return", "revenue", "margin")


def _assertions(run: Run, fact: DataFrame, product_month_df: DataFrame) -> DataFrame:
    return assertions(
        fact,
        run.orders,
        run.customers,
        product_month_df,
        run.settings.fact_rows_range,
        run.settings.revenue_tolerance,
    )


def checked_gold(run: Run, fact: DataFrame, product_month_df: DataFrame) -> DataFrame:
    """The published report of all gold checks; raises once it is published if one failed."""
    report = replace_table(
        run.lake, _assertions(run, fact, product_month_df), "gold", "assertion_report", run.run_id,
        comment="Consistency checks of the latest refresh, failed ones included",
    )
    return enforce(report)


def gold_assertions(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every gold consistency check in one report; raises after reporting a failure."""
    run = Run(spark, root, settings)
    fact = run.stored(run.fact.select(*CHECKED_COLUMNS), "fact_sales")
    return checked_gold(run, fact, product_mart(run, fact))


def _gold_marts(run: Run) -> dict[str, DataFrame]:
    s = run.settings
    return {
        "seller_month": marts.seller_month(run.fact, run.dim_seller),
        "product_month": _product_month(run),
        "receivables": marts.receivables(run.payments, run.orders, s.received_payment_statuses),
    }


def stage_fact(run: Run) -> Staged:
    """Write the fact by year and month; from here on the run reads the stored rows."""
    staged = stage_gold(run, run.fact_plan, "fact_sales", ("year", "month"))
    run.read_stored_fact(staged.read().select(*FACT_COLUMNS))
    return staged


def stage_star(run: Run) -> dict[str, Staged]:
    """Write the fact, dimensions and marts and check them; raises when an assertion fails."""
    staged = {"fact_sales": stage_fact(run)}
    frames = {
        "dim_customer": run.dim_customer,
        "dim_product": run.dim_product,
        "dim_seller": run.dim_seller,
        "dim_calendar": run.calendar,
        **_gold_marts(run),
    }
    staged |= {name: stage_gold(run, df, name) for name, df in frames.items()}
    checked_gold(run, run.fact, staged["product_month"].read())
    return staged


# Descriptions.

def documentation_gaps(lake: Lake, objects: Sequence[str], with_columns: Sequence[str]) -> DataFrame:
    """Published objects without a description, and columns without one of those in ``with_columns``.

    Columns: object_name, column_name ('' for the object itself). Only catalog metadata is
    read, one row per column.
    """
    catalog = lake.spark.catalog
    tables = [(name, catalog.getTable(lake.table_name("gold", name)).description) for name in objects]
    return undocumented(
        lake.spark.createDataFrame(tables, "object_name string, description string"), _column_descriptions(lake, with_columns)
    )


def _column_descriptions(lake: Lake, objects: Sequence[str]) -> DataFrame:
    rows = [(name, c.name, c.description) for name in objects for c in lake.spark.catalog.listColumns(lake.table_name("gold", name))]
    return lake.spark.createDataFrame(rows, "object_name string, column_name string, description string")


def documentation_audit(lake: Lake, objects: Sequence[str], with_columns: Sequence[str] | None = None) -> DataFrame:
    """Coverage of column descriptions; raises, naming every gap, if any description is missing."""
    described = objects if with_columns is None else with_columns
    gaps = documentation_gaps(lake, objects, described).collect()
    if gaps:
        raise RuntimeError("without description: " + ", ".join(sorted(".".join(filter(None, r)) for r in gaps)))
    return documentation_coverage(_column_descriptions(lake, described))


def publish_business_views(run: Run) -> dict[str, Staged]:
    """Publish the six views, the fact and the marts with descriptions."""
    staged = {"fact_sales": stage_fact(run)}
    staged |= {name: stage_gold(run, df, name) for name, df in (_gold_marts(run) | _views(run)).items()}
    for table in staged.values():
        register_gold(table, table.read().columns)
    return staged


def business_views_publish(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Publish the six views, the fact and the marts, then audit the descriptions of all of them."""
    run = Run(spark, root, settings)
    return documentation_audit(run.lake, list(publish_business_views(run)), [*VIEW_BUILDERS, "fact_sales"])


def nightly_sales_refresh(spark: SparkSession, landing_root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The nightly job from landing files to the published fact, dimensions and marts.

    Raw, silver and gold tables are all stored first, each layer read from the one before
    it: feeds that didn't arrive, rows that differ from the files' lines, broken row rules
    and failed assertions stop the run. Only then are the tables published, so whatever
    stops it leaves all of last night's in place. What a stopped night has stored is deleted.
    """
    run = Run(spark, landing_root, settings)
    with discarded_if_stopped(run.lake):
        return _refreshed(run)


def _refreshed(run: Run) -> DataFrame:
    settings = run.settings
    manifest = check_arrival(run.spark, run.lake, run.root, [(system, feed) for system, feed, _ in settings.feeds])
    tables = {feed: table for _, feed, table in settings.feeds}
    report, raw = stage_feeds(run.lake, manifest, run.run_id, tables, settings.landing_null_value)
    reconcile_gate(report)
    run.raw_tables = StagedRawTables(run.spark, run.root, {name: table.read() for name, table in raw.items()})
    _, cleaned = silver.stage_all(run)
    star = stage_star(run)
    publish_feeds(raw)
    silver.publish_all(cleaned)
    published = {name: register_gold(table, table.read().columns) for name, table in star.items()}
    documentation_audit(run.lake, list(star), ["fact_sales"])
    return published["fact_sales"].select(*FACT_COLUMNS)
