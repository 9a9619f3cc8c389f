"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the raw tables under their own names. Statements over
the sales fact are prefixed with the fact's definition. They serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Query name -> (statement file, whether it reads the sales fact; "customers"
# when it reads only the cleaned customers defined there).
REFERENCE = {
    "nightly_sales_refresh": ("fact_sales.sql", True),
    "gross_and_net_revenue": ("gross_and_net_revenue.sql", True),
    "revenue_trend": ("revenue_trend.sql", True),
    "top_customers": ("top_customers.sql", True),
    "filter_values": ("filter_values.sql", True),
    "latest_stock": ("latest_stock.sql", False),
    "visit_features": ("visit_features.sql", False),
    "opportunity_features": ("opportunity_features.sql", False),
    "dim_seller": ("dim_seller.sql", False),
    "category_margin": ("category_margin.sql", True),
    "stockout_by_brand": ("stockout_by_brand.sql", False),
    "receivables": ("receivables.sql", False),
    "receivables_aging": ("receivables_aging.sql", False),
    "seller_month_targets": ("seller_month_targets.sql", True),
    "dim_customer": ("dim_customer.sql", "customers"),
    "dim_product": ("dim_product.sql", False),
    "seller_month": ("seller_month.sql", True),
    "product_month": ("product_month.sql", True),
    "monthly_revenue": ("monthly_revenue.sql", True),
    "brand_ranking": ("brand_ranking.sql", True),
    "abc_classes": ("abc_classes.sql", True),
    "launch_effect": ("launch_effect.sql", True),
    "sales_measures": ("sales_measures.sql", True),
    "ranked_breakdown": ("ranked_breakdown.sql", True),
    "preferred_brand": ("preferred_brand.sql", True),
    "rfm_features": ("rfm_features.sql", True),
    "rhythm_features": ("rhythm_features.sql", True),
    "mix_features": ("mix_features.sql", True),
    "launch_buyer_flag": ("launch_buyer_flag.sql", True),
    "at_risk_customers": ("at_risk_customers.sql", "customers"),
    "portfolio_gaps": ("portfolio_gaps.sql", "customers"),
    "stockout_lost_revenue": ("stockout_lost_revenue.sql", True),
    "margin_bridge": ("margin_bridge.sql", True),
    "cash_forecast": ("cash_forecast.sql", False),
    "portfolio_coverage": ("portfolio_coverage.sql", True),
    "cross_sell_suggestions": ("cross_sell_suggestions.sql", True),
}


def reference_sql(name: str) -> str:
    file, uses_fact = REFERENCE[name]
    body = (SQL_DIR / file).read_text()
    if uses_fact == "customers":
        # Continues the customer definitions of the fact statement with more CTEs.
        prefix = (SQL_DIR / "sales_fact.sql").read_text()
        head = prefix[: prefix.index(",\norders AS (")]
        return head + "\n" + body
    if uses_fact:
        return (SQL_DIR / "sales_fact.sql").read_text() + "\n" + body
    return body


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE}
