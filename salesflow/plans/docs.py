"""Descriptions published with every gold table and view."""

from __future__ import annotations

COLUMN_DOCS: dict[str, str] = {
    "item_id": "Order item id from the ERP",
    "order_id": "Order id from the ERP",
    "customer_id": "Surviving customer id after tax-id deduplication",
    "seller_id": "Seller id",
    "sku": "Product code",
    "order_date": "Order date",
    "year": "Calendar year",
    "month": "Calendar month, 1 to 12",
    "channel": "Sales channel of the order",
    "customer_name": "Normalised customer name",
    "segment": "Customer segment",
    "city": "Customer city",
    "state": "Customer state",
    "category": "Product category",
    "brand": "Product brand",
    "scent_family": "Scent family of the product",
    "quantity": "Units, negative for returned units",
    "unit_price": "Unit price charged",
    "is_return": "True when the line returns units",
    "revenue": "Revenue in BRL; returns are negative",
    "cost": "Quantity times unit cost in BRL",
    "margin": "Revenue minus cost in BRL",
    "margin_ratio": "Margin divided by revenue, 4 decimals",
    "is_peak_month": "True in the sector's peak months",
    "orders": "Distinct orders",
    "avg_ticket": "Revenue per distinct order",
    "share": "Share of all revenue, 4 decimals",
    "skus": "Distinct products sold",
    "units": "Units moved, sales and returns both counted",
    "last_order_date": "Date of the last non-cancelled order",
    "days_idle": "Days from the last order to the latest order in the data",
    "order_count": "Non-cancelled orders",
    "monthly_revenue": "Lifetime net revenue per fractional month of buying",
    "description": "Product description",
    "launched_on": "Launch date",
    "launch_revenue": "Revenue from launch day to day 120",
    "after_revenue": "Revenue after day 120 from launch",
    "total_revenue": "All revenue of the product",
    "launch_share": "Launch revenue divided by total revenue",
    "snapshots": "Weekly stock snapshots",
    "stockout_snapshots": "Snapshots with a zero balance",
    "stockout_share": "Stockout snapshots divided by snapshots",
    "mean_balance": "Mean stock balance, 1 decimal",
    "seller_name": "Seller name",
    "region": "Seller region",
    "attainment": "Revenue divided by the monthly target",
    "customers": "Distinct customers",
    "abc_class": "ABC class by cumulative revenue share",
    "due_year": "Year of the due date",
    "due_month": "Month of the due date",
    "payments": "Payments due",
    "amount_due": "Amount due",
    "amount_received": "Amount received, on time or late",
    "mean_days_late": "Mean days late over late received payments",
    "fees": "Payment fees, gross minus net",
    "cutoff": "Features use only data dated before this day",
    "label": "1 when the customer bought within seven days from the cutoff",
    "score": "Predicted probability of buying within seven days",
    "band": "Score quartile band",
    "as_of": "Week the score or queue refers to",
    "version": "Model version",
    "call_order": "Position in the seller's calls for the week",
    "reason": "Why the seller should call",
    "suggestion_sku": "Product suggested for replenishment",
    "suggestion_description": "Description of the suggested product",
    "suggestion_balance": "Latest stock balance of the suggested product",
    "suggestion": "The suggested product as a sentence",
    "net_revenue": "Revenue of all non-cancelled orders, returns taken off",
    "in_queue": "True when the customer is to be called this week",
    "rank": "Position among the suggestions for the customer, best first",
    "total_quantity": "Units that the customer has bought",
    "last_purchase": "Date of the last purchase",
    "balance": "Units in stock at the latest snapshot",
    "is_discontinued": "True when the product is no longer in the catalogue",
    "snapshot_date": "Date of the latest stock snapshot",
    "is_stockout": "True when the latest snapshot has no stock",
}

FEATURE_DOCS: dict[str, str] = {
    "recency_days": "Days from the last order to the cutoff",
    "total_revenue": "Revenue before the cutoff",
    "total_margin": "Margin before the cutoff",
    "mean_gap_days": "Days from first to last order per extra order",
    "gap_stddev_days": "Sample deviation of gaps between order dates",
    "relative_delay": "Recency over the mean gap, capped at 10",
    "orders_90d": "Orders in the 90 days before the cutoff",
    "open_opportunities": "Open opportunities opened before the cutoff",
    "won_opportunities": "Won opportunities opened before the cutoff",
    "win_rate": "Won over all opportunities",
    "visits_90d": "Visits in the 90 days before the cutoff",
    "visit_conversion": "Visits ending in an order over all visits",
    "distinct_skus": "Distinct products bought",
    "distinct_categories": "Distinct categories bought",
    "distinct_brands": "Distinct brands bought",
    "top_brand_share": "Revenue share of the customer's top brand",
    "bought_launch": "1 when the customer bought a product launched in the last 120 days",
}

TABLE_DOCS: dict[str, str] = {
    "fact_sales": "One row per item of a non-cancelled order, returns with negative sign",
    "dim_customer": "Customers after deduplication with their lifetime order summary",
    "dim_product": "Product catalogue with a discontinued flag",
    "dim_seller": "Sellers with an active flag",
    "dim_calendar": "One row per day of the business calendar",
    "seller_month": "Monthly revenue, margin and target attainment per seller",
    "product_month": "Monthly units, revenue and margin per product with its ABC class",
    "receivables": "Monthly amounts due and received with lateness and fees",
    "monthly_revenue": "Monthly revenue, margin, orders and ticket with the peak-month flag",
    "brand_ranking": "Revenue, margin, share, products and orders per brand",
    "category_margin": "Revenue, margin and units moved per category",
    "at_risk_customers": "Customers idle for more than 90 days with revenue per buying month",
    "launch_effect": "Share of each launched product's revenue in its first 120 days",
    "stockout_by_brand": "Share of stock snapshots at zero balance per brand",
    "customer_features_train": "Customer features at the training cutoff with purchase labels",
    "customer_features_score": "Customer features at the scoring cutoff",
    "customer_scores": "Weekly purchase-propensity scores with bands",
    "call_queue": "The weekly call queue with reasons and suggestions",
}


def column_docs(columns) -> dict[str, str]:
    """Descriptions for the given columns (features included)."""
    merged = {**COLUMN_DOCS, **FEATURE_DOCS}
    return {c: merged[c] for c in columns if c in merged}
