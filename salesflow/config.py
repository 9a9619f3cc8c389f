"""Business constants and source vocabulary, in one frozen object.

Every job takes a ``Settings``; nothing reads the clock or a literal date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Business calendar: 24 months of sales.
    calendar_start: dt.date = dt.date(2024, 9, 1)
    calendar_end: dt.date = dt.date(2026, 8, 31)
    # Sector peak months (April, June, October).
    peak_months: tuple[int, ...] = (4, 6, 10)

    # Source vocabulary.
    cancelled_status: str = "cancelled"
    won_stage: str = "won"
    lost_stage: str = "lost"
    visit_order_result: str = "order_placed"
    received_payment_statuses: tuple[str, ...] = ("paid", "paid_late")
    call_statuses: tuple[str, ...] = ("sold", "considering", "not_interested", "no_answer")
    sold_status: str = "sold"
    # Score bands from the coldest to the hottest quartile.
    band_names: tuple[str, ...] = ("cold", "warm", "hot", "very_hot")

    # Feature and model parameters.
    train_cutoff: dt.date = dt.date(2026, 8, 1)
    score_cutoff: dt.date = dt.date(2026, 8, 31)
    horizon_days: int = 7
    recent_days: int = 90
    launch_window_days: int = 120
    seed: int = 42
    test_fraction: float = 0.25
    folds: int = 5

    # Queue parameters.
    queue_size: int = 200
    idle_days: int = 90
    max_suggestions: int = 5
    max_comment_chars: int = 500

    # Mart parameters.
    abc_cuts: tuple[float, float] = (0.80, 0.95)
    revenue_tolerance: float = 0.01
    fact_rows_range: tuple[int, int] = (1, 10**12)

    # Model gates.
    gate_margin_over_rules: float = 0.05
    gate_leak_auc: float = 0.99
    gate_min_lift: float = 2.5

    # Gradient-boosted trees.
    gbt_max_iter: int = 30
    gbt_max_depth: int = 4
    gbt_step_size: float = 0.1
    permutation_repeats: int = 5

    # Text that stands for NULL in landing CSV files (None: an empty field is NULL).
    landing_null_value: str | None = None

    # Raw feeds: (system, feed, raw table).
    feeds: tuple[tuple[str, str, str], ...] = field(
        default=(
            ("erp", "orders", "erp_orders"),
            ("erp", "order_items", "erp_order_items"),
            ("erp", "products", "erp_products"),
            ("erp", "payments", "erp_payments"),
            ("erp", "stock", "erp_stock"),
            ("crm", "customers", "crm_customers"),
            ("crm", "sellers", "crm_sellers"),
            ("crm", "assignments", "crm_assignments"),
            ("crm", "opportunities", "crm_opportunities"),
            ("crm", "visits", "crm_visits"),
        )
    )


DEFAULT = Settings()
