"""Maintenance jobs that correct published tables and refresh their extracts."""

from tillhouse.plans.maintenance.corrections import (
    apply_sales_corrections,
    remove_double_loaded_sales,
    roll_back_fact_batch,
)
from tillhouse.plans.maintenance.duplicates import merge_duplicate_products
from tillhouse.plans.maintenance.extracts import (
    export_sales_star,
    refresh_sales_summary,
)
from tillhouse.plans.maintenance.ledger import close_sales_periods
from tillhouse.plans.maintenance.placeholders import add_placeholder_members

__all__ = [
    "add_placeholder_members",
    "apply_sales_corrections",
    "close_sales_periods",
    "export_sales_star",
    "merge_duplicate_products",
    "refresh_sales_summary",
    "remove_double_loaded_sales",
    "roll_back_fact_batch",
]
