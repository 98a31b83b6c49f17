"""Read-only data quality checks for staged and published data."""

from tillhouse.plans.quality.published import (
    check_dimension_keys,
    check_fact_references,
    check_table_constraints,
    double_loaded_sales,
    error_log_summary,
    similar_product_names,
)
from tillhouse.plans.quality.staging import (
    check_required_columns,
    check_unique_feed_keys,
    late_sales_profile,
    orphan_product_keys,
    preview_dimension_changes,
    quality_gate,
)

__all__ = [
    "check_dimension_keys",
    "check_fact_references",
    "check_required_columns",
    "check_table_constraints",
    "check_unique_feed_keys",
    "double_loaded_sales",
    "error_log_summary",
    "late_sales_profile",
    "orphan_product_keys",
    "preview_dimension_changes",
    "quality_gate",
    "similar_product_names",
]
