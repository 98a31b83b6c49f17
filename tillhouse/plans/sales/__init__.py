"""Sales reports by period, store and product."""

from tillhouse.plans.sales.periods import (
    avg_period_turnover,
    margin_cube,
    sales_by_period,
    turnover_and_costs,
    units_sold,
)
from tillhouse.plans.sales.products import (
    abc_product_classes,
    return_rates,
    top_products_per_store,
)
from tillhouse.plans.sales.stores import (
    rolling_store_turnover,
    store_growth,
    store_sales_gaps,
    unusual_store_days,
)

__all__ = [
    "abc_product_classes",
    "avg_period_turnover",
    "margin_cube",
    "return_rates",
    "rolling_store_turnover",
    "sales_by_period",
    "store_growth",
    "store_sales_gaps",
    "top_products_per_store",
    "turnover_and_costs",
    "units_sold",
    "unusual_store_days",
]
