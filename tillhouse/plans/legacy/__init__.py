"""Emulate legacy SQL warehouses with this schema, for reconciliation during a migration.

Legacy warehouses round money to whole units, name stores after their location, fail an entire batch
on a single missing value, and join a sale's product id to the product's business key. The standard
jobs do none of this.
"""

from tillhouse.plans.legacy.reports import (
    basket_averages_literal,
    stock_levels_literal,
    turnover_and_costs_literal,
    turnover_literal_gap,
    units_sold_literal,
)

__all__ = [
    "basket_averages_literal",
    "stock_levels_literal",
    "turnover_and_costs_literal",
    "turnover_literal_gap",
    "units_sold_literal",
]
