"""Stock level and stock movement reports."""

from tillhouse.plans.stock.flow import (
    dead_stock,
    stock_cover,
    stock_movements,
    stock_transfers,
)
from tillhouse.plans.stock.levels import (
    current_stock_value,
    month_end_stock,
    stock_levels,
)
from tillhouse.plans.stock.turns import stock_turns

__all__ = [
    "current_stock_value",
    "dead_stock",
    "month_end_stock",
    "stock_cover",
    "stock_levels",
    "stock_movements",
    "stock_transfers",
    "stock_turns",
]
