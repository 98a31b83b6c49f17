"""Forecasting and ML models for purchasing and for imputing missing product attributes."""

from tillhouse.plans.models.catalogue import (
    estimate_missing_costs,
    predict_product_category,
)
from tillhouse.plans.models.demand import (
    forecast_store_demand,
    product_sales_trends,
    smoothed_product_demand,
)
from tillhouse.plans.models.recommendations import recommend_store_products
from tillhouse.plans.models.segments import store_segments
from tillhouse.plans.models.stockouts import stockout_risk

__all__ = [
    "estimate_missing_costs",
    "forecast_store_demand",
    "predict_product_category",
    "product_sales_trends",
    "recommend_store_products",
    "smoothed_product_demand",
    "stockout_risk",
    "store_segments",
]
