"""Sketch-based approximations for queries whose exact result would require shuffling the whole sales table."""

from tillhouse.plans.estimates.sketches import (
    approx_basket_quantiles,
    approx_best_sellers,
    approx_distinct_baskets,
    approx_store_overlap,
    screen_published_keys,
)

__all__ = [
    "approx_basket_quantiles",
    "approx_best_sellers",
    "approx_distinct_baskets",
    "approx_store_overlap",
    "screen_published_keys",
]
