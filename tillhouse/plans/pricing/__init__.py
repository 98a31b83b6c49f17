"""Price history, which the product dimension does not retain because upserts overwrite prices."""

from tillhouse.plans.pricing.prices import (
    price_restatement,
    price_sales_as_of_batch,
    product_price_history,
    suspicious_prices,
)

__all__ = [
    "price_restatement",
    "price_sales_as_of_batch",
    "product_price_history",
    "suspicious_prices",
]
