"""Market basket analysis jobs."""

from tillhouse.plans.baskets.affinity import (
    frequent_itemsets,
    product_centrality,
    product_families,
    product_pair_affinity,
)
from tillhouse.plans.baskets.totals import (
    basket_averages,
    basket_totals,
    basket_trends,
    sample_baskets,
)

__all__ = [
    "basket_averages",
    "basket_totals",
    "basket_trends",
    "frequent_itemsets",
    "product_centrality",
    "product_families",
    "product_pair_affinity",
    "sample_baskets",
]
