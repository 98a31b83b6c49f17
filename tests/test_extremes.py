"""Tests that maximum column values cause neither overflow nor loss of decimal precision."""

from decimal import Decimal, localcontext

import pytest

from tests.support import rows_of, write_tables
from tests.toy_shop import MINIMAL_SHOP
from tillhouse.jobs import JOBS

MAX_PRICE = Decimal("9999999999999999.99")
UNITS, STOCK = 2**15 - 1, 2**31 - 1


@pytest.fixture(scope="module")
def location(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extremes"),
        **MINIMAL_SHOP
        | {"dim_product": [("1", "Puzzle", "Games", -MAX_PRICE, MAX_PRICE)]},
        fact_sales=[(None, 20230101, "a", 1, 1, UNITS)] * 3,
        fact_inventory=[(None, 1, 1, STOCK)],
    )


@pytest.mark.parametrize(
    "name, column, prices",
    [
        ("turnover_and_costs", "turnover", 3 * UNITS),
        ("avg_period_turnover", "avg_turnover", 3 * UNITS),
        ("margin_cube", "margin", 6 * UNITS),
        ("abc_product_classes", "turnover", 3 * UNITS),
        ("top_products_per_store", "turnover", 3 * UNITS),
        ("basket_averages", "avg_price_per_item", 1),
        ("basket_trends", "median_amount", 3 * UNITS),
        ("price_restatement", "turnover_after", 3 * UNITS),
        ("current_stock_value", "retail_value", STOCK),
        ("month_end_stock", "cost_value", -STOCK),
    ],
)
def test_amounts_do_not_overflow_or_lose_precision(
    spark, location, name, column, prices
):
    with localcontext(prec=50):
        assert set(rows_of(JOBS[name](spark, location), column)) == {
            (prices * MAX_PRICE,)
        }
