"""Sample retail data in two staged batches, small enough to calculate every expected result by hand."""

from datetime import date

JAN_1 = date(2023, 1, 1)
FEB_1 = date(2023, 2, 1)
APR_3 = date(2023, 4, 3)

TOY_SHOP = {
    "dim_calendar": [
        (20230101, JAN_1, 2023, 1, "January", "2023-01", 52, "2022-52"),
        (20230201, FEB_1, 2023, 2, "February", "2023-02", 5, "2023-05"),
        (20230403, APR_3, 2023, 4, "April", "2023-04", 14, "2023-14"),
    ],
    "stg_product": [
        ("2", "Kite", "Outdoor", "4.50", "9.99", 1),
        ("1", "Puzzle", "Games", "2.49", "5.50", 1),
        ("30", None, None, "-1.00", None, 1),
        ("1", "Puzzle", "Games", "2.49", "6.50", 2),
        ("4", "Kite", "Outdoor", "1.00", "2.00", 2),
    ],
    "stg_store": [
        ("10", "North", "Akureyri", "Downtown", 1),
        ("20", "South", None, "Downtown", 1),
        ("30", None, "Vik", None, 1),
    ],
    "stg_sales": [
        ("s1", JAN_1, "a", 10, 1, 2, 1),
        ("s2", JAN_1, "a", 10, 2, 1, 1),
        ("s3", FEB_1, "b", 10, 1, 4, 1),
        ("s4", APR_3, "c", 20, 30, 1, 1),
        ("s5", FEB_1, "d", 10, 99, 1, 1),
        ("s6", FEB_1, "d", 99, 1, 1, 1),
        ("s7", date(2024, 1, 1), "d", 10, 1, 1, 1),
        ("s1", JAN_1, "a", 10, 1, 9, 2),
        ("s8", JAN_1, "a", 10, 4, 3, 2),
    ],
    "stg_inventory": [
        ("10-1", 10, 1, 5, 1),
        ("10-2", 10, 2, 7, 1),
        ("20-1", 20, 1, 3, 1),
        ("99-1", 99, 1, 4, 1),
        ("10-1", 10, 1, 1, 2),
        ("10-4", 10, 4, 2, 2),
    ],
}

# Dimensions only: the calendar, one store and one product, both with business key 1.
MINIMAL_SHOP = {
    "dim_calendar": TOY_SHOP["dim_calendar"],
    "dim_product": [("1", "Puzzle", "Games", "2.00", "5.00")],
    "dim_store": [("1", "North", "Akureyri", "Downtown")],
}
