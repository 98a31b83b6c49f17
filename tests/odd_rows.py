"""Synthetic edge-case rows for every table. Malformed text is intentional.

Values are drawn from small pools so that ties, key collisions and boundary cases often occur together.
"""

from datetime import date, datetime, timedelta, timezone
from random import Random

FIRST_ID = 9_000_000

_GOOD_KEYS = [str(key) for key in range(9001, 9009)]
_PUBLISHED_KEYS = [
    *_GOOD_KEYS,
    *(
        "9010",
        "09010",
        " 9011 ",
        "+9012",
        "-9013",
        "0000000000000000000009014",
        str(2**63 - 1),
    ),
    *(
        "",
        " ",
        "x",
        "X",
        "9015\n",
        "\t9016",
        "9017.0",
        "9e3",
        "٩٠١٨",
        str(2**63),
        None,
        None,
    ),
]
_STAGING_KEYS = [
    *_PUBLISHED_KEYS,
    "9020",
    "9021",
    "9022",
    "09021",
    "009001",
    "new",
    "NEW",
]
_FACT_KEYS = [*range(9001, 9009)] * 4 + [
    *range(9010, 9023),
    9020,
    9021,
    9000,
    -9013,
    2**63 - 1,
    -1,
    None,
]
_NAMES = [
    "Kite",
    "kite ",
    " KITE",
    "Kites",
    "Kit",
    "Kitè",
    "Kité",
    "K🎈te",
    "K🧸te",
    "a",
    "b",
    "É",
    "é",
]
_NAMES += ["Red  kite", "Red kite", "Red\tkite", 'a, "b"', "n/a", "N/A", "", "  ", None]
_LABELS = ["Games", "Games", "games", "Outdoor", "n/a", "", None]
_AMOUNTS = ["0.00", "0.01", "0.49", "0.50", "2.50", "9.99", "9.99", "-2.50", "9999.99"]
_UNITS = [1, 1, 1, 1, 2, 3, 7, 0, -1, -2, 32767, -32768]
_STOCKS = [0, 0, 1, 5, 40, -3, 2**31 - 1, -(2**31)]
_RECEIPTS = [*(f"odd-{number}" for number in range(60)), "ODD-1", "odd-1 ", ""]
_BATCHES = [*range(111, 119), 7]

# This date is both a month boundary and the end of US daylight saving time.
_BASE_TIMESTAMP = datetime(2020, 11, 1, tzinfo=timezone.utc)
_OFFSETS = [timedelta(minutes=30 * step) for step in range(-1, 4)]
_OFFSETS += [
    timedelta(hours=168),
    timedelta(hours=-168),
    timedelta(days=-70),
    timedelta(days=45),
]

_FIELD_SAMPLES = {
    "key": ["k1", "k2", "k3", "K1", " k1", "", "🎈" * 200, "k" * 201],
    "text": ["plain", " ", "", "🎈" * 20, "t" * 21, "t" * 50, "t" * 51, "t" * 201],
    "day": [
        "2021-01-05",
        "2020-02-29",
        "2021-02-29",
        "2021-1-5",
        " 2021-01-05",
        "2021-01-05T10",
        "0000-01-01",
        "",
    ],
    "integer": [
        " +007 ",
        "-0",
        "32767",
        "32768",
        "-2147483649",
        str(2**63),
        "1.0",
        "1e2",
        "\t1",
        "1\n",
        " ",
        "٣",
        "",
    ],
    "amount": [
        "2.675",
        "-0.005",
        " +1 ",
        "1.",
        ".5",
        "1e2",
        "9" * 16 + ".994",
        "9" * 16 + ".995",
        "0." + "4" * 45,
        "",
    ],
}
_LINE_LAYOUTS = {
    "sales": ["key", "day", "text", "integer", "integer", "integer"],
    "inventory": ["key", "integer", "integer", "integer"],
    "product": ["key", "text", "text", "amount", "amount"],
    "store": ["key", "text", "text", "text"],
    "": ["key"],
    "á/b: {x}": ["key"],
}


def _generate_calendar_rows() -> list[dict]:
    """Return calendar rows with duplicate and null dates, out-of-order keys and inconsistent attributes."""
    days = [
        date(2020, 11, 3),
        date(2021, 1, 1),
        date(2021, 1, 2),
        date(2021, 1, 2),
        None,
        None,
    ]
    months = ["2020-11", "", None, "a/b=%20}", "0007", "2021-01"]
    return [
        {
            "date_key": 6 - i,
            "date": day,
            "year": [1999, None][i % 2],
            "year_month": month,
        }
        for i, (day, month) in enumerate(zip(days, months))
    ]


def _generate_feed_lines(rng: Random) -> list[dict]:
    lines = []
    for i in range(500):
        entity = rng.choices(list(_LINE_LAYOUTS), [10, 10, 10, 6, 1, 1])[0]
        pools = [_FIELD_SAMPLES[field_type] for field_type in _LINE_LAYOUTS[entity]]
        line = "|".join(
            rng.choice(pool) if rng.random() < 0.4 else pool[0] for pool in pools
        )
        malformed_lines = [f"{line}|", line[: line.rfind("|")], "", None]
        line = rng.choice([f"{i}{line}", line] * 9 + malformed_lines)
        lines.append(
            {
                "line_id": FIRST_ID + i,
                "entity": entity,
                "row_batch_id": 119 + i % 2,
                "line": line,
            }
        )
    return lines + rng.choices(lines, k=40)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Return rows by table name. Non-null business keys are unique per staged batch and per published table."""
    rng = Random(seed)
    choice = rng.choice
    dimension_ids = [FIRST_ID + i for i in range(len(_PUBLISHED_KEYS) + 2)]
    date_keys = [
        *range(7),
        20191104,
        20191230,
        20200101,
        *range(20200907, 20200929, 7),
        *range(20201005, 20201027, 7),
    ]
    sale_dates = [date(2020, 11, day) for day in range(1, 9)] + [
        date(2021, 1, 2),
        date(1970, 1, 1),
        None,
    ]
    store_keys = [9001] * 30 + _FACT_KEYS
    store_ids = dimension_ids[:3] * 3 + dimension_ids[-3:]

    def random_timestamp() -> datetime:
        return (
            _BASE_TIMESTAMP
            + choice(_OFFSETS)
            + timedelta(microseconds=choice([0, 0, 1, -1]))
        )

    def add_ids_and_timestamps(rows: list[dict]) -> list[dict]:
        rng.shuffle(rows)
        timestamps = (
            {"row_created": random_timestamp(), "row_modified": random_timestamp()}
            for _ in rows
        )
        return [
            {"id": FIRST_ID + i, **row, **audit_fields}
            for i, (row, audit_fields) in enumerate(zip(rows, timestamps))
        ]

    def make_staged_rows(keys: list, rows_per_batch: int) -> list[dict]:
        return [
            {"row_key": key, "row_batch_id": batch_id}
            for batch_id in _BATCHES
            for key in rng.sample(keys, rows_per_batch)
        ]

    def make_published_rows(keys: list) -> list[dict]:
        return [
            {"row_key": key, "row_batch_id": choice([3, 50, 109, 110, 110])}
            for key in keys
        ]

    def make_product(amounts: list) -> dict:
        return {
            "name": choice(_NAMES),
            "category": choice(_LABELS),
            "cost": choice(amounts),
            "price": choice(amounts),
        }

    def make_store(texts: list) -> dict:
        return {"name": choice(texts), "city": choice(texts), "location": choice(texts)}

    def choice_or_null(values: list):
        return choice(values) if rng.random() > 0.04 else None

    def make_staged_sale() -> dict:
        sale_fields = {
            "sale_date": choice(sale_dates),
            "receipt": choice_or_null(_RECEIPTS[-25:]),
        }
        return (
            make_staged_inventory()
            | sale_fields
            | {"units_sold": choice_or_null(_UNITS)}
        )

    def make_staged_inventory() -> dict:
        return {
            "store_key": choice(store_keys),
            "product_key": choice(_FACT_KEYS),
            "in_stock": choice_or_null(_STOCKS),
        }

    def make_sale() -> dict:
        sale_fields = {
            "date_key": choice(date_keys),
            "receipt": choice(_RECEIPTS),
            "units_sold": choice(_UNITS),
        }
        return sale_fields | {
            "store_id": choice(store_ids),
            "product_id": choice(dimension_ids[:6] * 4 + dimension_ids),
        }

    def make_inventory() -> dict:
        return {
            "store_id": choice(store_ids),
            "product_id": choice(dimension_ids),
            "in_stock": choice(_STOCKS),
        }

    def make_error_log_entry() -> dict:
        return {
            "ref_table": choice(["factSales_stg", "dimProduct_stg", None]),
            "ref_column": choice(["idProduct", "cost", None]),
            "ref_id": choice_or_null(dimension_ids),
            "ref_row_batch_id": choice([*_BATCHES, None]),
        }

    fact_keys = [*(f"odd/{i}" for i in range(500)), "", None, None]
    staged_fact_keys = [
        *fact_keys[470:],
        *(f"fresh/{i}" for i in range(200)),
        "FRESH/1",
        "fresh/1 ",
    ]
    return {
        "dim_calendar": _generate_calendar_rows(),
        "dim_product": add_ids_and_timestamps(
            [
                row | make_product(_AMOUNTS)
                for row in make_published_rows(_PUBLISHED_KEYS)
            ]
        ),
        "dim_store": add_ids_and_timestamps(
            [
                row | make_store(_LABELS[:-1])
                for row in make_published_rows(_PUBLISHED_KEYS)
            ]
        ),
        "stg_product": add_ids_and_timestamps(
            [
                row | make_product([*_AMOUNTS, None])
                for row in make_staged_rows(_STAGING_KEYS, 8)
            ]
        ),
        "stg_store": add_ids_and_timestamps(
            [row | make_store(_LABELS) for row in make_staged_rows(_STAGING_KEYS, 6)]
        ),
        "stg_sales": add_ids_and_timestamps(
            [row | make_staged_sale() for row in make_staged_rows(staged_fact_keys, 50)]
        ),
        "stg_inventory": add_ids_and_timestamps(
            [
                row | make_staged_inventory()
                for row in make_staged_rows(staged_fact_keys, 40)
            ]
        ),
        "fact_sales": add_ids_and_timestamps(
            [row | make_sale() for row in make_published_rows(fact_keys)]
        ),
        "fact_inventory": add_ids_and_timestamps(
            [row | make_inventory() for row in make_published_rows(fact_keys[200:])]
        ),
        "error_log": add_ids_and_timestamps(
            [make_error_log_entry() for _ in range(900)]
        ),
        "feed_lines": _generate_feed_lines(rng),
    }
