"""Edge-case tests for column expressions, with Spark's ANSI mode on and off."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import settings
from tillhouse.functions.dates import month_end, month_index, to_utc_date
from tillhouse.functions.money import decimal_divide
from tillhouse.functions.parsing import parse_as_type
from tillhouse.functions.text import normalize_text

# The malformed values are synthetic test data.
PARSING_CASES = {
    "bigint": {
        " 007 ": 7,
        "+0": 0,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7\n": None,
        "7.0": None,
        "٧": None,
    },
    "smallint": {"32767": 32767, "32768": None, "": None, "- 1": None},
    "decimal(18,2)": {
        "2.675": Decimal("2.68"),
        "-0.005": Decimal("-0.01"),
        "9" * 16 + ".995": None,
        ".5": None,
    },
    "date": {
        "2020-02-29": date(2020, 2, 29),
        "2021-02-29": None,
        "2021-1-5": None,
        "2021-01-05 ": None,
    },
}


@pytest.fixture(params=["true", "false"])
def values(request, spark):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    ):
        yield lambda *columns: list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("sql_type", PARSING_CASES)
def test_parses_text_strictly(values, sql_type):
    cases = PARSING_CASES[sql_type]
    assert values(*(parse_as_type(F.lit(text), sql_type) for text in cases)) == list(
        cases.values()
    )


def test_decimal_divide_rounds_half_up_without_double_rounding(values):
    cases = {
        ("0.01", 20_000): "0.000001",
        ("-0.01", 20_000): "-0.000001",
        ("1000000.00", 2 * 10**12 + 1): "0",
    }
    quotients = values(
        *(
            decimal_divide(F.lit(Decimal(amount)), F.lit(count))
            for amount, count in cases
        )
    )
    assert quotients == [Decimal(quotient) for quotient in cases.values()]
    assert values(decimal_divide(F.lit(1), F.lit(0))) == [None]


def test_dates_use_utc_regardless_of_session_time_zone(values):
    end_of_day = F.lit(datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc))
    assert values(
        to_utc_date(end_of_day), month_end(month_index(to_utc_date(end_of_day)) + 2)
    ) == [date(1969, 12, 31), date(1970, 2, 28)]


def test_normalize_text_changes_only_ascii_letters_and_spaces(values):
    assert values(normalize_text(F.lit("  Red   KITÉ\t İ "))) == ["red kitÉ\t İ"]
