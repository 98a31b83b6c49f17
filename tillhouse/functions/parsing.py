"""Strict string parsers. Each returns null for invalid input.

Spark's casts also accept tabs, exponents and partial dates, so input is validated with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_AMOUNT_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces (``' 007'`` is 7). Return null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def parse_amount(text: Column, sql_type: str) -> Column:
    """Parse a plain decimal number, rounding half away from zero. Return null if the rounded value overflows."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(sql_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_as_type(text: Column, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``, which must be one of the staging column types."""
    if sql_type == "string":
        return text
    if sql_type == "date":
        return parse_date(text)
    if sql_type.startswith("decimal"):
        return parse_amount(text, sql_type)
    if sql_type in ("smallint", "int", "bigint"):
        return parse_integer(text, sql_type)
    raise ValueError(f"text cannot be read as {sql_type}")
