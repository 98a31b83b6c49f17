"""Date and timestamp expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
GRAINS = ("year", "month", "week", "day")


def validate_grain(grain: str) -> str:
    """Return ``grain`` if it is a supported calendar grain; otherwise raise ``ValueError``."""
    if grain not in GRAINS:
        raise ValueError(f"the grain must be one of {', '.join(GRAINS)}, not {grain}")
    return grain


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def period_start(date_col: Column, grain: str) -> Column:
    """Truncate a date to the start of its year, month, week or day. Weeks start on Monday."""
    return date_col if validate_grain(grain) == "day" else F.trunc(date_col, grain)


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, so that months can be subtracted across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_end(index: Column) -> Column:
    """Return the last day of the month with the given :func:`month_index`."""
    return F.last_day(
        F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))
    )


def calendar_columns(date_col: Column) -> dict[str, Column]:
    """Return the calendar dimension columns for a date. Weeks are ISO weeks, so 2021-01-01 is in ``2020-53``."""
    week = F.weekofyear(date_col)
    return {
        "date_key": (
            F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
        ).cast("bigint"),
        "date": date_col,
        "year": F.year(date_col),
        "month_no": F.month(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "year_month": F.date_format(date_col, "yyyy-MM"),
        "week": week,
        "year_week": F.format_string(
            "%04d-%02d", F.extract(F.lit("yearofweek"), date_col), week
        ),
    }
