"""Resolve the run timestamp written to ``row_created`` and ``row_modified``.

It is captured once and passed to each step, because ``current_timestamp()`` would differ between a run's writes.
"""

from datetime import datetime, timezone

DRY_RUN_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def run_time_for(target: str | None, given: datetime | None) -> datetime:
    """Return ``given`` (treated as UTC if naive), defaulting to the current time when ``target`` is set.

    Dry runs default to a fixed timestamp so that their results are comparable.
    """
    if given:
        return given if given.tzinfo else given.replace(tzinfo=timezone.utc)
    return datetime.now(timezone.utc) if target else DRY_RUN_TIME
