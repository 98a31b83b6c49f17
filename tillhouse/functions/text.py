"""String helpers. Only ASCII letters and spaces (U+0020) are modified, so results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.model.entities import MISSING_TEXT


def trim_and_lower(text: Column) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Apply :func:`trim_and_lower` and collapse consecutive spaces into one."""
    return F.regexp_replace(trim_and_lower(text), " {2,}", " ")


def is_informative(text: Column) -> Column:
    """Return whether text is non-null, non-empty and not the ``MISSING_TEXT`` placeholder written by repairs."""
    return text.isNotNull() & ~text.isin("", MISSING_TEXT)
