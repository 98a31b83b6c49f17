"""General-purpose DataFrame and Column helpers."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def scalar(df: DataFrame, aggregate: Column):
    """Compute an aggregate over all rows and return its value to the driver."""
    return df.agg(aggregate).first()[0]


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passed to the JVM as one JSON string to avoid a call per element."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{element_type}>")


def column_list(columns: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all rows of ``df`` as a scalar subquery, for use in another query."""
    return df.agg(aggregate).scalar()


def distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect a column's distinct values. Intended for low-cardinality partition columns, such as batch or month."""
    return [value for (value,) in df.select(column).distinct().collect()]
