"""Exact medians and percentiles. Spark's built-ins buffer a whole group in memory and compute in doubles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Holds the mean of two amounts, and the mean of two such means, without rounding.
_EXACT_DECIMAL_TYPE = "decimal(34,4)"


def _middle_ranks(row_count: Column) -> tuple[Column, Column]:
    return F.shiftright(row_count + 1, 1), F.shiftright(row_count, 1) + 1


def _midpoint(lower: Column, upper: Column) -> Column:
    return (
        (lower.cast(_EXACT_DECIMAL_TYPE) + upper.cast(_EXACT_DECIMAL_TYPE)) / 2
    ).cast(_EXACT_DECIMAL_TYPE)


def with_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's median of a decimal column. Intended for groups of bounded size, such as a store's days."""
    group_window = Window.partitionBy(*group_cols)
    lower_rank, upper_rank = _middle_ranks(F.count("*").over(group_window))
    rank = F.row_number().over(group_window.orderBy(value_col))
    with_middle_values = df.withColumn(
        output_col, F.when(rank.between(lower_rank, upper_rank), F.col(value_col))
    )
    return with_middle_values.withColumn(
        output_col,
        _midpoint(
            F.min(output_col).over(group_window), F.max(output_col).over(group_window)
        ),
    )


def histogram_medians(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    band_width: int = 100,
) -> DataFrame:
    """Compute each group's ``median`` from a ``count`` per group and decimal value. Scales to groups of any size.

    Values are bucketed into bands. One window over the group's band totals locates the median band, and
    a second runs over the values in that band, which span at most ``band_width`` in one-cent increments.
    """
    banded = histogram.withColumn("band", F.floor(F.col(value_col) / band_width))
    group_window = Window.partitionBy(*group_cols)
    lower_rank, upper_rank = _middle_ranks(F.sum("band_size").over(group_window))
    cumulative_count = F.sum("band_size").over(group_window.orderBy("band"))
    median_bands = (
        banded.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("band_size"))
        .withColumns(
            {
                "lower": lower_rank,
                "upper": upper_rank,
                "before": cumulative_count - F.col("band_size"),
            }
        )
        .filter(
            (F.col("before") < F.col("upper"))
            & (F.col("before") + F.col("band_size") >= F.col("lower"))
        )
    )
    last_rank = F.col("before") + F.sum("count").over(
        Window.partitionBy(*group_cols, "band").orderBy(value_col)
    )
    ranked = banded.join(median_bands, [*group_cols, "band"]).withColumn(
        "last_rank", last_rank
    )
    middle_values = [
        F.min(F.when(F.col("last_rank") >= F.col(rank_col), F.col(value_col)))
        for rank_col in ("lower", "upper")
    ]
    return ranked.groupBy(*group_cols).agg(_midpoint(*middle_values).alias("median"))


def with_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Add a column per named percentile: the smallest value with at least that percentage of the group at or below it.

    ``histogram`` has a ``count`` per group and value. The value column should have low cardinality.
    """
    group_window = Window.partitionBy(*group_cols)
    count = F.sum("count")
    ranked = histogram.withColumns(
        {
            "through": count.over(group_window.orderBy(value_col)),
            "size": count.over(group_window),
        }
    )
    percentile_cols = {
        name: F.min(
            F.when(100 * F.col("through") >= percent * F.col("size"), F.col(value_col))
        ).over(group_window)
        for name, percent in percentiles.items()
    }
    return ranked.withColumns(percentile_cols).drop("through", "size")
