"""Match supply to demand within each key, without cross-joining suppliers and receivers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate(balances_df: DataFrame, key: str, party_column: str) -> DataFrame:
    """Allocate positive ``balance`` values to negative ones, returning ``giver``, ``taker`` and ``units`` per key.

    Suppliers and receivers are each sorted by absolute balance descending, then by party ascending, and
    matched greedily until one side is exhausted. Each distinct running total marks the end of at most
    one transfer, so a key has fewer transfers than parties.
    """
    is_supplier = F.col("balance") > 0
    quantity = F.abs("balance")
    priority_window = Window.partitionBy(key, is_supplier).orderBy(
        quantity.desc(), party_column
    )
    # Repartition by the key alone so that the windows and the aggregation below share one shuffle.
    cumulative_df = (
        balances_df.filter(quantity > 0)
        .repartition(key)
        .withColumn("end", F.sum(quantity).over(priority_window))
    )
    boundaries_df = cumulative_df.groupBy(key, "end").agg(
        F.max(F.when(is_supplier, F.col(party_column))).alias("giver"),
        F.max(F.when(~is_supplier, F.col(party_column))).alias("taker"),
    )
    descending_window = Window.partitionBy(key).orderBy(F.desc("end"))

    def backfill(column: str) -> Column:
        return F.last(column, ignorenulls=True).over(descending_window).alias(column)

    units = F.col("end") - F.lead("end", default=0).over(descending_window)
    return boundaries_df.select(
        key, backfill("giver"), backfill("taker"), units.alias("units")
    ).dropna()
