"""Dictionary-encode a small table's columns as one integer to reduce the size of large shuffles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizes import is_small


class DictionaryEncoding:
    """Encode the non-key columns of ``table`` as an integer code that preserves grouping and sort order, nulls first.

    ``columns`` lists the columns to group and sort by. Codes are assigned in a single task, so only a table
    small enough to broadcast is encoded. A larger table keeps its original columns.
    """

    def __init__(self, table: DataFrame, key: str):
        self.table = table
        self.key = key
        self.columns = table.drop(key).columns
        self._values = None
        if is_small(table):
            code_column = f"{key}_code"
            encoded_df = table.coalesce(1).withColumn(
                code_column, F.dense_rank().over(Window.orderBy(self.columns))
            )
            self.table = encoded_df.select(key, code_column)
            self.columns = [code_column]
            self._values = encoded_df.drop(key).distinct()

    def decode(self, df: DataFrame) -> DataFrame:
        """Join the original columns back onto ``df``, which must contain ``columns``."""
        return df if self._values is None else df.join(self._values, self.columns)
