"""Table insert helpers: append with generated ids, and idempotent insert by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.merge import filter_new_rows
from tillhouse.operators.numbering import assign_ids
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.table import Table


def insert_numbered(table: Table, df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Append ``df`` with the table's next ids and return the stored rows. ``df`` must be unique on ``key``."""
    last_id = table.last_id()
    with_ids, new_last_id = assign_ids(df, key, last_id)
    if new_last_id == last_id:
        return table.no_rows()
    return table.append(with_ids, last_id=new_last_id)


def insert_if_absent(
    table: Table, df: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """Idempotently append rows whose key is not yet in the table, and return them as stored."""
    with Scratch(table.spark) as scratch:
        new_rows = (
            filter_new_rows(df.select(table.spec.columns), table.read(), key, scratch)
            if table.version()
            else df
        )
        # Rebalance to avoid small files: there are typically many tasks with only a few new rows each.
        return table.append(new_rows.hint("rebalance"))
