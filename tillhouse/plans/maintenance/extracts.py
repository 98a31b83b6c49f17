"""Sales extracts and summary tables for downstream consumers."""

from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.model.tables import (
    DIM_CALENDAR,
    FACT_SALES,
    Field,
    TableSpec,
    derived_table,
)
from tillhouse.operators.frames import distinct_values, literal_array
from tillhouse.plans.star import StarSchema
from tillhouse.sources.filesystem import Folder, escape_glob
from tillhouse.sources.warehouse import Warehouse, open_target

SALES_EXPORT = derived_table(
    "sales_export",
    {
        "sale_id": "bigint",
        "receipt": "string",
        "units_sold": "smallint",
        "day": "date",
        "year_month": "string",
        "store_name": "string",
        "city": "string",
        "location": "string",
        "product_name": "string",
        "category": "string",
        "turnover": TOTAL_TYPE,
        "costs": TOTAL_TYPE,
    },
    partition_by=("year_month",),
)

_SUMMARY_KEY = ["year_month", "store_id", "product_id"]
_SUMMARY_NUMERIC_COLUMNS = [
    "store_id",
    "product_id",
    "lines",
    "units",
    "first_batch_id",
    "last_batch_id",
]
SALES_SUMMARY = TableSpec(
    "sales_summary",
    (
        Field("year_month", "string", required=True),
        *(Field(name, "bigint") for name in _SUMMARY_NUMERIC_COLUMNS),
    ),
    partition_by=("year_month",),
    starts_empty=True,
)


def export_sales_star(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Export sales as a denormalized table partitioned by month, and read it back.

    ``sales_export/data`` contains only the current export, so any Parquet reader can load it. A new export
    is renamed to that path only once complete. The previous one is kept alongside it as ``superseded-*``.
    """
    warehouse = open_target(spark, location, target)
    attributes = [
        "day",
        "year_month",
        "store_name",
        "city",
        "location",
        "product_name",
        "category",
        "cost",
        "price",
    ]
    sales = (
        StarSchema(spark, warehouse.location)
        .matched_sales(*attributes)
        .withColumnRenamed("id", "sale_id")
    )
    units = F.col("units_sold")
    with_amounts = sales.withColumns(
        {"turnover": units * F.col("price"), "costs": units * F.col("cost")}
    )
    df = with_amounts.select(
        [F.col(field.name).cast(field.type) for field in SALES_EXPORT.fields]
    )

    export_dir = Folder(spark, f"{warehouse.location}/{SALES_EXPORT.name}")
    run_id = uuid4().hex
    df.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(
        f"{export_dir.location}/draft-{run_id}"
    )
    if export_dir.has("data"):
        export_dir.rename("data", f"superseded-{run_id}")
    export_dir.rename(f"draft-{run_id}", "data")
    return (
        spark.read.schema(df.schema)
        .parquet(escape_glob(f"{export_dir.location}/data"))
        .select(df.columns)
    )


def _aggregate_summary(df: DataFrame) -> DataFrame:
    return df.groupBy(_SUMMARY_KEY).agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.min("first_batch_id").alias("first_batch_id"),
        F.max("last_batch_id").alias("last_batch_id"),
    )


def _get_months_by_date_key(
    warehouse: Warehouse, date_keys: Collection[int]
) -> Mapping[int, str | None]:
    """Map each date key to its calendar month, or None if unknown. There is only one key per day with sales."""
    keys_df = warehouse.spark.range(1).select(
        F.explode(literal_array(list(date_keys), "bigint")).alias("date_key")
    )
    matched = (
        warehouse.read(DIM_CALENDAR)
        .join(keys_df, "date_key")
        .select("date_key", "year_month")
    )
    return dict.fromkeys(date_keys) | dict(matched.collect())


def merge_into_summary(warehouse: Warehouse, batch_ids: Collection[int]) -> None:
    """Merge batches into the monthly summary, reading only their sales and rewriting only the affected months.

    The merged batch ids and date-to-month mapping are committed atomically with the rows. This prevents
    double counting and lets sales with unknown dates be backfilled once the calendar has them. The summary
    is rebuilt if a merged batch was corrected, appended to or rolled back, or if a date's month changed.
    """
    summary = warehouse.table(SALES_SUMMARY)
    facts = warehouse.table(FACT_SALES)
    merged_ids = set(summary.note("batch_ids", []))
    old_months = dict(summary.note("months", []))
    all_ids, new_months = merged_ids | set(batch_ids), _get_months_by_date_key(
        warehouse, old_months
    )
    changed_days = [
        date_key
        for date_key, month in old_months.items()
        if month != new_months[date_key]
    ]
    month_reassigned = any(
        old_months[date_key] is not None for date_key in changed_days
    )
    if month_reassigned or (
        merged_ids and summary.note("fingerprint") != facts.fingerprint(merged_ids)
    ):
        merged_ids = set()
    if all_ids == merged_ids and not changed_days:
        return

    delta = facts.read(all_ids - merged_ids).unionByName(
        facts.read(merged_ids).filter(F.col("date_key").isin(changed_days))
    )
    new_months = _get_months_by_date_key(
        warehouse, {*new_months, *distinct_values(delta, "date_key")}
    )
    sales = StarSchema(warehouse.spark, warehouse.location).attach(delta, "year_month")
    new_rows = sales.filter(F.isnotnull("year_month")).selectExpr(
        *_SUMMARY_KEY,
        "1 AS lines",
        "units_sold AS units",
        "row_batch_id AS first_batch_id",
        "row_batch_id AS last_batch_id",
    )
    metadata = {
        "batch_ids": sorted(all_ids),
        "fingerprint": facts.fingerprint(all_ids),
        "months": list(new_months.items()),
    }
    if merged_ids:
        months = distinct_values(new_rows, "year_month")
        summary.replace_partitions(
            months,
            _aggregate_summary(summary.read(months).unionByName(new_rows)),
            **metadata,
        )
    else:
        summary.overwrite(_aggregate_summary(new_rows), **metadata)


def refresh_sales_summary(
    spark: SparkSession, location: str, *, target: str | None = None
) -> DataFrame:
    """Refresh and return the stored sales summary by month, store and product.

    ``change`` shows how the latest batch affected each row: ``new``, ``updated`` or ``kept``. Late-arriving
    sales update the month they occurred in, regardless of its age.
    """
    warehouse = open_target(spark, location, target)
    batch_ids = warehouse.table(FACT_SALES).batch_ids()
    earlier, latest = batch_ids[:-1], batch_ids[-1:]
    merge_into_summary(warehouse, earlier)
    merge_into_summary(warehouse, latest)
    change = F.when(F.col("first_batch_id").isin(latest), "new").when(
        F.col("last_batch_id").isin(latest), "updated"
    )
    return (
        warehouse.read(SALES_SUMMARY)
        .withColumn("change", change.otherwise("kept"))
        .drop("first_batch_id")
    )
