"""Declared schemas and constraints of the warehouse tables.

There are three kinds of key. ``id`` is a surrogate key assigned by the warehouse. ``row_key`` is the
source system's business key, as a string. ``store_key`` and ``product_key`` in staged facts reference a
dimension's ``row_key`` cast to an integer; publishing resolves them to ``store_id`` and ``product_id``.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition. Parquet enforces neither ``required`` nor ``max_length``; the jobs validate them."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and partitioning.

    With ``starts_empty``, reading the table before its first write returns no rows. For any other
    table that is an error, so that a mistyped path isn't mistaken for an empty warehouse. A table
    with ``buckets`` is hash-partitioned on ``row_key`` into that many partitions.
    """

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    business_key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    starts_empty: bool = False
    buckets: int = 0

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def payload(self) -> tuple[Field, ...]:
        """The data columns, excluding the row's own keys and lineage columns."""
        return tuple(
            field
            for field in self.fields
            if field not in (ID, ROW_KEY, BATCH, CREATED, MODIFIED)
        )


ID = Field("id", "bigint", required=True)
ROW_KEY = Field("row_key", "string", max_length=200)
BATCH = Field("row_batch_id", "bigint", required=True)
CREATED = Field("row_created", "timestamp", required=True)
MODIFIED = Field("row_modified", "timestamp", required=True)

MONEY = "decimal(18,2)"


def derived_table(
    name: str, columns: dict[str, str], partition_by: tuple[str, ...] = ()
) -> TableSpec:
    """Declare a table that a job derives from other tables."""
    fields = tuple(
        Field(column, column_type) for column, column_type in columns.items()
    )
    return TableSpec(name, fields, partition_by=partition_by, starts_empty=True)


def staging_table(name: str, *payload: Field) -> TableSpec:
    """Declare a staging table partitioned by batch, with business keys unique within each batch."""
    fields = (ID, ROW_KEY, *payload, BATCH, CREATED)
    return TableSpec(
        name, fields, "id", ("row_batch_id", "row_key"), partition_by=("row_batch_id",)
    )


def dimension_table(name: str, *payload: Field) -> TableSpec:
    """Declare a dimension table of current values, with one row per business key."""
    return TableSpec(
        name, (ID, ROW_KEY, *payload, BATCH, CREATED, MODIFIED), "id", ("row_key",)
    )


def fact_table(name: str, *payload: Field) -> TableSpec:
    """Declare a fact table partitioned by batch, with one row per business key."""
    fields = (ID, ROW_KEY, *payload, BATCH, CREATED)
    return TableSpec(name, fields, "id", ("row_key",), partition_by=("row_batch_id",))


STG_PRODUCT = staging_table(
    "stg_product",
    Field("name", "string", max_length=200),
    Field("category", "string", max_length=50),
    Field("cost", MONEY),
    Field("price", MONEY),
)
STG_STORE = staging_table(
    "stg_store",
    Field("name", "string", max_length=50),
    Field("city", "string", max_length=50),
    Field("location", "string", max_length=50),
)
STG_SALES = staging_table(
    "stg_sales",
    Field("sale_date", "date"),
    Field("receipt", "string", max_length=20),
    Field("store_key", "bigint"),
    Field("product_key", "bigint"),
    Field("units_sold", "smallint"),
)
STG_INVENTORY = staging_table(
    "stg_inventory",
    Field("store_key", "bigint"),
    Field("product_key", "bigint"),
    Field("in_stock", "int"),
)

DIM_PRODUCT = dimension_table(
    "dim_product",
    Field("name", "string", max_length=200),
    Field("category", "string", max_length=50),
    Field("cost", MONEY, required=True),
    Field("price", MONEY, required=True),
)
DIM_STORE = dimension_table(
    "dim_store",
    Field("name", "string", required=True, max_length=50),
    Field("city", "string", required=True, max_length=50),
    Field("location", "string", required=True, max_length=50),
)
DIM_CALENDAR = TableSpec(
    "dim_calendar",
    (
        Field("date_key", "bigint", required=True),
        Field("date", "date"),
        Field("year", "int"),
        Field("month_no", "int"),
        Field("month_name", "string", max_length=20),
        Field("year_month", "string", max_length=7),
        Field("week", "int"),
        Field("year_week", "string", max_length=7),
    ),
    primary_key="date_key",
    business_key=("date",),
)

FACT_SALES = fact_table(
    "fact_sales",
    Field("date_key", "bigint", required=True),
    Field("receipt", "string", required=True, max_length=20),
    Field("store_id", "bigint", required=True),
    Field("product_id", "bigint", required=True),
    Field("units_sold", "smallint", required=True),
)
FACT_INVENTORY = fact_table(
    "fact_inventory",
    Field("store_id", "bigint", required=True),
    Field("product_id", "bigint", required=True),
    Field("in_stock", "int", required=True),
)

ERROR_LOG = TableSpec(
    "error_log",
    (
        ID,
        Field("ref_table", "string", max_length=20),
        Field("ref_column", "string", max_length=20),
        Field("ref_id", "bigint"),
        Field("ref_row_batch_id", "bigint"),
        Field("error", "string", max_length=100),
    ),
    primary_key="id",
    starts_empty=True,
)

FEED_LINES = TableSpec(
    "feed_lines",
    (
        Field("line_id", "bigint", required=True),
        Field("entity", "string", required=True),
        BATCH,
        Field("line", "string"),
        Field("received_at", "timestamp", required=True),
    ),
    partition_by=("entity", "row_batch_id"),
)

STAGING_TABLES = (STG_PRODUCT, STG_STORE, STG_SALES, STG_INVENTORY)
WAREHOUSE_TABLES = (
    *STAGING_TABLES,
    DIM_PRODUCT,
    DIM_STORE,
    DIM_CALENDAR,
    FACT_SALES,
    FACT_INVENTORY,
    ERROR_LOG,
)
