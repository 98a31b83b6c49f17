"""Declarative definitions of the four entities loaded into the warehouse.

The load jobs are generic: everything specific to products, stores, sales or inventory is
configured here. Adding a dimension or fact takes a new declaration, not a new job.
"""

from dataclasses import dataclass

from tillhouse.model import tables
from tillhouse.model.tables import Field, TableSpec, derived_table

MISSING_TEXT = "n/a"


@dataclass(frozen=True)
class Rule:
    """A data quality rule: the column name to log, a SQL predicate matching invalid rows and an error message."""

    column: str
    broken_when: str
    message: str
    replacement: str | int | None = None


@dataclass(frozen=True)
class Entity:
    """A dataset that lands in ``staging`` and is published to ``table``."""

    name: str
    staging: TableSpec
    table: TableSpec
    log_label: str
    rules: tuple[Rule, ...]

    @property
    def quarantine(self) -> TableSpec:
        """The table of complete rejected rows and their rejection reasons, kept so that they survive a purge."""
        fields = (*self.staging.fields, Field("reasons", "string"))
        return TableSpec(f"rejected_{self.name}", fields, starts_empty=True)

    @property
    def settled(self) -> TableSpec:
        """The table of rows removed from quarantine. ``settled_as`` records if they were recovered or rolled back."""
        fields = (*self.quarantine.fields, Field("settled_as", "string"))
        return TableSpec(f"settled_{self.name}", fields, starts_empty=True)


@dataclass(frozen=True)
class Dimension(Entity):
    """A Type 1 slowly changing dimension: a later row overwrites an earlier one with the same business key."""

    @property
    def attributes(self) -> list[str]:
        return [field.name for field in self.table.payload]

    @property
    def arrivals(self) -> TableSpec:
        """The table recording the batch in which each business key first appeared."""
        return derived_table(
            f"{self.name}_arrivals", {"row_key": "string", "row_batch_id": "bigint"}
        )


@dataclass(frozen=True)
class DimensionLookup:
    """A lookup that resolves a staged fact's ``key_column`` to the surrogate ``id_column`` of a dimension."""

    name: str
    key_column: str
    id_column: str
    table: TableSpec


@dataclass(frozen=True)
class Fact(Entity):
    """An insert-only entity: only the first valid row for each business key is loaded.

    ``required`` pairs a rejection reason with the column that must not be null.
    """

    links: tuple[DimensionLookup, ...]
    required: tuple[tuple[str, str], ...]
    quantity: str


def not_null(column: str) -> Rule:
    """Build a rule that logs null text values and replaces them with ``n/a``."""
    return Rule(
        column, f"{column} IS NULL", f"Invalid data: {column} is NULL", MISSING_TEXT
    )


def not_negative(column: str) -> Rule:
    """Build a rule that logs null or negative amounts and replaces them with 0."""
    return Rule(
        column,
        f"{column} IS NULL OR {column} < 0",
        f"Invalid data: {column} is negative or NULL",
        0,
    )


DATE_LOOKUP = DimensionLookup("date", "sale_date", "date_key", tables.DIM_CALENDAR)
STORE_LOOKUP = DimensionLookup("store", "store_key", "store_id", tables.DIM_STORE)
PRODUCT_LOOKUP = DimensionLookup(
    "product", "product_key", "product_id", tables.DIM_PRODUCT
)

# Log labels, logged column names and messages match the values in existing error logs.
PRODUCT = Dimension(
    name="product",
    staging=tables.STG_PRODUCT,
    table=tables.DIM_PRODUCT,
    log_label="dimProduct_stg",
    rules=(
        not_null("name"),
        not_null("category"),
        not_negative("cost"),
        not_negative("price"),
    ),
)
STORE = Dimension(
    name="store",
    staging=tables.STG_STORE,
    table=tables.DIM_STORE,
    log_label="dimStores_stg",
    rules=(not_null("name"), not_null("city"), not_null("location")),
)
UNKNOWN_PRODUCT = Rule(
    "idProduct",
    "NOT product_known",
    "Invalid data: idProduct does not exist in dimProduct",
)
NULL_UNITS = Rule("unitsSold", "units_sold IS NULL", "Invalid data: unitsSold is NULL")
SALES = Fact(
    name="sales",
    staging=tables.STG_SALES,
    table=tables.FACT_SALES,
    log_label="factSales_stg",
    rules=(UNKNOWN_PRODUCT, NULL_UNITS),
    links=(DATE_LOOKUP, STORE_LOOKUP, PRODUCT_LOOKUP),
    required=(("receipt", "receipt"), ("units", "units_sold")),
    quantity="units_sold",
)
INVENTORY = Fact(
    name="inventory",
    staging=tables.STG_INVENTORY,
    table=tables.FACT_INVENTORY,
    log_label="factInventory_stg",
    rules=(),
    links=(STORE_LOOKUP, PRODUCT_LOOKUP),
    required=(("stock", "in_stock"),),
    quantity="in_stock",
)

DIMENSIONS = (PRODUCT, STORE)
FACTS = (SALES, INVENTORY)
ENTITIES = (*DIMENSIONS, *FACTS)
