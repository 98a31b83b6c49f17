"""Read access to the published star schema for reports."""

from collections.abc import Iterator, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.tables import (
    DIM_CALENDAR,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_INVENTORY,
    FACT_SALES,
)
from tillhouse.operators.codes import DictionaryEncoding
from tillhouse.operators.frames import scalar_aggregate
from tillhouse.operators.merge import last_per_key
from tillhouse.operators.skew import HotKeyDetector, skew_join
from tillhouse.sources.warehouse import Warehouse

STORE_PRODUCT_KEY = ["store_id", "product_id"]
PRICED_PRODUCT_COLUMNS = ["product_name", "cost", "price"]

# Fraction of sales sampled for hot key detection. It affects query plans only, never results.
_SAMPLE_FRACTION = 0.1
_DIMENSIONS = {
    "store_id": ("stores", ("store_name", "city", "location")),
    "date_key": (
        "calendar",
        ("day", "year", "month_no", "month_name", "year_month", "week", "year_week"),
    ),
    "product_id": ("products", ("product_name", "category", "cost", "price")),
}


class StarSchema:
    """Joins facts to the dimension attributes that a report requests by name.

    Only the requested attributes are joined, so a dimension's size in a join depends on the columns read.
    Sales facts don't store a price: every report uses the product's current cost and price.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.warehouse = Warehouse(spark, location)

    @cached_property
    def sales(self) -> DataFrame:
        return self.warehouse.read(FACT_SALES)

    @cached_property
    def counts(self) -> DataFrame:
        return self.warehouse.read(FACT_INVENTORY)

    @cached_property
    def products(self) -> DataFrame:
        return self.warehouse.read(DIM_PRODUCT).withColumnsRenamed(
            {"id": "product_id", "name": "product_name"}
        )

    @cached_property
    def stores(self) -> DataFrame:
        return self.warehouse.read(DIM_STORE).withColumnsRenamed(
            {"id": "store_id", "name": "store_name"}
        )

    @cached_property
    def calendar(self) -> DataFrame:
        return self.warehouse.read(DIM_CALENDAR).withColumnRenamed("date", "day")

    def _dimensions(
        self, attributes: Sequence[str | DictionaryEncoding]
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the join key and projected table of each dimension requested by attribute, key or encoding."""
        for key, (name, available) in _DIMENSIONS.items():
            requested = [
                attribute for attribute in attributes if attribute in available
            ]
            if requested or key in attributes:
                yield key, getattr(self, name).select(key, *requested)
        yield from (
            (encoding.key, encoding.table)
            for encoding in attributes
            if isinstance(encoding, DictionaryEncoding)
        )

    def codes(self, *attributes: str) -> DictionaryEncoding:
        """Dictionary-encode attributes of a single dimension, so compact codes can be joined in their place."""
        ((key, dimension),) = self._dimensions(attributes)
        return DictionaryEncoding(dimension, key)

    def attach(
        self, facts: DataFrame, *attributes: str | DictionaryEncoding
    ) -> DataFrame:
        """Join attributes to unaggregated facts, handling skew from hot products or stores."""
        dimensions = dict(self._dimensions(attributes))
        detector = HotKeyDetector(facts, *dimensions)
        for key, dimension in dimensions.items():
            facts = skew_join(facts, dimension, key, probe=detector)
        return facts

    def attach_priced(
        self, facts: DataFrame, *attributes: str | DictionaryEncoding
    ) -> DataFrame:
        """Join the product's name, cost and price, then the given attributes, using :meth:`attach`.

        The product join may shuffle, so it runs first, while the rows are still narrow.
        """
        return self.attach(self.attach(facts, *PRICED_PRODUCT_COLUMNS), *attributes)

    def attach_to_totals(
        self,
        totals: DataFrame,
        *attributes: str | DictionaryEncoding,
        how: str = "inner"
    ) -> DataFrame:
        """Join attributes to per-product aggregates. Aggregation removes product skew, so plain joins suffice."""
        for key, dimension in self._dimensions(attributes):
            totals = totals.join(dimension, key, how)
        return totals

    def attach_in_tasks(
        self,
        totals: DataFrame,
        tasks: int | None,
        *attributes: str | DictionaryEncoding,
        salted_by: HotKeyDetector | None = None
    ) -> DataFrame:
        """Join attributes to aggregates nearly as large as the sales table. Shuffle joins use ``tasks`` partitions.

        If the aggregates are already partitioned by a dimension's key, pass the detector that salted them as
        ``salted_by`` to join that dimension without reshuffling them.
        """
        if tasks is None:
            return self.attach_to_totals(totals, *attributes)
        dimensions = dict(self._dimensions(attributes))
        detector = salted_by or HotKeyDetector(self.sales, *dimensions, tasks=tasks)
        for key, dimension in dimensions.items():
            totals = skew_join(
                totals, dimension, key, probe=detector, salted=salted_by is not None
            )
        return totals

    def sales_with(self, *attributes: str) -> DataFrame:
        """Return sales inner-joined to the dimensions that provide the given attributes."""
        return self.attach(self.sales, *attributes)

    def matched_sales(self, *attributes: str) -> DataFrame:
        """Return sales that have a matching store, product and calendar row."""
        return self.sales_with(*_DIMENSIONS, *attributes)

    def dated_sales(self, *attributes: str) -> DataFrame:
        """Return sales that have a non-null ``day`` in the calendar dimension."""
        return self.sales_with("day", *attributes).filter(F.col("day").isNotNull())

    def hot_groups(
        self,
        attributes: Sequence[str | DictionaryEncoding],
        along: str | None = None,
        tasks: int | None = None,
    ) -> HotKeyDetector:
        """Build a hot key detector for sales grouped by these attributes. Ids that share a name count as one key.

        For an aggregation split into ``tasks`` partitions by the ``along`` attribute, it also runs fine-grained
        detection on that attribute.
        """
        sample = self.attach_to_totals(
            self.sales.sample(_SAMPLE_FRACTION, seed=1), *attributes
        )
        key = [
            column
            for attr in attributes
            for column in (
                attr.columns if isinstance(attr, DictionaryEncoding) else [attr]
            )
        ]
        return (
            HotKeyDetector(sample, key, along, tasks=tasks, fine=True)
            if along
            else HotKeyDetector(sample, key)
        )

    def last_sale_day(self) -> Column:
        """Return the latest sale date across all stores. Only one column of the sales table is scanned."""
        return scalar_aggregate(self.dated_sales(), F.max("day"))

    def sales_since(self, start_date: Column) -> DataFrame:
        """Return sales dated on or after ``start_date``. A lower bound on ``date_key`` lets the scan skip older files."""
        min_date_key = scalar_aggregate(
            self.calendar.filter(F.col("day") >= start_date), F.min("date_key")
        )
        return self.attach(
            self.sales.filter(F.col("date_key") >= min_date_key), "day"
        ).filter(F.col("day") >= start_date)

    def latest_counts(self) -> DataFrame:
        """Return the latest ``in_stock`` per store and product, by highest batch id and then highest id."""
        inventory = self.counts.select(
            *STORE_PRODUCT_KEY, "row_batch_id", "id", "in_stock"
        )
        return last_per_key(
            inventory, STORE_PRODUCT_KEY, ["row_batch_id", "id"]
        ).select(*STORE_PRODUCT_KEY, "in_stock")
