"""Common data access layer for reports, backed by the warehouse or by raw extracts.

Reports normally read the warehouse. They can also run directly on a folder of extracts without a
load, in which case the same transformations are applied lazily and natural keys replace surrogate
keys. Both backends return the same rows and column names.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from tallymart.functions.dates import date_from_key
from tallymart.operators.joins import join_summary
from tallymart.plans import dimensions, transactions
from tallymart.plans.fact import resolve_item_keys
from tallymart.plans.lookups import Lookup
from tallymart.plans.transactions import ORDER_KEY
from tallymart.schema import tables
from tallymart.schema.tables import UNKNOWN_KEY, Dimension, StagingTable
from tallymart.sources.files import Folder
from tallymart.sources.landing import Landing
from tallymart.sources.readiness import require_star_schema
from tallymart.sources.warehouse import Warehouse


def open_marketplace(spark: SparkSession, folder: str) -> Marketplace:
    """Open ``folder`` as a loaded warehouse or as raw extracts, depending on its contents.

    A partially loaded warehouse is rejected because its fact and dimension keys may not match.
    """
    if (Folder(spark, folder) / tables.FACT.layer).exists():
        warehouse = Warehouse(spark, folder)
        require_star_schema(warehouse)
        return StoredMarketplace(warehouse)
    return ExtractMarketplace(Landing(spark, folder))


class Marketplace(ABC):
    """Interface for reading typed transactions, dimension members and sales."""

    @abstractmethod
    def staged(self, table: StagingTable) -> DataFrame:
        """Return a transaction table with unparsed string columns."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's members, excluding the unknown member."""

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the full dimension, including surrogate keys and the unknown member."""

    @abstractmethod
    def sales(
        self, *lookups: Lookup, payments: bool = False, scores: bool = False
    ) -> DataFrame:
        """Return fact rows with their measures, ``purchase_date`` and the ``lookups`` columns.

        Payment measures and the review score are only guaranteed to be present when requested.
        """

    @abstractmethod
    def keyed_sales(self) -> DataFrame:
        """Return fact rows with price, freight and all nine dimension keys."""

    def items(self) -> DataFrame:
        return transactions.typed_items(self.staged(tables.STAGED_ITEMS))

    def orders(self) -> DataFrame:
        return transactions.typed_orders(self.staged(tables.STAGED_ORDERS))

    def payments(self) -> DataFrame:
        return transactions.typed_payments(self.staged(tables.STAGED_PAYMENTS))

    def reviews(self) -> DataFrame:
        return transactions.typed_reviews(self.staged(tables.STAGED_REVIEWS))

    def calendar_orders(self) -> DataFrame:
        """Return orders with dates in the calendar range, as the fact table requires."""
        return self.orders().filter(transactions.dates_in_calendar_range())

    def sold_orders(self) -> DataFrame:
        """Return one row per order that has fact rows."""
        return self.calendar_orders().join(
            self.items().select(ORDER_KEY).distinct(), ORDER_KEY
        )

    def with_payments(self, orders: DataFrame) -> DataFrame:
        return orders.join(
            transactions.summarize_payments(self.payments()), ORDER_KEY, "left"
        )

    def with_scores(self, orders: DataFrame) -> DataFrame:
        return orders.join(
            transactions.max_review_scores(self.reviews()), ORDER_KEY, "left"
        )

    def attach(self, df: DataFrame, *lookups: Lookup) -> DataFrame:
        for lookup in lookups:
            df = lookup.attach(df, self.members)
        return df

    def order_lines(
        self, *lookups: Lookup, payments: bool = False, scores: bool = False
    ) -> DataFrame:
        """Return the ``sales`` rows plus the IDs, status and timestamps the fact table omits.

        Items are joined to orders last, so a subsequent distinct order count needs no shuffle.
        """
        order_lookups = [
            lookup for lookup in lookups if lookup.dimension is tables.CUSTOMER
        ]
        all_items = self.items()
        items = self.attach(
            all_items, *[lookup for lookup in lookups if lookup not in order_lookups]
        )
        orders = self.attach(self.calendar_orders(), *order_lookups)
        if not payments and not scores:
            return items.join(orders, ORDER_KEY)
        if scores:
            orders = self.with_scores(orders)
        if payments:
            orders = self.with_payments(orders).join(
                transactions.price_totals(all_items), ORDER_KEY
            )
        lines = join_summary(items, orders, [ORDER_KEY])
        return transactions.with_allocated_payment(lines) if payments else lines


class StoredMarketplace(Marketplace):
    """Marketplace backed by the warehouse. Each table is pinned to the version first read."""

    def __init__(self, warehouse: Warehouse):
        self._read = cache(warehouse.read)

    def staged(self, table: StagingTable) -> DataFrame:
        return self._read(table)

    def members(self, dimension: Dimension) -> DataFrame:
        return self._read(dimension).filter(col(dimension.surrogate_key) != UNKNOWN_KEY)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._read(dimension)

    def sales(
        self, *lookups: Lookup, payments: bool = False, scores: bool = False
    ) -> DataFrame:
        facts = self._read(tables.FACT).withColumn(
            "purchase_date", date_from_key("sk_data_compra")
        )
        return self.attach(facts, *lookups)

    def keyed_sales(self) -> DataFrame:
        return self._read(tables.FACT)


class ExtractMarketplace(Marketplace):
    """Marketplace backed by raw extracts. Natural keys are assumed to be unique."""

    def __init__(self, landing: Landing):
        self._spark = landing.spark
        self._read = cache(landing.read_for_parsing)
        self._members = cache(self._plan_members)

    def staged(self, table: StagingTable) -> DataFrame:
        return self._read(table.extract)

    def members(self, dimension: Dimension) -> DataFrame:
        return self._members(dimension)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Build the dimension. Provisional hash keys suffice to tell known members from unknown."""
        if dimension in tables.STATIC_DIMENSIONS:
            return dimensions.build_static_dimension(self._spark, dimension)
        hash_key = shiftrightunsigned(xxhash64(dimension.natural_key), 1)
        keyed_members = self.members(dimension).withColumn(
            dimension.surrogate_key, hash_key
        )
        return dimensions.with_unknown_member(keyed_members, dimension)

    def sales(
        self, *lookups: Lookup, payments: bool = False, scores: bool = False
    ) -> DataFrame:
        return self.order_lines(*lookups, payments=payments, scores=scores)

    def keyed_sales(self) -> DataFrame:
        orders = self.with_payments(self.calendar_orders())
        return resolve_item_keys(self.items(), orders, cache(self.dimension))

    def _plan_members(self, dimension: Dimension) -> DataFrame:
        source_df = self._read(dimension.source.extract)
        return dimensions.members(
            dimensions.validate_members(source_df, dimension), dimension
        )
