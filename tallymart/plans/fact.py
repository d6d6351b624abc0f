"""The sales fact table, with one row per order item.

Order-level attributes are resolved at the order grain, where there is no key skew. The result is
then joined once to the order items, which are the largest table.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, isnull, length, lit

from tallymart.functions.dates import CALENDAR_YEARS
from tallymart.functions.text import pad_prefix
from tallymart.operators.joins import join_summary
from tallymart.plans.transactions import (
    ORDER_KEY,
    summarize_payments,
    price_totals,
    max_review_scores,
    with_allocated_payment,
)
from tallymart.schema.extracts import ID_LENGTH
from tallymart.schema.tables import (
    CUSTOMER,
    FACT,
    STATIC_DIMENSIONS,
    FOREIGN_KEYS,
    GEOGRAPHY,
    GEOGRAPHY_KEY,
    ORDER_STATUS,
    PAYMENT_TYPE,
    POSTAL_PREFIX,
    PRODUCT,
    SELLER,
    UNKNOWN_KEY,
    Dimension,
)

DimensionReader = Callable[[Dimension], DataFrame]


def build_key_map(
    dimension: Dimension, read_dim: DimensionReader, small: Collection[Dimension] = ()
) -> DataFrame:
    """Map a dimension's natural keys to the corresponding foreign keys of the fact table."""
    dim_df = read_dim(dimension)
    key_columns = [dimension.natural_key, dimension.surrogate_key]
    if dimension in STATIC_DIMENSIONS:
        return broadcast(dim_df.select(*key_columns))
    if dimension not in GEOGRAPHY_KEY:
        return dim_df.select(*key_columns)
    prefix_matches = pad_prefix(POSTAL_PREFIX[dimension]) == col(GEOGRAPHY.natural_key)
    geo_key = coalesce(GEOGRAPHY.surrogate_key, lit(UNKNOWN_KEY)).alias(
        GEOGRAPHY_KEY[dimension]
    )
    geography = (
        broadcast(read_dim(GEOGRAPHY)) if GEOGRAPHY in small else read_dim(GEOGRAPHY)
    )
    return dim_df.join(geography, prefix_matches, "left").select(*key_columns, geo_key)


def dimension_keys(read_dim: DimensionReader) -> dict[str, DataFrame]:
    """Return the valid surrogate keys for each of the fact table's nine foreign key columns."""
    return {
        key: read_dim(parent).select(parent.surrogate_key)
        for key, parent in FOREIGN_KEYS.items()
    }


def lookup_keys(
    df: DataFrame,
    read_dim: DimensionReader,
    *dimensions: Dimension,
    small: Collection[Dimension] = (),
) -> DataFrame:
    """Look up surrogate keys for the natural keys in ``df``. Unmatched rows get ``UNKNOWN_KEY``.

    Dimensions listed in ``small`` are broadcast.
    """
    for dimension in dimensions:
        key_map = build_key_map(dimension, read_dim, small)
        key_map = broadcast(key_map) if dimension in small else key_map
        joined = df.join(key_map, dimension.natural_key, "left")
        df = joined.fillna(UNKNOWN_KEY, key_map.columns[1:])
    return df


def resolve_item_keys(
    items: DataFrame,
    orders: DataFrame,
    read_dim: DimensionReader,
    small: Collection[Dimension] = (),
) -> DataFrame:
    """Join items to orders that include their payment type, and resolve the remaining keys."""
    order_dimensions = ORDER_STATUS, PAYMENT_TYPE, CUSTOMER
    unresolved = [
        dimension
        for dimension in order_dimensions
        if dimension.surrogate_key not in orders.columns
    ]
    return join_summary(
        lookup_keys(items, read_dim, SELLER, PRODUCT, small=small),
        lookup_keys(orders, read_dim, *unresolved, small=small),
        [ORDER_KEY],
    )


def build_fact_candidates(
    items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    read_dim: DimensionReader,
    small: Collection[Dimension] = (),
    order_ids: DataFrame | None = None,
) -> DataFrame:
    """Return every item that has a matching order, with all fact columns except ``sk_venda``.

    ``order_ids`` optionally restricts the orders and must be distinct. Its join reuses the shuffle
    needed for the per-order aggregates.
    """
    # Resolve keys before joining the aggregates to keep rows narrow in the customer join.
    orders = lookup_keys(orders, read_dim, ORDER_STATUS, CUSTOMER, small=small)
    if order_ids is not None:
        orders = orders.join(order_ids, ORDER_KEY)
    for summary_df in (
        price_totals(items),
        summarize_payments(payments),
        max_review_scores(reviews),
    ):
        orders = orders.join(summary_df, ORDER_KEY, "left")
    line_items = with_allocated_payment(
        resolve_item_keys(items, orders, read_dim, small)
    )
    return line_items.selectExpr(*list(FACT.columns)[1:])


def fact_rules() -> dict[str, Column]:
    """Return the validation rules that reject candidate fact rows."""

    def is_outside_calendar(key: str) -> Column:
        return ~expr(f"{key} div 10000").isin(*CALENDAR_YEARS) & (
            col(key) != UNKNOWN_KEY
        )

    return {
        "purchase_missing": isnull("sk_data_compra"),
        "purchase_outside_calendar": is_outside_calendar("sk_data_compra"),
        "delivery_outside_calendar": is_outside_calendar("sk_data_entrega"),
        "item_number_missing": isnull("order_item_id"),
        "order_id_too_long": length(ORDER_KEY) > ID_LENGTH,
    }
