"""Streaming jobs for incoming order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.dates import month_key
from tallymart.functions.money import TOTAL
from tallymart.jobs.fact import get_order_months, refresh_orders, create_empty_fact
from tallymart.jobs.load import load_fact_inputs
from tallymart.operators.constraints import drop_duplicate_rows
from tallymart.plans.marketplace import ExtractMarketplace
from tallymart.plans.transactions import ORDER_KEY, typed_items
from tallymart.schema.extracts import ORDER_ITEMS, ORDERS, PRODUCTS
from tallymart.schema.tables import (
    FACT,
    PRODUCT,
    STAGED_ITEMS,
    STAGING,
    Partition,
    Table,
    hash_partition,
)
from tallymart.session import cached, run_concurrently
from tallymart.sources.landing import Landing
from tallymart.sources.readiness import has_star_schema
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import add_to_totals, start

DAILY_SALES = Table(
    "live",
    "daily_sales",
    {
        "sale_date": "date",
        "categoria": "string",
        "qtd_pedidos": "bigint",
        "qtd_itens": "bigint",
        "receita_total": TOTAL,
    },
    key=("sale_date", "categoria"),
)

# Orders already counted in each category's totals, so late-arriving items do not double-count them.
COUNTED_ORDERS = Table(
    "live",
    "counted_orders",
    {ORDER_KEY: "string", "categoria": "string", "sale_date": "date"},
    key=(ORDER_KEY, "categoria"),
    partition=Partition("purchase_month", lambda: month_key("sale_date")),
)

# Lookup tables for enriching items, to avoid parsing the order and product extracts in each batch.
SALE_DATES = Table(
    "live",
    "sale_dates",
    {ORDER_KEY: "string", "sale_date": "date"},
    partition=hash_partition(ORDER_KEY),
)
CATEGORIES = Table(
    "live", "categories", {PRODUCT.natural_key: "string", "categoria": "string"}
)


def start_fact_upsert(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stage incoming items and rebuild the fact rows of the affected orders.

    The whole order is rebuilt because a new item changes every other item's payment allocation.
    """
    if not has_star_schema(warehouse):
        with warehouse.draft() as draft:
            load_fact_inputs(
                landing, draft, [t for t in STAGING if t is not STAGED_ITEMS]
            )
            draft.clear(STAGED_ITEMS)
        create_empty_fact(warehouse)

    def process_batch(items_df: DataFrame, _: int) -> None:
        warehouse.append_new(STAGED_ITEMS, drop_duplicate_rows(items_df))
        order_ids_df = items_df.select("order_id")
        refresh_orders(
            warehouse, order_ids_df, get_order_months(warehouse, order_ids_df)
        )

    items_df = landing.stream(ORDER_ITEMS)
    return start(
        items_df, warehouse, "fact_upsert", process_batch, every, feeds=STAGED_ITEMS
    )


def start_daily_sales(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exact order, item and revenue totals by day and category, including late data."""
    warehouse.create_missing(DAILY_SALES, COUNTED_ORDERS)

    def process_batch(items_df: DataFrame, batch_id: int) -> None:
        _refresh_lookups(landing, warehouse)
        items_df = typed_items(items_df)
        sales_df = (
            items_df.join(warehouse.read(CATEGORIES), PRODUCT.natural_key)
            .join(warehouse.read_around(SALE_DATES, items_df), ORDER_KEY)
            .groupBy(*COUNTED_ORDERS.columns)
            .agg(count("*").alias("qtd_itens"), F.sum("preco").alias("receita_total"))
        )
        with cached(sales_df), cached(
            warehouse.unseen(COUNTED_ORDERS, sales_df)
        ) as new_orders_df:
            counts_df = new_orders_df.select(
                *DAILY_SALES.key, lit(1).alias("qtd_pedidos")
            )
            deltas_df = sales_df.drop(ORDER_KEY).unionByName(
                counts_df, allowMissingColumns=True
            )
            # Write totals before marking the orders as counted, or a retry would skip them.
            add_to_totals(warehouse, DAILY_SALES, deltas_df, batch_id)
            warehouse.append(COUNTED_ORDERS, new_orders_df)

    return start(
        landing.stream(ORDER_ITEMS), warehouse, DAILY_SALES.name, process_batch, every
    )


def _refresh_lookups(landing: Landing, warehouse: Warehouse) -> None:
    """Rebuild the lookup tables if any of their source files has changed."""
    metadata = {"source": landing.fingerprint(ORDERS) + landing.fingerprint(PRODUCTS)}
    if all(
        metadata.items() <= warehouse.notes(table).items()
        for table in (SALE_DATES, CATEGORIES)
    ):
        return
    marketplace = ExtractMarketplace(landing)
    dates_df = marketplace.calendar_orders().withColumnRenamed(
        "purchase_date", "sale_date"
    )
    categories_df = marketplace.members(PRODUCT).withColumnRenamed(
        "category_name", "categoria"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(SALE_DATES, dates_df, notes=metadata),
        lambda: warehouse.replace(CATEGORIES, categories_df, notes=metadata),
    )


def stream_fact_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert available items into the fact table and return its amounts and late-delivery flags."""
    warehouse = Warehouse.at(spark, target)
    start_fact_upsert(Landing(spark, folder), warehouse).awaitTermination()
    measures = "sk_data_compra", "preco", "valor_pagamento", "flag_entrega_atrasada"
    return warehouse.read(FACT).select(*FACT.key, *measures)


def stream_daily_sales(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process available order items and return the daily sales totals."""
    warehouse = Warehouse.at(spark, target)
    start_daily_sales(Landing(spark, folder), warehouse).awaitTermination()
    return warehouse.read(DAILY_SALES)
