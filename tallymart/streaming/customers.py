"""Streaming job for the customer profile change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymart.jobs.dimensions import is_loaded, load_dimension
from tallymart.jobs.merges import merge_changes
from tallymart.schema.tables import CUSTOMER
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import start


def start_customer_dimension(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge the change feed into the customer dimension (SCD Type 1). Surrogate keys are stable."""
    if not is_loaded(warehouse, CUSTOMER):
        load_dimension(landing, warehouse, CUSTOMER)

    def process_batch(changes_df: DataFrame, _: int) -> None:
        merge_changes(warehouse, CUSTOMER, changes_df)

    feed_df = landing.stream(CUSTOMER.feed.extract).filter(CUSTOMER.feed.where)
    return start(
        feed_df, warehouse, CUSTOMER.name, process_batch, every, feeds=CUSTOMER
    )


def stream_customer_dimension(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process available changes and return each customer with its last applied update ID."""
    warehouse = Warehouse.at(spark, target)
    start_customer_dimension(Landing(spark, folder), warehouse).awaitTermination()
    return warehouse.read(CUSTOMER, hidden=True).select(
        *CUSTOMER.columns, "last_update_id"
    )
