"""Publish the business views to SQL clients."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallymart.plans import views
from tallymart.schema.tables import FACT, STAR_SCHEMA_TABLES, UNKNOWN_KEY
from tallymart.session import run_concurrently
from tallymart.sources.warehouse import Warehouse

LAYER = "bi"


def publish_views(warehouse: Warehouse) -> None:
    """Register the star schema tables in the catalog and create or replace the five views on them.

    Catalog names track the latest table version, so a rebuilt fact is visible without republishing.
    """
    warehouse.create_layer(FACT.layer)
    layer = warehouse.create_layer(LAYER)

    def create_view(view: views.BusinessView) -> None:
        sales = warehouse.sql_name(FACT)
        if view.dimension:
            join_key = view.dimension.surrogate_key
            dimension_table = warehouse.sql_name(view.dimension)
            join_sql = f"{sales} JOIN {dimension_table} USING ({join_key})"
            sales = f"(SELECT * FROM {join_sql} WHERE {join_key} != {UNKNOWN_KEY})"
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{view.name} AS {view.sql(sales)}"
        )

    run_concurrently(
        warehouse.spark,
        *[partial(warehouse.register, table) for table in STAR_SCHEMA_TABLES],
    )
    run_concurrently(
        warehouse.spark, *[partial(create_view, view) for view in views.ALL]
    )


def view_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each published view."""
    count_queries = (
        f"SELECT '{view.name}' AS v, count(*) AS count FROM {warehouse.prefix}{LAYER}.{view.name}"
        for view in views.ALL
    )
    return warehouse.spark.sql(" UNION ALL ".join(count_queries))
