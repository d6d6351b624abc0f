"""Export the star schema as a single denormalized dataset for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tallymart.jobs.fact import small_dimensions
from tallymart.jobs.load import loaded_star
from tallymart.schema.tables import (
    CUSTOMER,
    FACT,
    STATIC_DIMENSIONS,
    FOREIGN_KEYS,
    Table,
)
from tallymart.sources.readiness import require_star_schema
from tallymart.sources.warehouse import Warehouse

# Dimension attributes to export for each foreign key, as {output column: source column}.
FLAT_ATTRIBUTES = {
    "sk_data_compra": {"data_compra": "data_completa"},
    "sk_data_entrega": {"data_entrega": "data_completa"},
    "sk_cliente": {
        "nk_customer_id": "nk_customer_id",
        "customer_state": "customer_state",
    },
    "sk_produto": {"nk_product_id": "nk_product_id", "category_name": "category_name"},
    "sk_vendedor": {"nk_seller_id": "nk_seller_id", "seller_state": "seller_state"},
    "sk_status_pedido": {"status_pedido": "status_pedido"},
    "sk_pagamento": {"tipo_pagamento": "tipo_pagamento"},
    "sk_geografia_cliente": {"customer_geo_prefix": "zip_code_prefix"},
    "sk_geografia_vendedor": {"seller_geo_prefix": "zip_code_prefix"},
}

FLAT_SALES = Table(
    "mart",
    "flat_sales",
    {name: FACT.columns[name] for name in (*FACT.key, "preco")}
    | {
        name: FOREIGN_KEYS[key].columns[source]
        for key, attributes in FLAT_ATTRIBUTES.items()
        for name, source in attributes.items()
    },
)

# Foreign keys of the dimensions that grow with sales volume, in ascending order of cardinality.
_LARGE_DIMENSION_KEYS = ("sk_vendedor", "sk_produto", "sk_cliente")


def with_flat_attributes(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Join fact rows to their dimension attributes on all nine foreign keys.

    Joins that may shuffle run first, while the rows are still narrow. The customer join is a
    sort-merge join, which co-locates each order's items so that the output files compress better.
    """
    broadcast_dims = {*STATIC_DIMENSIONS, *small_dimensions(warehouse)}
    join_keys = dict.fromkeys([*_LARGE_DIMENSION_KEYS, *FLAT_ATTRIBUTES])
    for key in sorted(join_keys, key=lambda name: FOREIGN_KEYS[name] in broadcast_dims):
        dimension = FOREIGN_KEYS[key]
        attributes = FLAT_ATTRIBUTES[key]
        lookup_df = warehouse.read(dimension).select(
            dimension.surrogate_key, *attributes.values()
        )
        lookup_df = lookup_df.toDF(key, *attributes)
        if dimension is CUSTOMER:
            lookup_df = lookup_df.hint("merge")
        df = df.join(
            broadcast(lookup_df) if dimension in broadcast_dims else lookup_df, key
        )
    return df


def export_flat_sales(warehouse: Warehouse) -> None:
    """Overwrite the denormalized sales table."""
    require_star_schema(warehouse)
    warehouse.replace(FLAT_SALES, with_flat_attributes(warehouse, warehouse.read(FACT)))


def star_join_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return one row per fact, with the attributes that dashboards filter on."""
    warehouse = loaded_star(spark, folder, target)
    export_flat_sales(warehouse)
    return warehouse.read(FLAT_SALES)
