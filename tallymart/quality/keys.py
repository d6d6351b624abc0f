"""Key uniqueness and referential integrity checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
)

from tallymart.functions.text import pad_prefix
from tallymart.operators.constraints import count_orphans, find_duplicate_keys
from tallymart.operators.joins import union_all
from tallymart.plans.fact import dimension_keys, resolve_item_keys
from tallymart.plans.marketplace import open_marketplace
from tallymart.schema.extracts import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TRANSACTIONS,
    Extract,
)
from tallymart.schema.tables import FOREIGN_KEYS, UNKNOWN_KEY
from tallymart.session import materialize
from tallymart.sources.landing import Landing


@dataclass(frozen=True)
class ForeignKey:
    """A column in ``child`` that should reference a row in ``parent``."""

    child: Extract
    column: str
    parent: Extract


SOURCE_FOREIGN_KEYS = {
    "item_order": ForeignKey(ORDER_ITEMS, "order_id", ORDERS),
    "payment_order": ForeignKey(ORDER_PAYMENTS, "order_id", ORDERS),
    "review_order": ForeignKey(ORDER_REVIEWS, "order_id", ORDERS),
    "order_item": ForeignKey(ORDERS, "order_id", ORDER_ITEMS),
    "order_customer": ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    "item_product": ForeignKey(ORDER_ITEMS, "product_id", PRODUCTS),
    "item_seller": ForeignKey(ORDER_ITEMS, "seller_id", SELLERS),
    "product_translation": ForeignKey(
        PRODUCTS, "product_category_name", CATEGORY_TRANSLATION
    ),
    "customer_geolocation": ForeignKey(
        CUSTOMERS, "customer_zip_code_prefix", GEOLOCATION
    ),
    "seller_geolocation": ForeignKey(SELLERS, "seller_zip_code_prefix", GEOLOCATION),
}


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate keys per extract; ``distinct_rows`` is 1 for exact duplicates.

    Only key columns are shuffled to find duplicates. Full rows are compared only for those keys.
    """
    read_extract = cache(Landing(spark, folder).read)
    extracts = (*TRANSACTIONS, CUSTOMERS, SELLERS, PRODUCTS)
    key_cols = ["table_name", "key_1", "key_2"]

    def select_key_and_content(extract: Extract) -> DataFrame:
        # Cleaned values are never empty, so '' is a safe key_2 placeholder for single-column keys.
        key_1, key_2 = (*extract.key, "''")[:2]
        content_sql = ", ".join(f"string({name})" for name in extract.columns)
        extract_df = read_extract(extract).dropna(subset=extract.key)
        return extract_df.selectExpr(
            f"'{extract.name}'", key_1, key_2, f"array({content_sql})"
        )

    df = union_all(
        select_key_and_content(extract).toDF(*key_cols, "content")
        for extract in extracts
    )
    return (
        df.join(materialize(find_duplicate_keys(df, key_cols)), key_cols)
        .groupBy(*key_cols, "row_count")
        .agg(count_distinct("content").alias("distinct_rows"))
        .withColumn("key_2", nullif(col("key_2"), lit("")))
    )


def check_source_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and orphaned foreign keys between extracts.

    These cause rows to be dropped or mapped to unknown members.
    """
    read_extract = cache(Landing(spark, folder).read)

    def count_violations(name: str, fk: ForeignKey) -> DataFrame:
        child_key = col(fk.column)
        parent_key = fk.column
        if fk.parent is GEOLOCATION:
            child_key = pad_prefix(child_key)
            parent_key = "geolocation_zip_code_prefix"
        child_df = read_extract(fk.child).select(
            child_key.alias("value"), lit(True).alias("is_use")
        )
        parent_df = read_extract(fk.parent).select(parent_key, lit(False))
        key_counts = (
            child_df.union(parent_df)
            .groupBy("value")
            .agg(
                count_if("is_use").alias("uses"), bool_and("is_use").alias("unmatched")
            )
        )
        return key_counts.selectExpr(
            f"'{name}' AS reference",
            "coalesce(sum(uses), 0) AS child_rows",
            "coalesce(sum(uses) FILTER (WHERE value IS NULL), 0) AS null_rows",
            "coalesce(sum(uses) FILTER (WHERE unmatched AND value IS NOT NULL), 0) AS orphan_rows",
            "count(value) FILTER (WHERE unmatched) AS orphan_values",
        )

    return union_all(
        count_violations(name, fk) for name, fk in SOURCE_FOREIGN_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check the nine dimension keys of every item with a matching order, before quarantine."""
    marketplace = open_marketplace(spark, folder)
    read_dim = cache(marketplace.dimension)
    candidates = resolve_item_keys(
        marketplace.items(), marketplace.with_payments(marketplace.orders()), read_dim
    )
    return count_orphans(candidates, dimension_keys(read_dim))


def unknown_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact rows that reference each dimension's unknown member."""
    counts_sql = ", ".join(
        f"'{key}', count_if({key} = {UNKNOWN_KEY})" for key in FOREIGN_KEYS
    )
    facts = open_marketplace(spark, folder).keyed_sales()
    counts = facts.selectExpr(
        f"map({counts_sql}) AS unknown", "count(*) AS total_facts"
    )
    return counts.select(
        explode("unknown").alias("key_column", "unknown_facts"), "total_facts"
    )
