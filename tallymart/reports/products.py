"""Product and category reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from tallymart.functions.money import TOTAL, total_or_zero
from tallymart.operators.pairs import find_frequent_pairs
from tallymart.operators.ranking import (
    magnitude_bucket,
    add_exclusive_prefix_sums,
    top_k,
)
from tallymart.plans.dimensions import (
    get_latest_member_changes,
    finalize_dimension,
    validate_changes,
    translate_categories,
)
from tallymart.plans.lookups import InnerLookup, get_join_key
from tallymart.plans.marketplace import (
    ExtractMarketplace,
    Marketplace,
    open_marketplace,
)
from tallymart.plans.transactions import ORDER_KEY
from tallymart.schema.extracts import CATEGORY_TRANSLATION
from tallymart.schema.tables import PRODUCT
from tallymart.session import materialize
from tallymart.sources.landing import Landing


def dim_product_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with English category names and defaults for missing names."""
    landing = Landing(spark, folder)
    products = ExtractMarketplace(landing).members(PRODUCT)
    return finalize_dimension(
        translate_categories(products, landing.read(CATEGORY_TRANSLATION)), PRODUCT
    )


def top_products_per_category(
    spark: SparkSession, folder: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue in each category."""
    market = open_marketplace(spark, folder)
    products = market.attach(_product_sales(market), InnerLookup(PRODUCT)).selectExpr(
        "category_name AS categoria",
        "nk_product_id AS product_id",
        "item_count",
        "revenue",
    )
    top_products = top_k(
        products, k, [desc("revenue"), asc("product_id")], ["categoria"]
    )
    return top_products.select(
        "categoria", "position", "product_id", "item_count", "revenue"
    )


def category_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank categories by descending revenue, with cumulative shares for Pareto analysis."""
    market = open_marketplace(spark, folder)
    revenue = col("receita_total")
    categories = materialize(
        market.attach(_product_sales(market), InnerLookup(PRODUCT))
        .groupBy(col("category_name").alias("categoria"))
        .agg(total_or_zero("revenue").alias("receita_total"))
        .withColumn("band", magnitude_bucket(-revenue))
    )
    sort_order = [revenue.desc(), asc_nulls_last("categoria")]
    ranked = add_exclusive_prefix_sums(
        categories, {"ahead": lit(1), "earned": revenue}, ["band"], sort_order
    )
    cumulative_revenue = (col("earned") + revenue).cast(TOTAL)
    total_revenue = categories.agg(F.sum(revenue).cast("double")).scalar()
    return ranked.select(
        "categoria",
        (col("ahead") + 1).cast("int").alias("position"),
        revenue,
        cumulative_revenue.alias("cumulative_revenue"),
        try_divide(revenue, total_revenue).alias("revenue_share"),
        try_divide(cumulative_revenue, total_revenue).alias("cumulative_share"),
    ).orderBy("position")


def restate_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how merging the product change feed would restate historical sales by category."""
    landing = Landing(spark, folder)
    market = ExtractMarketplace(landing)
    changes = validate_changes(landing.read(PRODUCT.feed.extract), PRODUCT)

    def select_category(products: DataFrame, alias: str) -> DataFrame:
        return products.select(
            PRODUCT.natural_key, struct("category_name").alias(alias)
        )

    scenarios = (
        _product_sales(market)
        .join(
            select_category(market.members(PRODUCT), "old"), PRODUCT.natural_key, "left"
        )
        .join(
            select_category(get_latest_member_changes(changes, PRODUCT), "new"),
            PRODUCT.natural_key,
            "left",
        )
        .selectExpr(
            "*",
            "stack(2, 'before', old, 'after', coalesce(new, old)) AS (side, listing)",
        )
        .filter("listing IS NOT NULL")
    )

    def get_measure(scenario: str, measure: str) -> Column:
        return when(col("side") == scenario, col(measure)).otherwise(0)

    totals = scenarios.groupBy(col("listing.category_name").alias("categoria")).agg(
        F.sum(get_measure("before", "item_count")).alias("items_before"),
        F.sum(get_measure("after", "item_count")).alias("items_after"),
        total_or_zero(get_measure("before", "revenue")).alias("revenue_before"),
        total_or_zero(get_measure("after", "revenue")).alias("revenue_after"),
    )
    revenue_change = col("revenue_after") - col("revenue_before")
    return totals.withColumn("revenue_change", revenue_change.cast(TOTAL))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of known products that co-occur in at least two orders.

    A lift above 1 means the pair occurs more often than expected by chance.
    """
    market = open_marketplace(spark, folder)
    order_products = market.sales(InnerLookup(PRODUCT)).select(
        ORDER_KEY, PRODUCT.natural_key
    )
    basket_items = materialize(order_products.toDF("basket", "item").distinct())
    support_counts = materialize(basket_items.groupBy("item").count())
    basket_count = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return (
        find_frequent_pairs(basket_items)
        .toDF("product_a", "product_b", "pair_orders")
        .join(support_counts.toDF("product_b", "orders_b"), "product_b")
        .join(support_counts.toDF("product_a", "orders_a"), "product_a")
        .select("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("lift", col("pair_orders") * basket_count / lift_denominator)
    )


def _product_sales(market: Marketplace) -> DataFrame:
    """Pre-aggregate items and revenue per product so best sellers do not skew later joins."""
    sales = market.sales()
    return sales.groupBy(get_join_key(sales, PRODUCT)).agg(
        count("*").alias("item_count"), total_or_zero("preco").alias("revenue")
    )
