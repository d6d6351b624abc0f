"""Compact aggregates (a cube and sketches) that let dashboards avoid scanning the fact table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
)

from tallymart.functions.dates import month_key, seconds_between
from tallymart.functions.money import TOTAL, total
from tallymart.plans.lookups import LeftLookup, InnerLookup, AttributeLookup
from tallymart.plans.marketplace import open_marketplace
from tallymart.plans.transactions import ORDER_KEY
from tallymart.schema.tables import CUSTOMER, PRODUCT, STAGED_ITEMS, Table
from tallymart.sources.warehouse import Warehouse

SALES_CUBE = Table(
    "mart",
    "sales_cube",
    {
        "rolled_up": "int",
        "ano": "int",
        "categoria": "string",
        "estado": "string",
        "qtd_pedidos": "bigint",
        "qtd_itens": "bigint",
        "receita_total": TOTAL,
        "frete_total": TOTAL,
    },
)

CATEGORY_SKETCHES = Table(
    "mart",
    "category_sketches",
    {
        "categoria": "string",
        "month": "int",
        "item_count": "bigint",
        "orders": "binary",
        "persons": "binary",
    },
)

# 2 ** 14 HLL registers take 16 kB and have a standard error of 0.8%, so estimates stay within 5%.
SKETCH_BITS = 14
# Number of groups in the first stage of merging the per-task frequency sketches.
SKETCH_FAN_IN = 512


def dashboard_cube(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write and return a sales cube over year, category and customer state.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for category, 1 for state.
    An order has one year and state but may span categories, so distinct orders are counted only
    with and without category. The other six grouping sets are summed from those small aggregates.
    """
    lookups = AttributeLookup(PRODUCT, "category_name"), AttributeLookup(
        CUSTOMER, "customer_state"
    )
    sales = open_marketplace(spark, folder).sales(*lookups)
    sales = sales.selectExpr(
        "*",
        "year(purchase_date) AS ano",
        "category_name AS categoria",
        "customer_state AS estado",
    )
    cube_cols = ["ano", "categoria", "estado"]
    base_aggregates = sales.groupingSets(
        [cube_cols, ["ano", "estado"]], *cube_cols
    ).agg(
        grouping_id().alias("level"),
        count_distinct(ORDER_KEY).alias("orders"),
        count("*").alias("items"),
        total("preco").alias("revenue"),
        total("valor_frete").alias("freight"),
    )
    additive_sets = (["ano", "estado"], ["ano"], ["estado"], [])
    grouping_sets = [
        ["level", "categoria", *group_cols] for group_cols in additive_sets
    ]
    cube = base_aggregates.groupingSets(grouping_sets, "level", *cube_cols).agg(
        (grouping_id() + col("level")).alias("rolled_up"),
        F.sum("orders").alias("qtd_pedidos"),
        F.sum("items").alias("qtd_itens"),
        total("revenue").alias("receita_total"),
        total("freight").alias("frete_total"),
    )
    warehouse = Warehouse.at(spark, target)
    warehouse.replace(SALES_CUBE, cube)
    return warehouse.read(SALES_CUBE)


def approx_distinct_rollup(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches per category and estimate distinct orders and buyers from them."""
    sales = open_marketplace(spark, folder).sales(
        InnerLookup(PRODUCT), LeftLookup(CUSTOMER)
    )
    sketches = sales.groupBy(
        col("category_name").alias("categoria"),
        month_key("purchase_date").alias("month"),
    ).agg(
        count("*").alias("item_count"),
        hll_sketch_agg(ORDER_KEY, SKETCH_BITS).alias("orders"),
        hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("persons"),
    )
    warehouse = Warehouse.at(spark, target)
    warehouse.replace(CATEGORY_SKETCHES, sketches)
    return estimate_periods(warehouse.read(CATEGORY_SKETCHES))


def estimate_periods(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into estimates for each month, each year and all time."""
    periods = expr(
        "array(format_string('%d-%02d', month div 100, month % 100), string(month div 100), 'all')"
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("categoria", "period")
        .agg(
            F.sum("item_count").alias("item_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("persons")).alias("approx_persons"),
        )
    )


def approx_delivery_percentiles(
    spark: SparkSession, folder: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 seconds from purchase to delivery for each customer state."""
    market = open_marketplace(spark, folder)
    delivered = market.order_lines(InnerLookup(CUSTOMER)).filter(
        "delivered_at IS NOT NULL"
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        seconds_between("purchased_at", "delivered_at"),
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    per_state = delivered.groupBy(col("customer_state").alias("estado")).agg(
        count("*").alias("item_count"), estimates.alias("estimates")
    )
    percentile_cols = [
        col("estimates")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return per_state.select("estado", "item_count", *percentile_cols)


def approx_heavy_hitters(
    spark: SparkSession, folder: str, share: float = 0.005
) -> DataFrame:
    """Find products and sellers that account for at least ``share`` of item rows, in one pass.

    Each task emits a fixed-size sketch whose frequency error is at most a tenth of ``share``.
    Results may include false positives with frequencies as low as four fifths of ``share``.
    """
    max_tracked = math.ceil(50 / share)
    max_reported = math.ceil(2 / share)
    items = open_marketplace(spark, folder).staged(STAGED_ITEMS)
    key_values = items.unpivot(
        [], ["product_id", "seller_id"], "key_column", "value"
    ).dropna()
    # Merge in two stages so that no single task receives a sketch from every other task.
    partial_sketches = key_values.groupBy(
        "key_column", spark_partition_id() % SKETCH_FAN_IN
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
    )
    top_values = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_reported})"
    )
    return (
        partial_sketches.groupBy("key_column")
        .agg(F.sum("rows").alias("rows"), top_values.alias("top"))
        .select("key_column", "rows", inline("top").alias("key_value", "approx_items"))
        .filter(col("approx_items") >= 0.9 * share * col("rows"))
        .drop("rows")
    )
