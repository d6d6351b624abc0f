"""Reports for the five business views, plus the rollups and rankings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    map_from_arrays,
)

from tallymart.functions.money import percent
from tallymart.operators.ranking import top_k
from tallymart.plans import views
from tallymart.plans.lookups import InnerLookup
from tallymart.plans.marketplace import open_marketplace


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return item count, order count, revenue and average price per category.

    Excludes unknown products. Sorted by revenue, descending.
    """
    return _evaluate_view(spark, folder, views.CATEGORY_REVENUE)


def orders_freight_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, revenue and average freight per customer state.

    Excludes unknown customers. Sorted by order count, descending.
    """
    return _evaluate_view(spark, folder, views.STATE_ORDERS)


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, item count and revenue for each purchase month with sales."""
    return _evaluate_view(spark, folder, views.MONTHLY_SALES)


def late_delivery_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late item rate and average actual and estimated delivery days per known seller."""
    return _evaluate_view(spark, folder, views.SELLER_LATENESS)


def review_vs_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return average delivery days and the late rate of delivered items by order review score."""
    return _evaluate_view(spark, folder, views.SCORE_DELIVERY, scores=True)


def late_delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late delivery rate per seller state, summing counts to weight items equally."""
    return (
        late_delivery_by_seller(spark, folder)
        .groupBy("estado_vendedor")
        .agg(
            count("*").alias("vendedores"),
            F.sum("itens_entregues").alias("itens_entregues"),
            F.sum("itens_atrasados").alias("itens_atrasados"),
        )
        .withColumn("pct_atraso", percent("itens_atrasados", "itens_entregues"))
    )


def top_categories(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by items sold and by revenue."""
    categories = revenue_by_category(spark, folder)
    return _top_k_per_measure(
        categories, "categoria", ["itens_vendidos", "receita_total"], k
    )


def top_states(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` customer states by order count and by average freight."""
    states = orders_freight_by_state(spark, folder)
    return _top_k_per_measure(states, "estado", ["qtd_pedidos", "frete_medio"], k)


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month with the most orders, breaking ties by earliest month."""
    return (
        monthly_sales(spark, folder)
        .select("mes_referencia", "qtd_pedidos", "qtd_itens", "receita_total")
        .orderBy(desc("qtd_pedidos"), "mes_referencia")
        .limit(1)
    )


def _evaluate_view(
    spark: SparkSession, folder: str, view: views.BusinessView, scores: bool = False
) -> DataFrame:
    """Run the SQL of a published view without needing a catalog."""
    lookups = [InnerLookup(view.dimension)] if view.dimension else []
    sales = open_marketplace(spark, folder).sales(*lookups, scores=scores)
    return spark.sql(view.sql("{sales}"), sales=sales)


def _top_k_per_measure(
    df: DataFrame, label_col: str, measures: list[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows for each measure in a single pass over ``df``."""
    measure_map = map_from_arrays(lit(measures), array(*measures))
    unpivoted_df = df.select(
        label_col, *measures, explode(measure_map).alias("ranked_by", "value")
    )
    order_by = [desc_nulls_last("value"), asc_nulls_last(label_col)]
    return top_k(unpivoted_df, k, order_by, ["ranked_by"]).select(
        "ranked_by", "position", label_col, *measures
    )
