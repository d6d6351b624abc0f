"""Order and payment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    trunc,
    when,
)

from tallymart.functions.money import from_cents, percent, rounded_mean, to_cents, total
from tallymart.operators.allocation import allocate_exactly
from tallymart.operators.joins import join_summary
from tallymart.plans.fact import lookup_keys
from tallymart.plans.marketplace import open_marketplace
from tallymart.plans.transactions import ORDER_KEY, summarize_payments, price_totals
from tallymart.schema.tables import (
    CODE_LISTS,
    NOT_APPLICABLE,
    ORDER_STATUS,
    PAYMENT_TYPE,
)


def order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the fact table to order grain.

    Amounts are summed; the review score and instalment count are already order-level values.
    """
    return (
        open_marketplace(spark, folder)
        .sales(payments=True, scores=True)
        .groupBy(ORDER_KEY)
        .agg(
            count("*").alias("qtd_itens"),
            total("preco").alias("total_preco"),
            total("valor_frete").alias("total_frete"),
            total("valor_pagamento").alias("total_pagamento"),
            F.max("qtd_parcelas").alias("qtd_parcelas"),
            F.max("review_score").alias("review_score"),
        )
    )


def order_payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's exact payment totals and the type of its largest single payment."""
    market = open_marketplace(spark, folder)
    orders = summarize_payments(market.payments()).filter(isnotnull(ORDER_KEY))
    with_payment_key = lookup_keys(orders, market.dimension, PAYMENT_TYPE)
    return with_payment_key.select(*orders.columns, "sk_pagamento").withColumnRenamed(
        ORDER_KEY, "order_id"
    )


def allocate_payments_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payment to its items pro rata by price, preserving the exact total.

    The fact table rounds each share independently. Use this when totals must reconcile to the cent.
    """
    market = open_marketplace(spark, folder)
    orders = market.with_payments(market.calendar_orders())
    weighted_items = join_summary(market.items(), orders, [ORDER_KEY]).select(
        col(ORDER_KEY).alias("group"),
        col("order_item_id").alias("item"),
        to_cents(col("valor_total")).alias("amount"),
        to_cents(greatest("preco", lit(0))).alias("weight"),
    )
    allocations = allocate_exactly(weighted_items).withColumn(
        "share", from_cents(col("share"))
    )
    return allocations.toDF(ORDER_KEY, "order_item_id", "allocated")


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly orders and payments by each order's main payment type."""
    market = open_marketplace(spark, folder)
    payment_type = col("tipo_pagamento")
    normalized_type = when(
        payment_type.isin(*CODE_LISTS[PAYMENT_TYPE]), payment_type
    ).otherwise(NOT_APPLICABLE)
    monthly_mix = (
        market.with_payments(market.sold_orders())
        .groupBy(
            trunc("purchase_date", "month").alias("mes_referencia"),
            normalized_type.alias("tipo_pagamento"),
        )
        .agg(
            count("*").alias("order_count"),
            total("valor_total").alias("paid_total"),
            rounded_mean("qtd_parcelas", 1).alias("mean_instalments"),
        )
        .withColumn(
            "in_month", F.sum("order_count").over(Window.partitionBy("mes_referencia"))
        )
    )
    return monthly_mix.select(
        "mes_referencia",
        "tipo_pagamento",
        "order_count",
        percent("order_count", "in_month").alias("pct_orders"),
        "paid_total",
        "mean_instalments",
    )


def sales_by_status_and_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders and revenue by order status and main payment type.

    The business views include every status. This shows how much of their revenue was cancelled or
    is still in progress, and whether some payment types have more unfulfilled orders.
    """
    market = open_marketplace(spark, folder)
    sold_orders = market.with_payments(
        market.calendar_orders().join(price_totals(market.items()), ORDER_KEY)
    )
    dimensions = ORDER_STATUS, PAYMENT_TYPE
    totals = (
        lookup_keys(sold_orders, market.dimension, *dimensions)
        .groupBy(*[dimension.surrogate_key for dimension in dimensions])
        .agg(
            count("*").alias("qtd_pedidos"), total("price_total").alias("receita_total")
        )
    )
    for dimension in dimensions:
        totals = totals.join(
            broadcast(market.dimension(dimension)), dimension.surrogate_key
        )
    return totals.select(
        "descricao_status", "descricao_pagamento", "qtd_pedidos", "receita_total"
    )
