"""Parse staged transactions into typed warehouse columns and aggregate them per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct

from tallymart.functions.dates import date_key, days_between, in_calendar, is_after
from tallymart.functions.money import pro_rata, total
from tallymart.functions.text import parse
from tallymart.schema.extracts import INTEGER, MONEY, TIME
from tallymart.schema.tables import UNKNOWN_KEY

ORDER_KEY = "nk_order_id"


def typed_items(staged_df: DataFrame) -> DataFrame:
    return staged_df.select(
        col("order_id").alias(ORDER_KEY),
        parse("order_item_id", INTEGER).alias("order_item_id"),
        col("product_id").alias("nk_product_id"),
        col("seller_id").alias("nk_seller_id"),
        parse("shipping_limit_date", TIME).alias("handover_due_at"),
        parse("price", MONEY).alias("preco"),
        parse("freight_value", MONEY).alias("valor_frete"),
    )


def typed_orders(staged_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse staged orders and derive their date keys and delivery measures.

    The late flag compares timestamps, not dates: an order due at 00:00 and delivered at 10:00 on
    the same day is late.
    """
    orders = staged_df.select(
        col("order_id").alias(ORDER_KEY),
        col("customer_id").alias("nk_customer_id"),
        col("order_status").alias("status_pedido"),
        parse("order_purchase_timestamp", TIME).alias("purchased_at"),
        parse("order_approved_at", TIME).alias("approved_at"),
        parse("order_delivered_carrier_date", TIME).alias("handed_over_at"),
        parse("order_delivered_customer_date", TIME).alias("delivered_at"),
        parse("order_estimated_delivery_date", TIME).alias("promised_at"),
        *passthrough_cols,
    )
    return orders.withColumns(
        {
            "purchase_date": col("purchased_at").cast("date"),
            "sk_data_compra": date_key("purchased_at"),
            "sk_data_entrega": coalesce(date_key("delivered_at"), lit(UNKNOWN_KEY)),
            "dias_entrega_estimado": days_between("purchased_at", "promised_at"),
            "dias_entrega_real": days_between("purchased_at", "delivered_at"),
            "flag_entrega_atrasada": is_after("delivered_at", "promised_at"),
        }
    )


def typed_payments(staged_df: DataFrame) -> DataFrame:
    return staged_df.select(
        col("order_id").alias(ORDER_KEY),
        parse("payment_sequential", INTEGER).alias("payment_sequential"),
        "payment_type",
        parse("payment_installments", INTEGER).alias("payment_installments"),
        parse("payment_value", MONEY).alias("payment_value"),
    )


def typed_reviews(staged_df: DataFrame) -> DataFrame:
    return staged_df.select(
        col("order_id").alias(ORDER_KEY),
        "review_id",
        parse("review_score", INTEGER).alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        parse("review_answer_timestamp", TIME).alias("answered_at"),
    )


def dates_in_calendar_range() -> Column:
    """Return whether the purchase date and delivery date (if any) are in the calendar range."""
    return in_calendar("purchased_at") & in_calendar("delivered_at", if_missing=True)


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Return the total paid, maximum instalments and type of the largest payment per order.

    Ties on amount are broken by sequence number, then by payment type. Nulls always sort last.
    """
    sort_key = struct(
        isnull("payment_value"),
        -col("payment_value"),
        isnull("payment_sequential"),
        "payment_sequential",
        isnull("payment_type"),
        "payment_type",
    )
    return payments.groupBy(ORDER_KEY).agg(
        count("*").alias("payment_rows"),
        total("payment_value").alias("valor_total"),
        F.max("payment_installments").alias("qtd_parcelas"),
        F.min(sort_key)["payment_type"].alias("tipo_pagamento"),
    )


def max_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the highest review score per order, which is not necessarily the latest."""
    return reviews.groupBy(ORDER_KEY).agg(F.max("review_score").alias("review_score"))


def price_totals(items: DataFrame) -> DataFrame:
    """Sum item prices per order, excluding freight."""
    return items.groupBy(ORDER_KEY).agg(total("preco").alias("price_total"))


def with_allocated_payment(order_lines: DataFrame) -> DataFrame:
    """Allocate each order's payment to its items pro rata by price.

    Allocations are rounded independently, so their sum can differ from the payment by a few cents.
    """
    return order_lines.withColumn(
        "valor_pagamento", pro_rata("valor_total", "preco", "price_total")
    )
