"""Consistency checks across related columns and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallymart.functions.dates import seconds_between
from tallymart.functions.money import TOTAL, total
from tallymart.functions.text import pad_prefix
from tallymart.operators.joins import union_all
from tallymart.plans.marketplace import open_marketplace
from tallymart.plans.transactions import ORDER_KEY, summarize_payments
from tallymart.schema.tables import CUSTOMER, GEOGRAPHY, POSTAL_PREFIX, SELLER

# Maps each rule name to its timestamp columns in the expected order: (earlier, later).
SEQUENCE_RULES = {
    "approval_before_purchase": ("purchased_at", "approved_at"),
    "handover_before_approval": ("approved_at", "handed_over_at"),
    "delivery_before_handover": ("handed_over_at", "delivered_at"),
    "delivery_before_purchase": ("purchased_at", "delivered_at"),
    "estimate_before_purchase": ("purchased_at", "promised_at"),
}


def check_order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with inconsistent timestamps or status, one row per rule violation."""
    has_delivered_status = col("status_pedido").eqNullSafe("delivered")
    null_gap = lit(None).cast("long")
    checks = {
        rule: (
            col(later_col) < col(earlier_col),
            seconds_between(later_col, earlier_col),
        )
        for rule, (earlier_col, later_col) in SEQUENCE_RULES.items()
    }
    checks["delivered_without_time"] = (
        has_delivered_status & isnull("delivered_at"),
        null_gap,
    )
    checks["time_without_delivered"] = (
        ~has_delivered_status & isnotnull("delivered_at"),
        null_gap,
    )
    rule_results = [
        struct(
            lit(rule).alias("rule"),
            gap.alias("seconds_early"),
            is_violated.alias("broken"),
        )
        for rule, (is_violated, gap) in checks.items()
    ]
    orders = open_marketplace(spark, folder).orders()
    results = orders.select(
        col(ORDER_KEY).alias("order_id"), inline(array(*rule_results))
    )
    return results.filter("broken").drop("broken")


def reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the payment allocated to each order's fact rows against the amount paid.

    Differences of up to half a cent per item are attributed to rounding.
    """
    marketplace = open_marketplace(spark, folder)
    allocations = (
        marketplace.sales(payments=True)
        .groupBy(ORDER_KEY)
        .agg(
            count("*").alias("item_count"), total("valor_pagamento").alias("allocated")
        )
    )
    payments = summarize_payments(marketplace.payments()).filter(isnotnull(ORDER_KEY))
    orders = allocations.join(payments, ORDER_KEY, "full").select(
        col(ORDER_KEY).alias("order_id"),
        coalesce("item_count", lit(0)).alias("item_count"),
        col("valor_total").alias("paid"),
        "allocated",
        (col("allocated") - col("valor_total")).cast(TOTAL).alias("difference"),
    )
    reconciliation_status = (
        when(col("item_count") == 0, "no_facts")
        .when(isnull("paid"), "no_payment")
        .when(col("difference") == 0, "exact")
        .when(200 * F.abs("difference") <= col("item_count"), "rounding")
        .otherwise("mismatch")
    )
    return orders.withColumn("verdict", reconciliation_status)


def check_postal_states(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers and sellers whose state does not match the state of their postal prefix.

    The business views and the geography dimension attribute their sales to different states.
    """
    marketplace = open_marketplace(spark, folder)
    state_cols = {CUSTOMER: "customer_state", SELLER: "seller_state"}
    members = union_all(
        marketplace.members(dimension)
        .select(lit(dimension.name), state_col, pad_prefix(POSTAL_PREFIX[dimension]))
        .toDF("dimension", "member_state", GEOGRAPHY.natural_key)
        for dimension, state_col in state_cols.items()
    )
    return (
        members.groupBy(members.columns)
        .count()
        .join(marketplace.members(GEOGRAPHY), GEOGRAPHY.natural_key)
        .filter("member_state != state")
        .groupBy("dimension", "member_state", col("state").alias("area_state"))
        .agg(F.sum("count").alias("members"), count("*").alias("prefixes"))
    )
