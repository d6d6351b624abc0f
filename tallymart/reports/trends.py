"""Sales time series reports.

The windows here have no partition key. They run over daily or monthly aggregates, whose row count
is bounded by the calendar regardless of the size of the fact table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    lag,
    lead,
    lit,
    months_between,
    trunc,
    try_divide,
    when,
)

from tallymart.functions.money import TOTAL, total, total_or_zero
from tallymart.plans.marketplace import open_marketplace
from tallymart.plans.transactions import ORDER_KEY
from tallymart.schema.tables import CALENDAR


def join_date_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by purchase month, delivery month and delivery weekday.

    A delivery year of 1900 marks undelivered items.
    """
    market = open_marketplace(spark, folder)
    calendar = broadcast(market.dimension(CALENDAR))
    purchase_dates = calendar.selectExpr(
        "sk_data AS sk_data_compra", "ano AS ano_compra", "mes AS mes_compra"
    )
    delivery_dates = calendar.selectExpr(
        "sk_data AS sk_data_entrega",
        "ano AS ano_entrega",
        "mes AS mes_entrega",
        "dia_semana AS dia_semana_entrega",
    )
    return (
        market.sales()
        .join(purchase_dates, "sk_data_compra")
        .join(delivery_dates, "sk_data_entrega")
        .groupBy(*purchase_dates.columns[1:], *delivery_dates.columns[1:])
        .agg(count("*").alias("qtd_itens"), total("preco").alias("receita_total"))
    )


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by quarter and day of week, for weekend staffing and campaign planning."""
    market = open_marketplace(spark, folder)
    grouped_by_day = market.sales().groupBy(col("sk_data_compra").alias("sk_data"))
    daily_totals = grouped_by_day.agg(
        count_distinct(ORDER_KEY).alias("orders"),
        count("*").alias("items"),
        total("preco").alias("revenue"),
    )
    return (
        daily_totals.join(broadcast(market.dimension(CALENDAR)), "sk_data")
        .groupBy("ano", "trimestre", "dia_semana", "flag_fim_semana")
        .agg(
            F.sum("orders").alias("qtd_pedidos"),
            F.sum("items").alias("qtd_itens"),
            total("revenue").alias("receita_total"),
        )
    )


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue, its running total, and month-over-month and year-over-year ratios."""
    month_col = "mes_referencia"
    monthly_totals = (
        open_marketplace(spark, folder)
        .sales()
        .groupBy(trunc("purchase_date", "month").alias(month_col))
        .agg(
            count_distinct(ORDER_KEY).alias("qtd_pedidos"),
            total_or_zero("preco").alias("receita_total"),
        )
    )
    revenue = col("receita_total")
    month_window = Window.orderBy(month_col)

    def growth_ratio(lag_months: int) -> Column:
        return try_divide(
            revenue.cast("double"), lag(revenue, lag_months).over(month_window)
        )

    return _fill_gaps(
        monthly_totals, month_col, months_between, add_months
    ).withColumns(
        {
            "cumulative_revenue": F.sum(revenue).over(month_window).cast(TOTAL),
            "growth_on_month": growth_ratio(1),
            "growth_on_year": growth_ratio(12),
        }
    )


def daily_sales_spikes(
    spark: SparkSession, folder: str, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Count daily orders and flag days with at least ``factor`` times the trailing mean."""
    daily_orders = (
        open_marketplace(spark, folder)
        .sold_orders()
        .groupBy(col("purchase_date").alias("sale_date"))
        .agg(count("*").alias("order_count"))
    )
    baseline_window = Window.orderBy("sale_date").rowsBetween(-baseline_days, -1)
    baseline_total = when(
        count("*").over(baseline_window) == baseline_days,
        F.sum("order_count").over(baseline_window),
    )
    is_spike = (baseline_total > 0) & (
        col("order_count") * baseline_days >= factor * baseline_total
    )
    return _fill_gaps(daily_orders, "sale_date", datediff, date_add).withColumns(
        {
            "baseline": baseline_total / baseline_days,
            "is_spike": coalesce(is_spike, lit(False)),
        }
    )


def _fill_gaps(
    df: DataFrame,
    date_col: str,
    periods_between: Callable[..., Column],
    add_periods: Callable[..., Column],
) -> DataFrame:
    """Add a zero-filled row for each missing period between the first and last date in ``df``."""
    next_date = lead(date_col).over(Window.orderBy(date_col))
    gap = coalesce(periods_between(next_date, date_col).cast("int"), lit(1))
    exploded = df.withColumn("gap", gap).selectExpr(
        "*", "explode(sequence(0, gap - 1)) AS step"
    )
    measures = [name for name in df.columns if name != date_col]
    return exploded.select(
        add_periods(date_col, col("step")).alias(date_col),
        *[
            when(col("step") == 0, col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )
