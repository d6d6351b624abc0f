"""Weekly demand forecasting by product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    posexplode,
    when,
)

from tallymart.plans.lookups import InnerLookup
from tallymart.plans.marketplace import open_marketplace
from tallymart.schema.tables import PRODUCT
from tallymart.session import materialize

# Smoothing half-lives in weeks, for the overall demand level and for each category's share.
LEVEL_HALF_LIFE = 5
SHARE_HALF_LIFE = 26


def forecast_category_demand(
    spark: SparkSession,
    folder: str,
    first_week: date = date(2018, 8, 6),
    horizon_weeks: int = 8,
) -> DataFrame:
    """Forecast weekly items sold per category from ``first_week``, alongside the actuals.

    The forecast is top-down: the marketplace's recent weekly level is split by each category's
    long-run share, since recent sales of a small category are mostly noise. Both are exponentially
    smoothed. Using weighted sums covers all categories in one aggregation with no gap filling.
    """
    week = floor(datediff("purchase_date", lit(first_week)) / 7)
    weekly_sales = (
        open_marketplace(spark, folder)
        .sales(InnerLookup(PRODUCT))
        .groupBy(col("category_name").alias("categoria"), week.alias("week"))
        .count()
    )
    actuals = [
        expr(f"sum(if(week = {week_offset}, count, 0))")
        for week_offset in range(horizon_weeks)
    ]
    category_stats = materialize(
        weekly_sales.groupBy("categoria")
        .agg(
            F.min("week").alias("since"),
            _exponentially_weighted_items(LEVEL_HALF_LIFE).alias("level"),
            _exponentially_weighted_items(SHARE_HALF_LIFE).alias("weight"),
            array(*actuals).alias("actuals"),
        )
        .filter("since < 0")
    )
    # Apply bias correction, since the smoothing weights sum to less than 1 over a short history.
    level = F.sum("level") / (1 - F.pow(2, F.min("since") / LEVEL_HALF_LIFE))
    items_per_weight = category_stats.agg(level / F.sum("weight")).scalar()
    return category_stats.select(
        "*", posexplode("actuals").alias("ahead", "actual_items")
    ).select(
        "categoria",
        date_add(lit(first_week), 7 * col("ahead")).alias("week_start"),
        "actual_items",
        (col("weight") * items_per_weight).alias("forecast_items"),
    )


def _exponentially_weighted_items(half_life: int) -> Column:
    """Return the exponentially weighted sum of weekly item counts before week 0."""
    decay = 0.5 ** (1 / half_life)
    age = -1 - col("week")
    return F.sum(when(age >= 0, (1 - decay) * F.pow(decay, age) * col("count")))
