"""Delivery performance reports: lead times, freight, backlog and the impact of delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    floor,
    isnull,
    lead,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from tallymart.functions.dates import in_calendar, is_after, seconds_between
from tallymart.functions.money import rounded_mean, total_or_zero
from tallymart.operators.joins import join_summary
from tallymart.operators.ranking import count_rows_below
from tallymart.plans.lookups import (
    ROUTE_LOOKUPS,
    InnerLookup,
    AttributeLookup,
    route_distance_km,
)
from tallymart.plans.marketplace import open_marketplace
from tallymart.plans.transactions import ORDER_KEY
from tallymart.schema.tables import CUSTOMER, SELLER
from tallymart.session import materialize

# Orders with these statuses will never be delivered.
UNFULFILLED_STATUSES = ("canceled", "unavailable")

# Start and end timestamp columns for each delivery stage.
DELIVERY_STAGES = {
    "approval": ("purchased_at", "approved_at"),
    "handling": ("approved_at", "handed_over_at"),
    "transit": ("handed_over_at", "delivered_at"),
}


def review_delivery_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate review scores with delivery days and with late delivery, at order grain."""
    market = open_marketplace(spark, folder)
    orders = (
        market.with_scores(market.sold_orders())
        .filter("review_score IS NOT NULL AND dias_entrega_real IS NOT NULL")
        .select(
            expr("explode(array(string(year(purchase_date)), 'all')) AS period"),
            col("review_score").alias("score"),
            col("dias_entrega_real").alias("days"),
            col("flag_entrega_atrasada").cast("int").alias("late"),
        )
    )

    def correlate_with_score(col_name: str) -> Column:
        both_vary = (F.min("score") < F.max("score")) & (
            F.min(col_name) < F.max(col_name)
        )
        stddev_product = stddev_pop("score") * stddev_pop(col_name)
        return when(both_vary, try_divide(covar_pop("score", col_name), stddev_product))

    # A placeholder row keeps the 'all' period in the result when there are no orders.
    return (
        orders.unionByName(
            spark.sql("SELECT 'all' AS period"), allowMissingColumns=True
        )
        .groupBy("period")
        .agg(
            count("score").alias("order_count"),
            correlate_with_score("days").alias("corr_days"),
            correlate_with_score("late").alias("corr_late"),
        )
    )


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each known seller's sales, cancellations, late handovers, score and in-state rank."""
    market = open_marketplace(spark, folder)
    per_order = (
        market.order_lines(scores=True)
        .groupBy(SELLER.natural_key, ORDER_KEY)
        .agg(
            count("*").alias("items"),
            count_if(col("status_pedido") == "canceled").alias("canceled"),
            F.sum("preco").alias("revenue"),
            count_if(is_after("handed_over_at", "handover_due_at")).alias("late"),
            F.max("review_score").alias("score"),
        )
    )
    per_seller = per_order.groupBy(SELLER.natural_key).agg(
        count("*").alias("order_count"),
        F.sum("items").alias("item_count"),
        F.sum("canceled").alias("canceled_items"),
        total_or_zero("revenue").alias("revenue"),
        F.sum("late").alias("late_handovers"),
        avg("score").alias("mean_score"),
    )
    scorecards = market.attach(per_seller, InnerLookup(SELLER)).selectExpr(
        "nk_seller_id AS seller_id", "seller_state", *per_seller.columns[1:]
    )
    sellers = materialize(scorecards).withColumn("standing", -col("revenue"))
    rank_offsets = count_rows_below(
        sellers, "standing", "ahead", within=["seller_state"]
    )
    ranked = join_summary(
        sellers, rank_offsets, ["seller_state", "standing"], nulls_match=True
    )
    return ranked.select(*scorecards.columns, (col("ahead") + 1).alias("state_rank"))


def shipping_lane_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean hours per delivery stage and 90th percentile delivery days for each lane."""
    market = open_marketplace(spark, folder)
    is_chronological = " AND ".join(
        f"{start} <= {end}" for start, end in DELIVERY_STAGES.values()
    )
    lane_keys = ["seller_state", "customer_state"]
    # Pre-aggregate by lane and duration in days so the exact percentile needs no large sort.
    durations = (
        market.order_lines(InnerLookup(SELLER), InnerLookup(CUSTOMER))
        .filter(is_chronological)
        .groupBy(*lane_keys, col("dias_entrega_real").alias("days"))
        .agg(
            count("*").alias("items"),
            count_if("flag_entrega_atrasada").alias("late"),
            *[
                F.sum(seconds_between(*DELIVERY_STAGES[stage]).cast("double")).alias(
                    stage
                )
                for stage in DELIVERY_STAGES
            ],
        )
    )
    lane_window = Window.partitionBy(*lane_keys)
    running_items = F.sum("items").over(lane_window.orderBy("days"))
    total_items = F.sum("items").over(lane_window)
    return (
        durations.withColumn(
            "enough_days", when(10 * running_items >= 9 * total_items, col("days"))
        )
        .groupBy(*lane_keys)
        .agg(
            F.sum("items").alias("item_count"),
            F.sum("late").alias("late_items"),
            *[
                (F.sum(stage) / F.sum("items") / 3600).alias(f"{stage}_hours")
                for stage in DELIVERY_STAGES
            ],
            F.min("enough_days").alias("p90_days"),
        )
    )


def freight_by_distance(
    spark: SparkSession, folder: str, band_km: int = 250
) -> DataFrame:
    """Return mean freight and delivery days per seller-to-customer distance band.

    The band is null for sales that could not be geolocated.
    """
    market = open_marketplace(spark, folder)
    distance_band = floor(route_distance_km() / band_km) * band_km
    return (
        market.sales(*ROUTE_LOOKUPS)
        .groupBy(distance_band.cast("int").alias("band_km"))
        .agg(
            count("*").alias("item_count"),
            rounded_mean("valor_frete", 2).alias("mean_freight"),
            rounded_mean("dias_entrega_real", 1).alias("mean_days"),
        )
    )


def open_orders_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count undelivered and overdue orders per day and customer state.

    To avoid exploding each order into one row per open day, emit a +1 delta when it opens or falls
    due and a -1 delta when it is delivered. Running sums of the daily deltas give the backlog.
    """
    market = open_marketplace(spark, folder)
    is_fulfillable = isnull("status_pedido") | ~col("status_pedido").isin(
        *UNFULFILLED_STATUSES
    )
    orders = market.orders().filter(in_calendar("purchased_at") & is_fulfillable)
    intervals = market.attach(
        orders, AttributeLookup(CUSTOMER, "customer_state")
    ).selectExpr(
        "customer_state",
        "purchase_date AS opens",
        "coalesce(date(delivered_at), DATE '9999-12-31') AS closes",
        "greatest(purchase_date, coalesce(date(promised_at), closes)) AS falls_due",
        "int(falls_due < closes) AS late",
    )
    deltas = intervals.filter("opens < closes").selectExpr(
        "customer_state",
        "stack(3, opens, 1, 0, falls_due, 0, late, closes, -1, -late) AS (day, opened, due)",
    )
    last_day = orders.agg(F.max("purchase_date")).scalar()
    state_window = Window.partitionBy("customer_state").orderBy("day")
    backlog = (
        deltas.groupBy("customer_state", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("due").alias("due"))
        .filter(col("day") <= last_day)
        .withColumns(
            {
                "until": coalesce(lead("day").over(state_window) - 1, last_day),
                "open_orders": F.sum("opened").over(state_window),
                "overdue_orders": F.sum("due").over(state_window),
            }
        )
    )
    return backlog.filter("open_orders > 0").select(
        explode(sequence("day", "until")).alias("backlog_date"),
        "customer_state",
        "open_orders",
        "overdue_orders",
    )
