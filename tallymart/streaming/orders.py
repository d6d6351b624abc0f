"""Streaming jobs for the order change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.dates import days_between
from tallymart.operators.changes import latest_changes, newer_changes
from tallymart.plans.transactions import ORDER_KEY, typed_orders
from tallymart.schema.extracts import ORDER_UPDATES, ORDERS
from tallymart.schema.tables import LAST_CHANGE_COLUMNS, Table, hash_partition
from tallymart.session import cached
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import add_to_totals, start

# Orders with these statuses have no pending delivery.
TERMINAL_STATUSES = ("delivered", "canceled", "unavailable")

STATUS_TOTALS = Table(
    "live",
    "order_status_totals",
    {
        "order_status": "string",
        "order_count": "bigint",
        "delivered_orders": "bigint",
        "late_orders": "bigint",
    },
    key=("order_status",),
)

# Each order's state as counted in the totals, and its last applied change.
_ORDER_STATE_TYPE = "struct<order_status: string, delivered: boolean, late: boolean>"
ORDER_STATES = Table(
    "live",
    "standings",
    {ORDER_KEY: "string", "standing": _ORDER_STATE_TYPE, **LAST_CHANGE_COLUMNS},
    key=(ORDER_KEY,),
    partition=hash_partition(ORDER_KEY),
)

# Undelivered orders, before and after their promised time. The as-of time is in table metadata.
_OPEN_ORDER_COLUMNS = {
    ORDER_KEY: "string",
    "status_pedido": "string",
    "promised_at": "timestamp_ntz",
}
OPEN_ORDERS = Table("live", "awaited_orders", _OPEN_ORDER_COLUMNS, key=(ORDER_KEY,))
OVERDUE_ORDERS = Table("live", "overdue_orders", _OPEN_ORDER_COLUMNS, key=(ORDER_KEY,))


def start_status_totals(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain order counts by current status, adjusting them whenever a newer change arrives."""
    if not warehouse.holds(STATUS_TOTALS):
        warehouse.replace(ORDER_STATES, _derive_order_states(landing.read(ORDERS)))
        deltas_df = _status_total_deltas(warehouse.read(ORDER_STATES), "standing", 1)
        totals_df = deltas_df.groupBy("order_status").sum().toDF(*STATUS_TOTALS.columns)
        warehouse.replace(STATUS_TOTALS, totals_df)

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        previous_df = warehouse.read_around(ORDER_STATES, changes_df).withColumnRenamed(
            "standing", "previous"
        )
        updates_df = newer_changes(
            latest_changes(changes_df, ORDER_KEY), previous_df, ORDER_KEY, ["previous"]
        )
        with cached(updates_df) as transitions_df:
            retractions_df = _status_total_deltas(transitions_df, "previous", -1)
            additions_df = _status_total_deltas(transitions_df, "standing", 1)
            # Write totals first: once the order states are updated, a retry would find no deltas.
            add_to_totals(
                warehouse, STATUS_TOTALS, additions_df.union(retractions_df), batch_id
            )
            warehouse.upsert(ORDER_STATES, transitions_df)

    feed_df = _derive_order_states(
        landing.stream(ORDER_UPDATES), "changed_at", "update_id"
    ).dropna(subset=ORDER_KEY)
    return start(feed_df, warehouse, STATUS_TOTALS.name, process_batch, every)


def start_overdue_orders(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of undelivered orders that are past their promised time.

    The as-of time is the latest event time in the feed. The state store holds each order's latest
    change. Each micro-batch writes only its own orders and those that have just become overdue.
    """
    warehouse.create_missing(OVERDUE_ORDERS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        previous_as_of = _as_of_timestamp(warehouse)
        (as_of,) = batch_df.agg(
            greatest(F.max("last_changed_at"), previous_as_of).cast("string")
        ).first()
        is_open = isnull("status_pedido") | ~col("status_pedido").isin(
            *TERMINAL_STATUSES
        )
        is_pending = is_open & isnull("delivered_at") & isnotnull("promised_at")
        # Changes with a null order ID only advance the as-of time.
        changes_df = batch_df.filter(isnotnull(ORDER_KEY))
        pending_df = changes_df.filter(is_pending).select(*_OPEN_ORDER_COLUMNS)
        ids_df = changes_df.select(ORDER_KEY)
        is_overdue = col("promised_at") < lit(as_of).cast("timestamp_ntz")
        warehouse.upsert(OPEN_ORDERS, pending_df.filter(~is_overdue), ids_df)
        # Advance the as-of time last, so that a retry finds the same newly overdue orders.
        open_df = warehouse.read(OPEN_ORDERS).filter(
            col("promised_at") >= previous_as_of
        )
        overdue_df = open_df.union(pending_df).filter(is_overdue)
        warehouse.upsert(OVERDUE_ORDERS, overdue_df, ids_df, notes={"clock": as_of})

    version_columns = "changed_at", "update_id"
    feed_df = typed_orders(landing.stream(ORDER_UPDATES), *version_columns)
    latest_df = latest_changes(
        feed_df.select(*OPEN_ORDERS.columns, "delivered_at", *version_columns),
        ORDER_KEY,
    )
    return start(
        latest_df, warehouse, OVERDUE_ORDERS.name, process_batch, every, mode="update"
    )


def stream_order_status_totals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process available order changes and return the totals by status."""
    warehouse = Warehouse.at(spark, target)
    start_status_totals(Landing(spark, folder), warehouse).awaitTermination()
    return warehouse.read(STATUS_TOTALS)


def stream_overdue_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process available order changes and return the overdue orders."""
    warehouse = Warehouse.at(spark, target)
    start_overdue_orders(Landing(spark, folder), warehouse).awaitTermination()
    return overdue_orders(warehouse)


def overdue_orders(warehouse: Warehouse) -> DataFrame:
    """Read the overdue orders, with the days from each promised date to the as-of time."""
    return warehouse.read(OVERDUE_ORDERS).select(
        col(ORDER_KEY).alias("order_id"),
        col("status_pedido").alias("order_status"),
        to_date("promised_at").alias("due_date"),
        days_between("promised_at", _as_of_timestamp(warehouse)).alias("days_overdue"),
    )


def _as_of_timestamp(warehouse: Warehouse) -> Column:
    return lit(warehouse.notes(OVERDUE_ORDERS).get("clock")).cast("timestamp_ntz")


def _derive_order_states(orders_df: DataFrame, *extra_columns: str) -> DataFrame:
    state = struct("status_pedido", isnotnull("delivered_at"), "flag_entrega_atrasada")
    state = state.cast(_ORDER_STATE_TYPE).alias("standing")
    return typed_orders(orders_df, *extra_columns).select(
        ORDER_KEY, state, *extra_columns
    )


def _status_total_deltas(
    orders_df: DataFrame, state_column: str, sign: int
) -> DataFrame:
    """Return per-order deltas to the totals for ``state_column``. A negative ``sign`` retracts."""
    states_df = orders_df.selectExpr(f"{state_column} AS held").filter(
        "held IS NOT NULL"
    )
    return states_df.selectExpr(
        "held.order_status",
        f"{sign} AS order_count",
        f"{sign} * int(held.delivered) AS delivered_orders",
        f"{sign} * int(held.late) AS late_orders",
    )
