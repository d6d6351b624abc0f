"""Streaming jobs for incoming reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions.dates import calendar_month, days_between
from tallymart.plans.transactions import ORDER_KEY, typed_orders, typed_reviews
from tallymart.schema.extracts import ORDER_REVIEWS, ORDERS
from tallymart.schema.tables import STAGED_REVIEWS, Partition, Table
from tallymart.session import cached
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import start

# Attribution window: how long after a delivery a low-score review is still attributed to it.
FOLLOW_UP_DAYS = 30

# Each late order is replicated across this many salt values to reduce skew in the join state.
SALT_BUCKETS = 8

# A digest of every staged review. Duplicates share a month, so only that partition is scanned.
REVIEW_DIGESTS = Table(
    "live",
    "review_digests",
    {"digest": "binary", "month": "int"},
    key=("digest",),
    partition=Partition("creation_month", lambda: col("month")),
)

LATE_ORDER_REVIEWS = Table(
    "live",
    "late_order_reviews",
    {
        "order_id": "string",
        "review_id": "string",
        "review_score": "int",
        "answered_at": "timestamp_ntz",
        "days_late": "int",
    },
    key=("order_id", "review_id", "review_score", "answered_at"),
    partition=Partition("answer_month", lambda: calendar_month("answered_at")),
)


def start_review_staging(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append incoming reviews to the staging table, dropping exact duplicates."""
    if not warehouse.holds(STAGED_REVIEWS):
        warehouse.create_missing(REVIEW_DIGESTS, STAGED_REVIEWS)
    elif "batch_id" not in warehouse.notes(STAGED_REVIEWS):
        # Backfill digests: the table was last written by a batch load, which does not store them.
        warehouse.replace(REVIEW_DIGESTS, _with_digest(warehouse.read(STAGED_REVIEWS)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            warehouse.unseen(REVIEW_DIGESTS, _with_digest(batch_df.distinct()))
        ) as new_df:
            # Write rows before digests, or a retry would drop unwritten rows as duplicates.
            if warehouse.notes(STAGED_REVIEWS).get("batch_id") != batch_id:
                warehouse.append(STAGED_REVIEWS, new_df, notes={"batch_id": batch_id})
            warehouse.append(REVIEW_DIGESTS, new_df)

    reviews_df = landing.stream(ORDER_REVIEWS)
    return start(
        reviews_df,
        warehouse,
        "review_staging",
        process_batch,
        every,
        feeds=STAGED_REVIEWS,
    )


def start_review_matching(
    landing: Landing, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Join low-score reviews to their late deliveries, regardless of arrival order.

    The stream-stream join has no watermark, so late-arriving files cannot cause missed matches.
    State stays small because only late orders and low-score reviews enter the join.
    """
    warehouse.create_missing(LATE_ORDER_REVIEWS)
    late_orders_df = (
        typed_orders(landing.stream(ORDERS))
        .filter("flag_entrega_atrasada")
        .select(ORDER_KEY, "promised_at", "delivered_at")
        .withColumn("salt", explode(lit(list(range(SALT_BUCKETS)))))
    )
    low_reviews_df = salted_low_reviews(landing.stream(ORDER_REVIEWS))
    follow_up_end = col("delivered_at") + expr(f"INTERVAL {FOLLOW_UP_DAYS} DAYS")
    matches_df = (
        low_reviews_df.join(late_orders_df, [ORDER_KEY, "salt"])
        .filter(col("answered_at").between(col("promised_at"), follow_up_end))
        .withColumnRenamed(ORDER_KEY, "order_id")
        .withColumn("days_late", days_between("promised_at", "delivered_at"))
        .select(*LATE_ORDER_REVIEWS.columns)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.append_new(LATE_ORDER_REVIEWS, batch_df.distinct())

    return start(matches_df, warehouse, LATE_ORDER_REVIEWS.name, process_batch, every)


def salted_low_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return low-score reviews with a content-hashed ``salt``, independent of file boundaries."""
    return (
        typed_reviews(reviews_df)
        .filter("review_score IN (1, 2)")
        .select(ORDER_KEY, "review_id", "review_score", "answered_at")
        .withColumn(
            "salt",
            pmod(F.hash("review_id", "review_score", "answered_at"), SALT_BUCKETS),
        )
    )


def stream_stage_reviews(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate and stage available reviews, and return the staging table."""
    warehouse = Warehouse.at(spark, target)
    start_review_staging(Landing(spark, folder), warehouse).awaitTermination()
    return warehouse.read(STAGED_REVIEWS)


def stream_order_review_match(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Join available orders and reviews, and return the matches for customer support."""
    warehouse = Warehouse.at(spark, target)
    start_review_matching(Landing(spark, folder), warehouse).awaitTermination()
    return warehouse.read(LATE_ORDER_REVIEWS)


def _with_digest(reviews_df: DataFrame) -> DataFrame:
    return reviews_df.withColumns(
        {
            "digest": unhex(sha2(to_json(array(*STAGED_REVIEWS.columns)), 256)),
            "month": calendar_month("review_creation_date"),
        }
    )
