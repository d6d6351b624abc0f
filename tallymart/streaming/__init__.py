"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each ``start_*`` function starts a query that can run indefinitely. Its ``stream_*`` counterpart
processes the available data once and returns the table. Results are independent of micro-batch
boundaries.
"""

from tallymart.streaming.customers import (
    start_customer_dimension,
    stream_customer_dimension,
)
from tallymart.streaming.orders import (
    start_overdue_orders,
    start_status_totals,
    stream_order_status_totals,
    stream_overdue_orders,
)
from tallymart.streaming.reviews import (
    start_review_matching,
    start_review_staging,
    stream_order_review_match,
    stream_stage_reviews,
)
from tallymart.streaming.sales import (
    start_daily_sales,
    start_fact_upsert,
    stream_daily_sales,
    stream_fact_upsert,
)

__all__ = [
    "start_customer_dimension",
    "start_daily_sales",
    "start_fact_upsert",
    "start_overdue_orders",
    "start_review_matching",
    "start_review_staging",
    "start_status_totals",
    "stream_customer_dimension",
    "stream_daily_sales",
    "stream_fact_upsert",
    "stream_order_review_match",
    "stream_order_status_totals",
    "stream_overdue_orders",
    "stream_stage_reviews",
]
