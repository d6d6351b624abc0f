"""Test that streams match batch results for any arrival pattern and after crash recovery."""

import time
from itertools import count

import pytest

from tallymart import streaming
from tallymart.schema import extracts
from tallymart.schema.tables import STAGED_REVIEWS
from tallymart.sources.landing import Landing
from tallymart.streaming.orders import overdue_orders
from tallymart.streaming.reviews import SALT_BUCKETS, salted_low_reviews
from tests.odd_rows import make_change, items, make_order
from tests.support import (
    collect_sorted_rows,
    write_extracts,
    write_rows,
)

PACKAGE = "tallymart.streaming"

# Maps each stream to its streaming sources and the last table written in a micro-batch.
STREAMS = {
    "stream_stage_reviews": ([extracts.ORDER_REVIEWS], "review_digests"),
    "stream_fact_upsert": ([extracts.ORDER_ITEMS], "dw/fato_vendas"),
    "stream_daily_sales": ([extracts.ORDER_ITEMS], "counted_orders"),
    "stream_order_status_totals": ([extracts.ORDER_UPDATES], "standings"),
    "stream_customer_dimension": ([extracts.PROFILE_UPDATES], "dw/dim_cliente"),
    "stream_order_review_match": (
        [extracts.ORDERS, extracts.ORDER_REVIEWS],
        "late_order_reviews",
    ),
    "stream_overdue_orders": ([extracts.ORDER_UPDATES], "overdue_orders"),
}


@pytest.fixture
def land(tmp_path):
    file_numbers = count(1)

    def write_landing_file(extract, rows):
        path = tmp_path / f"landing/{extract.name}.parquet/{next(file_numbers)}.parquet"
        write_rows(path, extract, rows)

    return write_landing_file


def test_hot_order_reviews_in_single_file_use_all_salt_buckets(spark, tmp_path):
    rows = {extracts.ORDER_REVIEWS: [(f"r{n}", "hot", "1") for n in range(200)]}
    reviews_df = Landing(spark, write_extracts(tmp_path, rows)).read(
        extracts.ORDER_REVIEWS
    )
    assert (
        salted_low_reviews(reviews_df).select("salt").distinct().count() == SALT_BUCKETS
    )


def test_running_stream_reports_order_once_overdue(
    spark, tmp_path, land, new_warehouse
):
    def wait_for_overdue_orders(expected):
        deadline = time.monotonic() + 60
        while (
            collect_sorted_rows(
                overdue_orders(new_warehouse), "order_id", "days_overdue"
            )
            != expected
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    landing = Landing(spark, write_extracts(tmp_path / "landing", {}))
    purchased_at = "2018-09-20 10:00:00"
    due_at = "2018-10-05 00:00:00"
    land(
        extracts.ORDER_UPDATES,
        [
            make_change(
                1, 1, 10, *make_order("a", purchased_at, None, due_at, "shipped")
            )
        ],
    )
    query = streaming.start_overdue_orders(
        landing, new_warehouse, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        wait_for_overdue_orders([])
        land(
            extracts.ORDER_UPDATES,
            [make_change(2, 8, 10, *make_order(None, purchased_at))],
        )
        wait_for_overdue_orders([("a", 3)])
        land(
            extracts.ORDER_UPDATES,
            [make_change(3, 6, 10, *make_order("a", purchased_at, due_at, due_at))],
        )
        wait_for_overdue_orders([])
    finally:
        query.stop()
