"""Tests for sketch estimates and geometric medians against exactly computed values."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tallymart import reports
from tallymart.reports.summaries import CATEGORY_SKETCHES, estimate_periods
from tallymart.schema import extracts
from tests.support import data_folder, collect_sorted_rows, select, write_extracts


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def folder(request):
    dataset = request.param
    return (
        data_folder(dataset)
        if dataset.startswith("sf")
        else request.getfixturevalue(dataset)
    )


def test_estimates_distinct_counts_from_stored_sketches(spark, folder, new_warehouse):
    exact_counts = select(
        folder,
        """SELECT product_category_name, period, count(*), count(DISTINCT order_id),
                  count(DISTINCT customer_unique_id)
           FROM facts JOIN products USING (product_id) LEFT JOIN customers USING (customer_id),
                unnest([strftime(purchase, '%Y-%m'), strftime(purchase, '%Y'), 'all']) p (period)
           GROUP BY ALL""",
    )
    rows = collect_sorted_rows(
        reports.approx_distinct_rollup(spark, folder, new_warehouse.root.path)
    )
    estimates = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(exact_counts)
    assert estimate_periods(new_warehouse.read(CATEGORY_SKETCHES)).count() == len(
        exact_counts
    )
    for category, period, item_count, *distinct_counts in exact_counts:
        approx_counts = [
            pytest.approx(value, rel=0.05, abs=2) for value in distinct_counts
        ]
        assert estimates[category, period] == (item_count, *approx_counts)


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, folder):
    durations_by_state = dict(
        select(
            folder,
            """SELECT customer_state, list_sort(list(date_diff('second', purchase, delivery)))
               FROM facts JOIN customers USING (customer_id)
               WHERE delivery IS NOT NULL GROUP BY ALL""",
        )
    )
    rows = reports.approx_delivery_percentiles(spark, folder).collect()
    assert len(rows) == len(durations_by_state)
    for state, item_count, *estimates in rows:
        durations = durations_by_state[state]
        assert item_count == len(durations)
        assert estimates == sorted(estimates) and set(estimates) <= set(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(durations, estimate) <= (quantile + 0.005) * item_count
            assert bisect_right(durations, estimate) >= (quantile - 0.005) * item_count


def assert_heavy_hitters(spark, data_dir):
    exact_counts = select(
        data_dir,
        """SELECT name, id, count(*), sum(count(*)) OVER (PARTITION BY name)
           FROM (UNPIVOT staged_items ON product_id, seller_id INTO NAME name VALUE id)
           GROUP BY name, id""",
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(reports.approx_heavy_hitters(spark, data_dir))
    }
    for column, value, row_count, total_count in exact_counts:
        if (column, value) in estimates:
            assert row_count >= 0.004 * total_count
            assert (
                abs(estimates.pop((column, value)) - row_count) <= 0.001 * total_count
            )
        else:
            assert row_count < 0.005 * total_count
    assert not estimates


def test_heavy_hitters(spark, folder):
    assert_heavy_hitters(spark, folder)


def test_heavy_hitter_thresholds_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    products = (
        ["at the limit"] * 1000
        + ["just below"] * 799
        + [f"p{n}" for n in range(198201)]
    )
    np.random.default_rng(1).shuffle(products)
    rows = [
        ("a", str(n), product, None if n % 2 else "s")
        for n, product in enumerate(products, 1)
    ]
    assert_heavy_hitters(spark, write_extracts(tmp_path, {extracts.ORDER_ITEMS: rows}))


def test_geometric_median_minimizes_distance_versus_input_points_and_centroid(
    spark, folder
):
    query = """SELECT prefix, list([lat, lng]) FROM points
               WHERE abs(lat) <= 90 AND abs(lng) <= 180 GROUP BY ALL"""
    points_by_prefix = {
        prefix: np.array(points) @ (1, 1j) for prefix, points in select(folder, query)
    }
    medians = reports.geography_median_points(spark, folder).collect()
    assert len(medians) == len(points_by_prefix)
    for prefix, point_count, latitude, longitude, mean_distance in medians:
        points = points_by_prefix[prefix]
        assert point_count == len(points)
        assert mean_distance == pytest.approx(
            np.abs(points - complex(latitude, longitude)).mean()
        )
        candidate_distances = [
            np.abs(points - candidate).mean() for candidate in (*points, points.mean())
        ]
        assert mean_distance <= 1.001 * min(candidate_distances)
