"""Model tests covering holdout accuracy, data leakage, and degenerate input."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallymart import models
from tallymart.models.orders import CUTOFF, score_orders
from tallymart.plain_sql import prepend_shared_ctes
from tallymart.schema import extracts
from tests.odd_rows import items, make_order
from tests.support import (
    assert_same_rows,
    data_folder,
    connect_duckdb,
    collect_sorted_rows,
    select,
    write_extracts,
)

AFTER_CUTOFF_FILTER = f"purchase >= '{CUTOFF}'"


def area_under_curve(rows) -> float:
    scored = pd.DataFrame(rows, columns=["order", "outcome", "score"]).dropna(
        subset="outcome"
    )
    ranks = scored.score.rank()[scored.outcome.astype(bool)]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))


def copy_extracts_with_overrides(source: str, target, **overrides: str) -> str:
    """Copy a folder of extracts, replacing the given tables with query results."""
    connection = connect_duckdb(source)
    for name in (extract.name for extract in extracts.ALL):
        query = overrides.get(name, f"FROM {name}")
        connection.execute(f"COPY ({query}) TO '{target}/{name}.parquet'")
    return str(target)


@pytest.fixture(scope="module")
def without_outcomes(sample, tmp_path_factory):
    """Copy the sample, keeping only the fields known at purchase time for holdout orders."""
    holdout_ids = [
        row[0]
        for row in select(
            sample, f"SELECT order_id FROM facts WHERE {AFTER_CUTOFF_FILTER}"
        )
    ]
    known_columns = (
        "order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date"
    )
    orders_sql = f"""FROM raw_orders WHERE order_id NOT IN {holdout_ids}
                 UNION ALL BY NAME SELECT {known_columns} FROM raw_orders WHERE order_id IN {holdout_ids}"""
    return copy_extracts_with_overrides(
        sample, tmp_path_factory.mktemp("at_purchase"), raw_orders=orders_sql
    )


def test_late_delivery_model_uses_only_purchase_time_features(
    spark, sample, without_outcomes, tmp_path
):
    rows = collect_sorted_rows(
        models.predict_late_delivery(spark, sample, str(tmp_path / "model"))
    )
    labels_sql = f"SELECT DISTINCT order_id, if(days IS NULL, NULL, late) FROM facts WHERE {AFTER_CUTOFF_FILTER}"
    assert_same_rows([row[:2] for row in rows], select(sample, labels_sql))
    assert all(0 <= row[2] <= 1 for row in rows) and area_under_curve(rows) >= 0.68

    predictions = [row[::2] for row in rows]
    unlabelled_df = models.predict_late_delivery(spark, without_outcomes)
    assert_same_rows(unlabelled_df.drop("was_late").collect(), predictions)
    rescored_df = score_orders(spark, sample, str(tmp_path / "model"), since=CUTOFF)
    assert_same_rows(rescored_df.collect(), predictions)


def test_delivery_days_model_beats_median_baseline(spark, sample, without_outcomes):
    rows = collect_sorted_rows(models.predict_delivery_days(spark, sample))
    labels = select(
        sample, f"SELECT DISTINCT order_id, days FROM facts WHERE {AFTER_CUTOFF_FILTER}"
    )
    assert_same_rows([row[:2] for row in rows], labels)
    training_filter = f"NOT {AFTER_CUTOFF_FILTER} AND delivery < '{CUTOFF}'"
    training_sql = f"SELECT DISTINCT order_id, days FROM facts WHERE {training_filter}"
    median = np.median([days for _, days in select(sample, training_sql)])
    actual, predicted = np.array([row[1:] for row in rows if row[1] is not None]).T
    assert np.abs(actual - predicted).mean() <= 0.97 * np.abs(actual - median).mean()

    unlabelled_df = models.predict_delivery_days(spark, without_outcomes)
    assert_same_rows(
        unlabelled_df.drop("actual_days").collect(), [row[::2] for row in rows]
    )


def test_low_review_model_has_no_target_leakage(spark, sample, tmp_path):
    rows = collect_sorted_rows(models.predict_low_review(spark, sample))
    delivered_filter = f"{AFTER_CUTOFF_FILTER} AND delivery IS NOT NULL"
    labels_sql = (
        f"SELECT DISTINCT order_id, score <= 2 FROM facts WHERE {delivered_filter}"
    )
    assert_same_rows([row[:2] for row in rows], select(sample, labels_sql))
    assert area_under_curve(rows) >= 0.62

    earlier_reviews_sql = (
        f"FROM raw_order_reviews WHERE order_id NOT IN {[row[0] for row in rows]}"
    )
    unlabelled_folder = copy_extracts_with_overrides(
        sample, tmp_path, raw_order_reviews=earlier_reviews_sql
    )
    unlabelled_df = models.predict_low_review(spark, unlabelled_folder)
    assert_same_rows(
        unlabelled_df.drop("was_low").collect(), [row[::2] for row in rows]
    )


@pytest.mark.parametrize(
    ("predict", "untrained", "trained_on_one"),
    [
        (models.predict_late_delivery, 0, 1),
        (models.predict_delivery_days, None, pytest.approx(9)),
        (models.predict_low_review, 0, 0),
    ],
)
def test_insufficient_training_data_falls_back_to_constant(
    spark, tmp_path, predict, untrained, trained_on_one
):
    orders = [
        make_order(
            "old", "2018-01-01 10:00:00", "2018-01-10 10:00:00", "2018-01-05 00:00:00"
        ),
        make_order("new", "2018-05-01 10:00:00", "2018-05-02 10:00:00"),
    ]
    rows = {
        extracts.ORDERS: orders,
        extracts.ORDER_ITEMS: items("old", "1") + items("new", "1"),
    }
    folder = write_extracts(
        tmp_path, rows | {extracts.ORDER_REVIEWS: [("r", "old", "5")]}
    )
    assert predict(spark, folder).first()[2] == trained_on_one
    assert predict(spark, folder, cutoff=date(2018, 1, 5)).first()[2] == untrained


def test_freight_coefficients_match_numpy_least_squares(spark, sample):
    query = """FROM (SELECT 1, km, product_weight_g / 1000, price, freight
                     FROM shipments JOIN products USING (product_id))
               WHERE COLUMNS(*) IS NOT NULL"""
    examples = np.array(select(sample, query), dtype=float)
    coefficients = np.linalg.lstsq(examples[:, :-1], examples[:, -1], rcond=None)[0]
    expected = zip(["intercept", "distance_km", "weight_kg", "price"], coefficients)
    assert [
        tuple(row) for row in models.fit_freight_model(spark, sample).collect()
    ] == [
        (term, pytest.approx(value, rel=1e-8), len(examples))
        for term, value in expected
    ]


@pytest.mark.parametrize("price", ["'19.9'", "(2 * product_weight_g + 1)::VARCHAR"])
def test_freight_coefficients_are_null_for_collinear_features(
    spark, sample, tmp_path, price
):
    items_sql = f"""SELECT i.* REPLACE ({price} AS price)
                 FROM raw_order_items i JOIN raw_products USING (product_id)"""
    folder = copy_extracts_with_overrides(sample, tmp_path, raw_order_items=items_sql)
    rows = models.fit_freight_model(spark, folder).collect()
    assert all(row.coefficient is None and row.item_count > 1000 for row in rows)


def test_category_imputation_beats_majority_baseline_without_target_leakage(
    spark, sample, tmp_path
):
    rows = collect_sorted_rows(models.impute_product_category(spark, sample))
    labels = select(sample, "SELECT product_id, product_category_name FROM products")
    assert_same_rows([row[:2] for row in rows], labels)
    label_counts = Counter(category for _, category in labels if category)
    assert {prediction for _, _, prediction in rows} <= label_counts.keys()
    assert sum(category == prediction for _, category, prediction in rows) >= 2 * max(
        label_counts.values()
    )

    product_id, _, prediction = rows[0]
    category_expr = f"if(product_id = '{product_id}', 'unique', product_category_name)"
    relabelled_sql = (
        f"SELECT * REPLACE ({category_expr} AS product_category_name) FROM raw_products"
    )
    folder = copy_extracts_with_overrides(sample, tmp_path, raw_products=relabelled_sql)
    assert collect_sorted_rows(models.impute_product_category(spark, folder))[0] == (
        product_id,
        "unique",
        prediction,
    )


@pytest.mark.parametrize("categories", [["velas"], ["velas", "redes"]])
def test_category_imputation_handles_missing_attributes(spark, tmp_path, categories):
    products = [
        (f"p{n}", category) for n, category in enumerate([None, *categories * 20])
    ]
    folder = write_extracts(tmp_path, {extracts.PRODUCTS: products})
    predictions = [
        prediction
        for _, _, prediction in models.impute_product_category(spark, folder).collect()
    ]
    assert len(predictions) == len(products) and set(predictions) <= set(categories)


def test_forecast_beats_historical_mean_without_lookahead(spark, tmp_path):
    folder = data_folder("sf0.1")
    start = date(2018, 8, 6)
    sales_sql = """SELECT product_category_name, date_trunc('week', purchase)::DATE
              FROM facts JOIN products USING (product_id)"""
    weekly_sales = Counter(select(folder, sales_sql))
    past_sales = Counter(
        category for category, week in weekly_sales.elements() if week < start
    )
    weeks_of_history = (start - min(week for _, week in weekly_sales)).days / 7
    weeks = [start + timedelta(weeks=offset) for offset in range(8)]

    rows = collect_sorted_rows(models.forecast_category_demand(spark, folder))
    assert_same_rows(
        [r[:3] for r in rows],
        [(c, w, weekly_sales[c, w]) for c in past_sales for w in weeks],
    )
    error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    baseline_error = sum(
        abs(actual - past_sales[c] / weeks_of_history) for c, _, actual, _ in rows
    )
    assert error <= 0.7 * baseline_error

    past_ids_sql = f"SELECT order_id FROM orders WHERE purchase < '{start}'"
    past_orders_sql = prepend_shared_ctes(
        f"FROM raw_orders WHERE order_id IN ({past_ids_sql})"
    )
    forecast_df = models.forecast_category_demand(
        spark,
        copy_extracts_with_overrides(folder, tmp_path, raw_orders=past_orders_sql),
    )
    assert_same_rows(
        forecast_df.collect(), [(c, week, 0, forecast) for c, week, _, forecast in rows]
    )


def assert_hub_invariants(assignments: pd.DataFrame) -> None:
    positions = assignments[["latitude", "longitude"]].to_numpy()
    hubs = assignments.groupby("hub_id")[["hub_latitude", "hub_longitude"]].first()
    assert list(hubs.index) == list(
        range(1, min(8, len(np.unique(positions, axis=0))) + 1)
    )
    assert not hubs.duplicated().any()
    distances = np.linalg.norm(positions[:, None] - hubs.to_numpy(), axis=2)
    assert (
        distances[assignments.index, assignments.hub_id - 1]
        <= distances.min(axis=1) + 1e-9
    ).all()
    for hub_id, cluster in assignments.groupby("hub_id"):
        centroid = np.average(
            positions[cluster.index], axis=0, weights=cluster.item_count
        )
        assert math.dist(centroid, hubs.loc[hub_id]) <= 0.01


def test_hubs_converge_to_cluster_centroids_deterministically(spark, sample):
    assignments_df = models.delivery_hub_placement(spark, sample)
    demand_sql = """SELECT prefix, lat, lng, count(*)
                FROM facts JOIN customer_points USING (customer_id) GROUP BY ALL"""
    assert_same_rows(
        [row[:4] for row in assignments_df.collect()], select(sample, demand_sql)
    )
    assert_hub_invariants(assignments_df.toPandas())
    assert collect_sorted_rows(
        models.delivery_hub_placement(spark, sample)
    ) == collect_sorted_rows(assignments_df)


@pytest.mark.parametrize(
    "latitudes", [[5, 5], [1, 1, 2, 3], [n * 1e-9 for n in range(8)] + [50]]
)
def test_hub_placement_handles_few_or_nearly_equal_positions(
    spark, tmp_path, latitudes
):
    ids = [str(10000 + n) for n in range(len(latitudes))]
    rows = {
        extracts.GEOLOCATION: [
            (int(i), i, float(lat), 0.0) for i, lat in zip(ids, latitudes)
        ],
        extracts.CUSTOMERS: [(i, i, i) for i in ids],
        extracts.ORDERS: [
            make_order(i, "2018-01-01 10:00:00", customer=i) for i in ids
        ],
        extracts.ORDER_ITEMS: [(i, "1") for i in ids],
    }
    assert_hub_invariants(
        models.delivery_hub_placement(spark, write_extracts(tmp_path, rows)).toPandas()
    )


def test_hub_placement_raises_when_not_converged(spark, odd, monkeypatch):
    monkeypatch.setattr("tallymart.models.hubs.MAX_MOVES", 0)
    with pytest.raises(ArithmeticError, match="settled"):
        models.delivery_hub_placement(spark, odd, hubs=1)
