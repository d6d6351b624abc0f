"""Compare operators with brute-force results, using low thresholds to cover large-group paths."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallymart.operators import constraints
from tallymart.operators.allocation import allocate_exactly
from tallymart.operators.components import component_roots
from tallymart.operators.keys import assign_surrogate_keys, number_rows
from tallymart.operators.median import geometric_medians
from tallymart.operators.nearest import find_nearest_sites
from tallymart.operators.pairs import find_frequent_pairs
from tallymart.operators.ranking import count_rows_below
from tests.support import collect_sorted_rows, settings


def test_keys_are_contiguous_and_independent_of_partitioning(spark):
    def collect_numbered_rows(shuffle_partitions, input_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
            df = spark.range(30000, numPartitions=input_partitions).selectExpr(
                "'prefix ' || id AS name"
            )
            return collect_sorted_rows(
                number_rows(df, "key", ["name"], after=10), "key", "name"
            )

    baseline = collect_numbered_rows(shuffle_partitions=3, input_partitions=1)
    assert [key for key, _ in baseline] == list(range(11, 30011))
    assert collect_numbered_rows(shuffle_partitions=40, input_partitions=7) == baseline


def test_number_rows_balances_partitions_with_skewed_lead_column(spark):
    df = spark.range(160000).selectExpr("id", "if(id % 3 = 0, 0, id % 20) AS month")
    numbered_df = number_rows(df, "key", ["id"], lead=col("month"))
    by_partition = numbered_df.groupBy(spark_partition_id())
    stats = collect_sorted_rows(
        by_partition.agg(F.count("key"), F.min("month"), F.max("month"))
    )
    assert len(stats) == 8 and max(size for _, size, _, _ in stats) < 21000
    assert all(left[3] <= right[2] for left, right in zip(stats, stats[1:]))


def test_existing_surrogate_keys_are_preserved(spark):
    df = spark.createDataFrame(
        [("a", 7), ("b", None), ("c", None)], "name string, key long"
    )
    keys = dict(assign_surrogate_keys(df, "key", ["name"], after=9).collect())
    assert keys["a"] == 7 and {keys["b"], keys["c"]} == {10, 11}


def test_count_rows_below_handles_ties_negatives_and_null_group(spark):
    rng = random.Random(2)
    values = [0] * 50 + [
        rng.randint(-5, 5) * 10**e + d for e in range(18) for d in (0, 1, 2)
    ]
    rows = [(rng.choice(["a", None]), value) for value in values]
    counts_df = count_rows_below(
        spark.createDataFrame(rows, "g string, v long"), "v", "below", ["g"]
    )
    expected = {(g, v, sum(g == h and w < v for h, w in rows)) for g, v in rows}
    assert Counter(collect_sorted_rows(counts_df)) == Counter(expected)


@pytest.mark.parametrize("rows_per_window", [4, 1000])
def test_exact_allocation_matches_largest_remainder_method(spark, rows_per_window):
    rng = random.Random(3)
    groups = {
        "thirds": (10000, [1000] * 3),
        "all equal": (-1003, [250] * 60),
        "weightless": (7, [0] * 5),
        "mixed": (
            123457,
            [rng.choice([0, 1, 999, 5000, 10**10 - 1]) for _ in range(80)],
        ),
        "huge": (10**17 + 1, [rng.randrange(10**9) for _ in range(9)]),
    }
    rows = [("unpaid", 1, None, 1)]
    expected = [("unpaid", 1, None)]
    for group, (cents, weights) in groups.items():
        effective_weights = weights if any(weights) else [1] * len(weights)
        floors, remainders = zip(
            *(divmod(abs(cents) * w, sum(effective_weights)) for w in effective_weights)
        )
        rounded_up = sorted(
            range(len(effective_weights)), key=lambda i: -remainders[i]
        )[: abs(cents) - sum(floors)]
        for item, weight in enumerate(weights):
            share = floors[item] + (item in rounded_up)
            rows.append((group, item, cents, weight))
            expected.append((group, item, share if cents > 0 else -share))
    schema = "group string, item int, amount long, weight long"
    shares_df = allocate_exactly(spark.createDataFrame(rows, schema), rows_per_window)
    assert collect_sorted_rows(shares_df) == sorted(expected)


def test_connected_components_of_path_cycle_and_star_graphs(spark):
    rng = random.Random(4)
    cycle_nodes = rng.sample(range(100, 200), 100)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        *[(399, leaf) for leaf in range(300, 400)],
        *[(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)],
    ]
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    roots_df = component_roots(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


@pytest.mark.parametrize("items_per_block", [3, 1000])
def test_frequent_pairs_match_brute_force(spark, items_per_block):
    rng = random.Random(5)
    sizes = 60, 25, 25, 10, 4, 4, *[3, 2, 1] * 30
    baskets = [rng.sample(range(60), size) for size in sizes]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(rows, "basket int, item int"), items_per_block
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count > 1
    )


def test_frequent_pairs_avoid_pair_explosion_on_large_basket(spark):
    large_df = spark.range(200000).selectExpr("0 AS basket", "id AS item")
    small_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 7), (2, -1)], "basket int, item long"
    )
    assert collect_sorted_rows(find_frequent_pairs(large_df.union(small_df))) == [
        (5, 6, 2)
    ]


@pytest.mark.parametrize("sites_per_cube", [1, 64])
def test_nearest_sites_match_brute_force(spark, sites_per_cube):
    def haversine_km(a, b):
        (lat1, lon1), (lat2, lon2) = map(math.radians, a), map(math.radians, b)
        hav = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return 2 * 6371 * math.asin(min(1, math.sqrt(hav)))

    rng = random.Random(6)

    def sample_points(count, stddev):
        return [(rng.gauss(-23, stddev), rng.gauss(-46, stddev)) for _ in range(count)]

    # Cover dense and sparse points, the antimeridian, a pole, duplicate sites and an exact tie.
    sites, places = [*sample_points(150, 1e-4), *sample_points(150, 8)], [
        *sample_points(40, 1e-4),
        *sample_points(60, 15),
    ]
    sites += [(0.0, 179.9), (5.0, 1.0), (5.0, 1.0), (5.0, -1.0)]
    places += [(0.0, -179.9), (90.0, 0.0), (5.0, 1.0), (5.0, 0.0)]

    def make_points_df(id_column, points):
        rows = [(point_id, *point) for point_id, point in enumerate(points)]
        return spark.createDataFrame(
            rows, f"{id_column} int, latitude double, longitude double"
        )

    actual = collect_sorted_rows(
        find_nearest_sites(
            make_points_df("place", places),
            make_points_df("site", sites),
            sites_per_cube,
        )
    )
    expected = [
        min((haversine_km(place, site), site_id) for site_id, site in enumerate(sites))
        for place in places
    ]
    assert actual == [
        (n, site_id, pytest.approx(d, abs=1e-9))
        for n, (d, site_id) in enumerate(expected)
    ]


def least_mean_distance(points: np.ndarray) -> float:
    """Minimize the mean distance by nested ternary search, valid because the objective is convex."""

    def minimize(cost, low, high):
        for _ in range(45):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (low, right) if cost(left) < cost(right) else (left, high)
        return cost(low)

    xs, ys = points.T

    def minimize_over_y(x):
        return minimize(lambda y: np.hypot(xs - x, ys - y).mean(), ys.min(), ys.max())

    return minimize(minimize_over_y, xs.min(), xs.max())


@pytest.mark.parametrize("sectors", [8, 256])
def test_geometric_medians_are_within_tolerance(spark, sectors):
    normal = np.random.default_rng(7).normal
    groups = {
        "single": np.array([[-23.1, -46.3]]),
        "coincident": np.array([[0.1, 0.7]] * 7),
        "pair": np.array([[0.0, 0.0], [1.0, 3.0]]),
        "collinear": np.array([[n, 2.0 * n] for n in (0, 1, 2, 7, 50, 51)]),
        "on a point": np.array(
            [[0.0, 0.0]] * 3 + [[1.0, 0.1], [1.0, -0.1], [2.0, 0.0]]
        ),
        "obtuse": np.array([[0.0, 0.0], [1.0, 0.578], [-1.0, 0.578]]),
        "last bit": np.array([[9, 1.0], [9, 1 - 1e-16], [0, 1], [4, 30], [4, -30]]),
        "stray": np.vstack([normal(-23, 0.01, (30, 2)), [[0.0, 0.0], [-46.0, -23.0]]]),
        "two towns": np.vstack(
            [normal(0, 0.05, (200, 2)), normal((3, -1), 0.05, (200, 2))]
        ),
        "crowded": normal(0, 1, (5000, 2)) ** 3,
    }
    rows = [
        (name, float(x), float(y)) for name, points in groups.items() for x, y in points
    ]
    df = spark.createDataFrame(rows, "group string, x double, y double")
    medians = geometric_medians(df, sectors=sectors).collect()
    assert sorted(row.group for row in medians) == sorted(groups)
    for name, count, x, y, mean_distance in medians:
        points = groups[name]
        assert count == len(points)
        assert mean_distance == pytest.approx(np.hypot(*(points - (x, y)).T).mean())
        assert mean_distance <= 1.001 * least_mean_distance(points), name


def test_geometric_median_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tallymart.operators.median.MAX_PASSES", 1)
    points_df = spark.range(500).selectExpr(
        "0 AS group", "sin(id) AS x", "cos(3 * id) AS y"
    )
    with pytest.raises(ArithmeticError, match="not proven"):
        geometric_medians(points_df, tolerance=1e-6, sectors=4)


def test_count_orphans_ignores_null_foreign_keys(spark):
    child_df = spark.createDataFrame(
        [(1, 1), (2, None), (2, None), (3, None)], "a int, b long"
    )
    parent_df = spark.range(2)
    counts_df = constraints.count_orphans(child_df, {"a": parent_df, "b": parent_df})
    assert collect_sorted_rows(counts_df) == [("a", 4, 3, 2), ("b", 1, 0, 0)]


def test_require_unique_rejects_written_row_with_duplicate_key(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2)], "name string, key long")
    constraints.require_unique(df, df.filter("name = 'a'"), ["name", "key"])
    with pytest.raises(constraints.ConstraintViolation, match="not unique"):
        constraints.require_unique(df, df.filter("name = 'c'"), ["name", "key"])


def test_require_types_rejects_excess_decimal_scale(spark):
    with pytest.raises(constraints.ConstraintViolation, match="price"):
        constraints.require_types(
            spark.sql("SELECT 1.005 AS price"), {"price": "decimal(10,2)"}
        )
