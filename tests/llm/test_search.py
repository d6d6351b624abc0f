"""Tests for exact and approximate vector search against a brute-force k-NN reference."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from tallymart.llm import queries, vectors
from tallymart.llm.permutation_index import (
    PermutationIndex,
    Shard,
    build_index,
    nearest_pivots,
)
from tallymart.llm.voronoi_knn import EUCLIDEAN, INNER_PRODUCT, knn_join, plan_groups
from tests.llm.support import read_table_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [1.0]),
    (2, [4.0, 4.0]),
    (2, [4.0, 4.0]),
    (3, [0.0, 0.0]),
    (4, None),
    (5, [1.0, None]),
    (6, [NAN, 0.0]),
    (7, [1.0, -INFINITY]),
    (None, [1.0, 0.0]),
]


def make_embeddings(spark, matrix):
    element_type = "long" if matrix.dtype.kind == "i" else "double"
    rows = list(enumerate(matrix.tolist()))
    return spark.createDataFrame(
        rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def make_edge_case_embeddings(spark):
    df = spark.createDataFrame(
        EDGE_CASE_VECTORS, "vec_id long, embedding array<float>"
    ).coalesce(2)
    return with_conflicting_columns(
        df, "id", "vector", "cell", "shard", "score", "rank"
    )


def brute_force_knn(matrix, query_ids, k, metric=EUCLIDEAN):
    for query_id in query_ids:
        products = matrix @ matrix[query_id]
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        scores, costs = (
            (distances, distances) if metric == EUCLIDEAN else (products, -products)
        )
        neighbour_ids = [
            i
            for i in np.argsort(costs, kind="stable")[: k + 1].tolist()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, scores[i].item())
            for rank, i in enumerate(neighbour_ids[:k], 1)
        )


def make_clustered_vectors(count, dim, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 30, (12, dim))
    return centres[rng.integers(12, size=count)] + rng.normal(size=(count, dim))


def recall(neighbours, matrix, query_ids, k):
    ground_truth = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in brute_force_knn(matrix, query_ids, k)
    }
    return len(ground_truth & {(row[0], row[2]) for row in neighbours}) / len(
        ground_truth
    )


@pytest.mark.parametrize("metric", [EUCLIDEAN, INNER_PRODUCT])
@pytest.mark.parametrize("shape", ["clusters", "ties", "far from the origin"])
def test_knn_join_is_exact_with_many_small_tiles(spark, metric, shape):
    matrix = make_clustered_vectors(900, 4)
    if shape == "ties":
        matrix = (matrix / 25).astype(np.int64)
        matrix[::3] = 0
    elif shape == "far from the origin":
        matrix = matrix.astype(np.int64) + 10**8
    df = make_embeddings(spark, matrix)
    neighbours = knn_join(
        df.filter("vec_id % 5 = 0"), df, 7, metric, tile_queries=25, tile_rows=200
    )
    assert_same_rows(
        neighbours.collect(), brute_force_knn(matrix, range(0, 900, 5), 7, metric)
    )


def test_clustered_rows_are_replicated_to_few_groups(spark):
    matrix = make_clustered_vectors(3000, 8)
    pivots = matrix[:60]
    cells = vectors.squared_distances(matrix, pivots).argmin(axis=1)
    assignments = zip(
        range(3000), cells.tolist(), vectors.distances(matrix, pivots[cells]).tolist()
    )
    df = spark.createDataFrame(list(assignments), "id long, cell int, distance double")
    query_groups, routes = plan_groups(
        df, df, pivots, 5, tile_queries=250, tile_rows=1000
    )
    replica_count = df.join(routes, "cell").filter("distance >= least_distance").count()
    assert (
        query_groups.select("group").distinct().count() >= 10
        and replica_count < 2.5 * 3000
    )


def test_knn_join_handles_edge_case_rows(spark):
    df = make_edge_case_embeddings(spark)
    neighbours = knn_join(df.filter("vec_id IS NULL OR vec_id NOT IN (1, 3)"), df, 10)
    assert collect_sorted_rows(
        neighbours.filter("query_id = 0"), "neighbour_id", "score"
    ) == [
        (1, 0),
        (2, 5),
        (2, 5),
        (3, 1),
    ]
    assert collect_sorted_rows(neighbours.filter("query_id != 0").drop("score")) == [
        (2, 1, 0),
        (2, 2, 1),
        (2, 3, 3),
    ]
    assert knn_join(df.limit(0), df, 3).collect() == []
    assert knn_join(df, df.limit(0), 3).collect() == []


@pytest.mark.parametrize("data", ["sample", "odd"])
def test_top_inner_products_match_reference_sql(spark, sample, tmp_path, data):
    data_dir = sample
    parquet_path = f"{sample}/embeddings.parquet"
    if data == "odd":
        make_edge_case_embeddings(spark).filter("vec_id != 1").write.parquet(
            f"{tmp_path}/embeddings.parquet"
        )
        data_dir = str(tmp_path)
        parquet_path = f"{tmp_path}/embeddings.parquet/*.parquet"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM read_parquet('{parquet_path}')")
    expected = connection.execute(queries.TOP_INNER_PRODUCTS_SQL).fetchall()
    actual = queries.top_inner_products(spark, data_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(actual.collect(), expected)


def test_inverted_index_computes_footrule_distance(spark):
    matrix = make_clustered_vectors(200, 6)
    index = build_index(make_embeddings(spark, matrix), pivot_count=30, prefix=8)
    pivot_ids = nearest_pivots(matrix, index.pivots, 8)
    positions = np.full((200, 30), 8)
    np.put_along_axis(positions, pivot_ids, np.arange(8), axis=1)
    shard = Shard(index.shards.toArrow(), 6, 8)
    assert (
        shard.footrule(pivot_ids[0]) == np.abs(positions - positions[0]).sum(axis=1)
    ).all()


@pytest.mark.parametrize("shape", ["clusters", "even"])
def test_recall_across_multiple_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(1)
    matrix = (
        make_clustered_vectors(12_000, 32)
        if shape == "clusters"
        else rng.normal(size=(12_000, 64))
    )
    df = make_embeddings(spark, matrix)
    neighbours = (
        build_index(df)
        .search(df.filter("vec_id % 100 = 0"), 10, block_queries=50)
        .collect()
    )
    assert recall(neighbours, matrix, range(0, 12_000, 100), 10) >= 0.95
    for query_id, _, neighbour_id, score in neighbours:
        assert score == pytest.approx(
            np.linalg.norm(matrix[query_id] - matrix[neighbour_id]), rel=1e-12
        )


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    matrix = make_clustered_vectors(1500, 8)
    matrix[::3] = matrix[0]
    df = make_embeddings(spark, matrix)
    neighbours = build_index(df, shard_rows=800).search(
        df.filter("vec_id IN (0, 300)"), 4, effort=2
    )
    assert_same_rows(neighbours.collect(), brute_force_knn(matrix, [0, 300], 4))


def test_heavily_duplicated_row_is_balanced_across_shards_and_searchable(spark):
    matrix = make_clustered_vectors(1000, 8)
    df = make_embeddings(spark, matrix)
    duplicates_df = spark.range(500).select(lit(-1), lit(matrix[0].tolist()))
    skewed_df = df.union(duplicates_df)
    query_df = df.filter("vec_id = 0")
    index = build_index(skewed_df, shard_rows=150)
    expected = [(0, rank, -1, 0) for rank in (1, 2, 3)]
    assert index.shards.agg(F.max(size("ids"))).first()[0] < 220
    assert collect_sorted_rows(index.search(query_df, 3)) == expected
    assert (
        collect_sorted_rows(knn_join(query_df, skewed_df, 3, tile_rows=150)) == expected
    )


def test_saved_index_round_trips_and_reports_recall(spark, tmp_path):
    matrix = np.random.default_rng(2).normal(size=(600, 32))
    df = make_embeddings(spark, matrix)
    path = f"{tmp_path}/index"
    query_df = df.filter("vec_id % 30 = 0")
    index = build_index(df, pivot_count=40, prefix=6)
    index.save(path)
    loaded_index = PermutationIndex.load(spark, path)
    neighbours = collect_sorted_rows(index.search(query_df, 5, effort=1))
    assert collect_sorted_rows(loaded_index.search(query_df, 5, effort=1)) == neighbours
    expected = recall(neighbours, matrix, range(0, 600, 30), 5)
    assert expected < 1 and loaded_index.recall(query_df, 5, effort=1) == pytest.approx(
        expected
    )


def test_index_handles_edge_case_rows(spark):
    df = make_edge_case_embeddings(spark)
    index = build_index(df)
    neighbours = index.search(df.filter("vec_id IS NULL OR vec_id != 1"), 10)
    assert collect_sorted_rows(neighbours) == [
        (0, 1, 1, 0),
        (0, 2, 2, 5),
        (0, 3, 2, 5),
        (2, 1, 0, 5),
        (2, 2, 1, 5),
    ]
    higher_dim_query = spark.sql("SELECT 9L AS vec_id, array(1D, 0D, 2D) AS embedding")
    assert collect_sorted_rows(index.search(higher_dim_query, 1)) == [(9, 1, 0, 2)]
    assert index.search(df.limit(0), 3).collect() == []
    assert build_index(df.limit(0)).search(df, 3).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, scale):
    rows = sorted(
        read_table_rows(data_folder(scale), "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    neighbours = queries.approximate_neighbours(spark, data_folder(scale)).collect()
    assert recall(neighbours, matrix, range(0, len(rows), 100), 10) >= 0.95
