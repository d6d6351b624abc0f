"""Exact k-nearest-neighbour join using Voronoi partitioning (Lu et al., VLDB 2012).

Queries and data are assigned to the cell of their nearest pivot. Per-cell statistics give an upper
bound on the distance from each query to its k-th neighbour. Neighbouring query cells are grouped,
and a data row is replicated only to the groups where the triangle inequality cannot prune it. Each
group is scored by matrix multiplication, in tiles whose size is bounded even for skewed cells.

Pruning effectiveness depends on the data. Clustered vectors need little replication. Uniform
high-dimensional vectors are replicated to every group, degrading to a block nested-loop join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    when,
)

from tallymart.llm import vectors
from tallymart.llm.arrays import batch_slices, concat_ranges, run_offsets
from tallymart.llm.tasks import (
    hash_partition_id,
    explode_partition_ids,
    num_partitions,
    ship_library,
)
from tallymart.operators.ranking import top_k
from tallymart.session import materialize

EUCLIDEAN = "euclidean"
INNER_PRODUCT = "inner_product"

# Relative tolerance for bounds and approximate scores, well above floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-6
_SAMPLE_PER_CELL = 16
_KMEANS_ITERATIONS = 5
_ELEMENTS_PER_BATCH = 1 << 20


def knn_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    metric: str = EUCLIDEAN,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    max_cells: int = 512,
    tile_queries: int = 1024,
    tile_rows: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` rows of ``data`` as ``query_id, rank, neighbour_id, score``.

    The score is the Euclidean distance (ascending) or the inner product (descending). Inner
    products of integer vectors are longs, and are exact unless they overflow. Ties are broken by
    lowest id, and rows with the query's own id are excluded. If there are fewer than ``k``
    candidates, all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate data rows are separate candidates; queries are deduplicated
    by id, keeping the minimum vector. Other columns are ignored, and an empty input produces an
    empty result. ``max_cells`` and the tile sizes bound memory use and never change the result.
    """
    if metric not in (EUCLIDEAN, INNER_PRODUCT):
        raise ValueError(f"unknown metric {metric!r}")
    spark = data.sparkSession
    ship_library(spark)
    data = vectors.select_valid_vectors(data, id_col, vector_col)
    queries = vectors.deduplicate_by_id(
        vectors.select_valid_vectors(queries, id_col, vector_col)
    )
    space = _MetricSpace.around(queries, data, metric)
    pair_schema = f"query_id long, neighbour_id long, score {space.score_type}"
    scored_pairs = spark.createDataFrame([], pair_schema)
    if space.rows and space.queries:
        pivots = _choose_pivots(data, space, min(max_cells, math.isqrt(space.rows)))
        assigned_df = _assign_cells(data, space.place, space.width, pivots)
        # Hash on a materialized row id so that even duplicate rows are spread across tiles.
        data = materialize(
            assigned_df.withColumn("serial", monotonically_increasing_id())
        )
        queries = materialize(
            _assign_cells(queries, space.place_queries, space.width, pivots)
        )
        query_groups, data_routes = plan_groups(
            queries, data, pivots, k, tile_queries, tile_rows
        )
        # Safe to broadcast: at most max_cells rows in query_groups and max_cells**2 in data_routes.
        tiled_queries = queries.join(broadcast(query_groups), "cell").select(
            "group",
            hash_partition_id(col("query_parts"), "id").alias("query_part"),
            explode_partition_ids(col("data_parts")).alias("data_part"),
            "id",
            "vector",
        )
        candidates = data.join(broadcast(data_routes), "cell").where(
            "distance >= least_distance"
        )
        tiled_data = candidates.select(
            "group",
            explode_partition_ids(col("query_parts")).alias("query_part"),
            hash_partition_id(col("data_parts"), "serial").alias("data_part"),
            "id",
            "vector",
        )
        tile_keys = ["group", "query_part", "data_part"]
        tiles = tiled_queries.groupBy(*tile_keys).cogroup(
            tiled_data.groupBy(*tile_keys)
        )
        scored_pairs = tiles.applyInArrow(
            lambda left, right: _tile_top_k(left, right, space, k), pair_schema
        )
    score_order = desc("score") if metric == INNER_PRODUCT else asc("score")
    ranked_df = top_k(scored_pairs, k, [score_order, asc("neighbour_id")], ["query_id"])
    return ranked_df.select(
        "query_id", col("position").alias("rank"), "neighbour_id", "score"
    )


def plan_groups(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    tile_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Group query cells and determine which data cells to replicate to each group.

    Input rows have a ``cell`` and a ``distance`` to its pivot. Returns two DataFrames: the
    ``group`` of each query cell, and for each data cell and group the ``least_distance`` from the
    pivot below which rows can be pruned. Both include the group's query and data partition counts.
    """
    query_counts, query_radii = _cell_stats(queries, len(pivots))
    data_counts, data_radii = _cell_stats(data, len(pivots))
    closest = top_k(data.drop("vector"), k + 1, [asc("distance"), asc("id")], ["cell"])
    closest = closest.toPandas().sort_values(["distance", "cell"]).drop_duplicates("id")
    closest_cells = closest["cell"].to_numpy()
    closest_distances = closest["distance"].to_numpy()
    pivot_distances = np.array([vectors.distances(pivots, pivot) for pivot in pivots])

    cells = _nearest_neighbour_order(pivot_distances, np.flatnonzero(query_counts))
    # Use k + 1 rows for the bound because one of them may be the query itself.
    upper_bounds = [
        pivot_distances[cell, closest_cells] + closest_distances for cell in cells
    ]
    kth_bounds = np.array(
        [np.partition(row, k)[k] if len(row) > k else np.inf for row in upper_bounds]
    )
    search_radii = 2 * query_radii[cells] + kth_bounds
    tolerance = _ROUNDING_TOLERANCE * (search_radii + np.abs(pivots).max(initial=0))
    lower_bounds = pivot_distances[cells] - (search_radii + tolerance)[:, None]

    query_groups, data_routes = [], []
    query_offsets = np.cumsum(query_counts[cells]) - query_counts[cells]
    group_offsets = run_offsets(query_offsets // tile_queries)
    for group, members in enumerate(map(slice, group_offsets[:-1], group_offsets[1:])):
        min_distances = lower_bounds[members].min(axis=0)
        candidate_cells = np.flatnonzero(
            (data_counts > 0) & (data_radii >= min_distances)
        )
        num_query_partitions = max(
            1, round(query_counts[cells[members]].sum() / tile_queries)
        )
        tiling = (
            group,
            num_query_partitions,
            num_partitions(data_counts[candidate_cells].sum(), tile_rows),
        )
        query_groups += [(int(cell), *tiling) for cell in cells[members]]
        data_routes += [
            (int(cell), *tiling, float(min_distances[cell])) for cell in candidate_cells
        ]
    schema = "cell int, group int, query_parts int, data_parts int"
    create_df = data.sparkSession.createDataFrame
    return create_df(query_groups, schema), create_df(
        data_routes, f"{schema}, least_distance double"
    )


@dataclass(frozen=True)
class _MetricSpace:
    """Vector statistics and transforms that reduce the metric to a Euclidean distance search."""

    metric: str
    score_type: str
    queries: int
    rows: int
    width: int
    longest: float

    @classmethod
    def around(cls, queries: DataFrame, data: DataFrame, metric: str) -> _MetricSpace:
        combined_df = queries.withColumn("asks", lit(True)).union(
            data.withColumn("asks", lit(False))
        )
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        num_queries, num_rows, width, max_norm = combined_df.agg(
            count_if("asks"),
            count_if(~col("asks")),
            F.max(size("vector")),
            F.max(when(~col("asks"), sqrt(squared_norm))),
        ).first()
        is_integer_score = (
            metric == INNER_PRODUCT
            and dict(combined_df.dtypes)["vector"] == "array<bigint>"
        )
        return cls(
            metric,
            "long" if is_integer_score else "double",
            num_queries,
            num_rows,
            width or 1,
            max_norm,
        )

    def place(self, matrix: np.ndarray) -> np.ndarray:
        """For inner products, append a component that gives all data vectors the same norm."""
        points = matrix.astype(np.float64)
        if self.metric == EUCLIDEAN:
            return points
        extra_component = np.sqrt(
            np.maximum(0, self.longest**2 - vectors.squared_norms(points))
        )
        return np.column_stack([points, extra_component])

    def place_queries(self, matrix: np.ndarray) -> np.ndarray:
        """For inner products, scale queries to the maximum data norm, which preserves rankings."""
        points = matrix.astype(np.float64)
        if self.metric == EUCLIDEAN:
            return points
        norms = np.sqrt(vectors.squared_norms(points))
        scaled = points * (self.longest / np.where(norms > 0, norms, 1))[:, None]
        return np.column_stack([scaled, np.zeros(len(points))])


def _choose_pivots(data: DataFrame, space: _MetricSpace, count: int) -> np.ndarray:
    """Choose pivots by running a few k-means iterations on a bounded sample."""
    sample = space.place(
        vectors.sample_matrix(data, count * _SAMPLE_PER_CELL, space.width)
    )
    pivots = np.random.default_rng(0).permutation(sample)[:count]
    for _ in range(_KMEANS_ITERATIONS):
        cells = vectors.squared_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_cells(
    df: DataFrame, transform, width: int, pivots: np.ndarray
) -> DataFrame:
    """Add each vector's ``cell`` and its ``distance`` to that cell's pivot."""

    @arrow_udf("cell int, distance double")
    def find_nearest_pivot(column: pa.Array) -> pa.Array:
        points = transform(vectors.as_matrix(column, width))
        cells = (
            vectors.squared_distances(points, pivots).argmin(axis=1).astype(np.int32)
        )
        fields = [cells, vectors.distances(points, pivots[cells])]
        return pa.StructArray.from_arrays(fields, ["cell", "distance"])

    return df.withColumn("home", find_nearest_pivot("vector")).select(
        "id", "vector", "home.*"
    )


def _cell_stats(
    assigned_df: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row count and radius of each cell."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    for cell, *stats in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = stats
    return counts, radii


def _nearest_neighbour_order(
    pivot_distances: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Order cells greedily so that each is followed by its nearest unvisited neighbour."""
    tour, unvisited = [cells[0]], cells[1:]
    while len(unvisited):
        nearest = pivot_distances[tour[-1], unvisited].argmin()
        tour.append(unvisited[nearest])
        unvisited = np.delete(unvisited, nearest)
    return np.array(tour)


def _tile_top_k(
    queries: pa.Table, data: pa.Table, space: _MetricSpace, k: int
) -> pa.Table:
    """Return the top ``k`` data rows for each query within one tile."""
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    query_matrix, data_matrix = (
        vectors.as_matrix(table["vector"], space.width) for table in (queries, data)
    )
    score_type = np.int64 if space.score_type == "long" else np.float64
    results = [(query_ids[:0], data_ids[:0], np.zeros(0, score_type))]
    points = data_matrix.astype(np.float64)
    for batch in batch_slices(
        np.full(len(query_matrix) if len(data_matrix) else 0, len(data_matrix)),
        _ELEMENTS_PER_BATCH,
    ):
        non_self_mask = query_ids[batch, None] != data_ids
        query_idx, data_idx = _candidate_pairs(
            query_matrix[batch].astype(np.float64),
            points,
            non_self_mask,
            space.metric,
            k,
        )
        query_idx += batch.start
        scores = np.zeros(len(query_idx), score_type)
        for pair_batch in batch_slices(
            np.full(len(query_idx), space.width), _ELEMENTS_PER_BATCH
        ):
            left = query_matrix[query_idx[pair_batch]]
            right = data_matrix[data_idx[pair_batch]]
            is_distance = space.metric == EUCLIDEAN
            scores[pair_batch] = (
                vectors.distances(left, right) if is_distance else (left * right).sum(1)
            )
        order = np.lexsort(
            (
                data_ids[data_idx],
                scores if space.metric == EUCLIDEAN else -scores,
                query_idx,
            )
        )
        top_idx = order[concat_ranges(0, np.diff(run_offsets(query_idx))) < k]
        results.append(
            (
                query_ids[query_idx[top_idx]],
                data_ids[data_idx[top_idx]],
                scores[top_idx],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "neighbour_id", "score"]
    )


def _candidate_pairs(
    queries: np.ndarray, data: np.ndarray, valid_mask: np.ndarray, metric: str, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of valid top-k candidates from one matrix product, allowing for rounding."""
    costs = (
        vectors.squared_distances(queries, data)
        if metric == EUCLIDEAN
        else -queries @ data.T
    )
    costs[~valid_mask] = np.inf
    kth_idx = min(k, len(data)) - 1
    error_bound = _ROUNDING_TOLERANCE**2 * (
        vectors.squared_norms(queries) + vectors.squared_norms(data).max()
    )
    thresholds = (
        np.partition(costs, kth_idx, axis=1)[:, kth_idx] + error_bound * data.shape[1]
    )
    return np.nonzero(valid_mask & (costs <= thresholds[:, None]))
