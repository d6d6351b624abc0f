"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

A vector is represented by its nearest pivots, sorted by distance; nearby vectors have similar pivot
orderings. Each pivot has a posting list of the vectors that reference it and its position in each.
A query reads the posting lists of its own pivots, ranks the vectors by Spearman's footrule, and
reranks the top candidates by exact distance.

The index is sharded by id, with separate posting lists per shard. Even under heavy skew, such as a
third of all rows sharing one vector, no posting list is longer than its shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asc,
    col,
    count,
    exists,
    inline,
    size,
    zeroifnull,
)

from tallymart.llm import vectors
from tallymart.llm.arrays import (
    to_list_array,
    batch_slices,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    combine_chunks,
)
from tallymart.llm.model_files import load_arrays, save_arrays
from tallymart.llm.tasks import (
    hash_partition_id,
    with_round_robin_partition,
    explode_partition_ids,
    num_partitions,
    ship_library,
)
from tallymart.llm.voronoi_knn import EUCLIDEAN, knn_join
from tallymart.operators.ranking import top_k
from tallymart.session import materialize

_SHARD_SCHEMA = (
    "shard int, ids array<long>, vectors array<{vector}>, "
    "file_offsets array<long>, postings array<int>"
)
_PAIR_SCHEMA = "query_id long, neighbour_id long, score double"
_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a DataFrame with one row per shard, holding its vectors and posting lists."""

    pivots: np.ndarray
    prefix: int
    shard_count: int
    shards: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector_col: str = "embedding",
        effort: int = 24,
        block_queries: int = 4096,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id, rank, neighbour_id, score``. The score is the exact Euclidean distance,
        with ties broken by lower id. Rows with the query's own id are excluded. If there are fewer
        than ``k`` candidates, all are returned.

        Each shard reranks its top ``effort * k`` candidates, then keeps doubling that number until
        its top ``k`` stops improving. Higher ``effort`` gives higher recall.

        Queries are filtered like the rows in :func:`build_index` and deduplicated by id, keeping
        the minimum vector. An empty index or query set returns no rows.
        """
        ship_library(queries.sparkSession)
        queries = vectors.deduplicate_by_id(
            _select_searchable_vectors(queries, key, vector_col)
        )
        num_queries, max_dim = queries.agg(count("*"), F.max(size("vector"))).first()
        num_blocks = num_partitions(num_queries, block_queries)
        prefix = self.prefix
        pad_width = max(0, (max_dim or 0) - self.pivots.shape[1])
        pivots = np.pad(self.pivots, [(0, 0), (0, pad_width)])

        @arrow_udf("array<int>")
        def compute_permutation(column: pa.Array) -> pa.Array:
            pivot_ids = nearest_pivots(
                vectors.as_matrix(column, pivots.shape[1]), pivots, prefix
            )
            return to_list_array(
                pivot_ids.ravel(), np.arange(len(pivot_ids) + 1) * prefix
            )

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            return Shard(shard, pivots.shape[1], prefix).search(
                query_block, k, effort * k
            )

        replicated_queries_df = queries.withColumns(
            {
                "pivots": compute_permutation("vector"),
                "block": hash_partition_id(num_blocks, "id"),
            }
        ).withColumn("shard", explode_partition_ids(self.shard_count))
        replicated_shards_df = self.shards.withColumn(
            "block", explode_partition_ids(num_blocks)
        )
        cogrouped = replicated_queries_df.groupBy("shard", "block").cogroup(
            replicated_shards_df.groupBy("shard", "block")
        )
        candidates_df = cogrouped.applyInArrow(search_shard, _PAIR_SCHEMA)
        ranked_df = top_k(
            candidates_df, k, [asc("score"), asc("neighbour_id")], ["query_id"]
        )
        return ranked_df.select(
            "query_id", col("position").alias("rank"), "neighbour_id", "score"
        )

    def recall(
        self,
        queries: DataFrame,
        k: int,
        key: str = "vec_id",
        vector_col: str = "embedding",
        **options,
    ) -> float:
        """Return the fraction of the exact ``k`` nearest neighbours that :meth:`search` finds.

        ``options`` are passed to :meth:`search`, so this can be used to tune ``effort``. Recall
        is 1 if there are no exact neighbours.
        """
        queries = _select_searchable_vectors(queries, key, vector_col)
        pair_cols = ["query_id", "neighbour_id"]
        indexed_df = self.shards.select(inline(arrays_zip("ids", "vectors"))).toDF(
            "id", "vector"
        )
        exact_df = materialize(
            knn_join(queries, indexed_df, k, EUCLIDEAN, "id", "vector").select(
                pair_cols
            )
        )
        approx_df = self.search(queries, k, "id", "vector", **options).select(pair_cols)
        return 1 - exact_df.exceptAll(approx_df).count() / max(exact_df.count(), 1)

    def save(self, path: str) -> None:
        """Write the index to a new directory for reuse across Spark applications."""
        self.shards.write.parquet(f"{path}/shards")
        metadata = {"prefix": self.prefix, "shard_count": self.shard_count}
        save_arrays(self.shards.sparkSession, path, pivots=self.pivots, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PermutationIndex:
        arrays = load_arrays(spark, path)
        shards_df = spark.read.parquet(f"{path}/shards")
        return cls(
            arrays["pivots"],
            int(arrays["prefix"]),
            int(arrays["shard_count"]),
            shards_df,
        )


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector_col: str = "embedding",
    pivot_count: int = 2048,
    prefix: int = 128,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index every row under the ``prefix`` nearest of ``pivot_count`` sampled pivots.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Duplicate rows are indexed separately. Other columns are
    ignored, and empty input produces an empty index.
    """
    ship_library(df.sparkSession)
    valid_df = _select_searchable_vectors(df, key, vector_col)
    id_counts_df = valid_df.groupBy("id", size("vector").alias("width")).count()
    agg_exprs = F.sum("count"), F.max("count"), F.max("width")
    num_rows, max_rows_per_id, dim = id_counts_df.agg(
        *map(zeroifnull, agg_exprs)
    ).first()
    pivots = vectors.sample_matrix(valid_df, pivot_count, dim or 1)
    prefix, shard_count = min(prefix, len(pivots)), num_partitions(num_rows, shard_rows)

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        points = vectors.as_matrix(table["vector"], dim)
        pivot_ids = nearest_pivots(points, pivots, prefix).ravel()
        columns = {
            "ids": table["id"].chunk(0),
            "vectors": table["vector"].chunk(0),
            "file_offsets": lengths_to_offsets(
                np.bincount(pivot_ids, minlength=len(pivots))
            ),
            # Each posting is encoded as row index * prefix + the pivot's position in that row.
            "postings": stable_argsort(pivot_ids).astype(np.int32),
        }
        list_columns = {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
        return pa.table({"shard": table["shard"][:1], **list_columns})

    if max_rows_per_id > shard_rows:
        sharded_df = with_round_robin_partition(valid_df, "shard", shard_count)
    else:
        sharded_df = valid_df.withColumn(
            "shard", hash_partition_id(shard_count, "id", "vector")
        )
    index_df = sharded_df.groupBy("shard").applyInArrow(
        build_shard, _SHARD_SCHEMA.format(**dict(valid_df.dtypes))
    )
    return PermutationIndex(pivots, prefix, shard_count, materialize(index_df))


def nearest_pivots(points: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """Return the indices of each point's ``prefix`` nearest pivots, nearest first."""
    pivot_ids = np.zeros((len(points), prefix), np.int32)
    for batch in batch_slices(
        np.full(len(points) if prefix else 0, len(pivots)), _DISTANCES_PER_BATCH
    ):
        squared_distances = vectors.squared_distances(points[batch], pivots)
        unsorted_ids = np.argpartition(squared_distances, prefix - 1, axis=1)[
            :, :prefix
        ]
        order = np.take_along_axis(squared_distances, unsorted_ids, axis=1).argsort(
            axis=1
        )
        pivot_ids[batch] = np.take_along_axis(unsorted_ids, order, axis=1)
    return pivot_ids


class Shard:
    """An index shard deserialized from its row for searching. An empty shard has no row."""

    def __init__(self, row: pa.Table, dim: int, prefix: int):
        self._width, self._prefix = dim, prefix
        self._points = vectors.as_matrix(combine_chunks(row["vectors"]).flatten(), dim)
        self._ids, self._offsets, postings = (
            combine_chunks(row[name]).flatten().to_numpy()
            for name in ("ids", "file_offsets", "postings")
        )
        self._rows, self._positions = np.divmod(postings, prefix)

    def search(self, queries: pa.Table, k: int, min_candidates: int) -> pa.Table:
        results = [(self._ids[:0], self._ids[:0], np.zeros(0))]
        points = vectors.as_matrix(queries["vector"], self._width)
        permutations = vectors.as_matrix(queries["pivots"], self._prefix)
        query_ids = queries["id"].to_numpy() if len(self._ids) else []
        for query_id, point, permutation in zip(query_ids, points, permutations):
            # Rows are sorted by id, so among identical vectors the lowest ids are scored first.
            ranking = stable_argsort(self.footrule(permutation))
            indices, distances = self._rerank(
                point, ranking[self._ids[ranking] != query_id], k, min_candidates
            )
            results.append(
                (np.full(len(indices), query_id), self._ids[indices], distances)
            )
        columns = list(map(np.concatenate, zip(*results)))
        return pa.table(columns, ["query_id", "neighbour_id", "score"])

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance (sum of absolute position differences).

        A pivot missing from a list is assigned the position just past the end of the prefix.
        """
        starts = self._offsets[permutation]
        lengths = self._offsets[permutation + 1] - starts
        postings = concat_ranges(starts, lengths)
        max_positions = np.maximum(
            self._positions[postings], np.repeat(np.arange(self._prefix), lengths)
        )
        overlap_scores = np.bincount(
            self._rows[postings], 2 * (self._prefix - max_positions), len(self._ids)
        )
        return self._prefix * (self._prefix + 1) - overlap_scores.astype(np.int64)

    def _rerank(
        self, point: np.ndarray, ranking: np.ndarray, k: int, min_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = ranking[:0]
        distances = np.zeros(0)
        num_scored = 0
        while num_scored < len(ranking):
            candidates = ranking[num_scored : max(min_candidates, 2 * num_scored)]
            num_scored = num_scored + len(candidates)
            num_previous = len(indices)
            indices = np.concatenate([indices, candidates])
            distances = np.concatenate(
                [distances, vectors.distances(self._points[candidates], point)]
            )
            top_positions = np.lexsort((indices, distances))[:k]
            indices = indices[top_positions]
            distances = distances[top_positions]
            if (top_positions < num_previous).all():
                break
        return indices, distances


def _select_searchable_vectors(df: DataFrame, key: str, vector_col: str) -> DataFrame:
    valid_df = vectors.select_valid_vectors(df, key, vector_col).filter(
        exists("vector", lambda x: x != 0)
    )
    is_float32 = df.select(vector_col).dtypes[0][1] == "array<float>"
    storage_type = "array<float>" if is_float32 else "array<double>"
    return valid_df.withColumn("vector", col("vector").cast(storage_type))
