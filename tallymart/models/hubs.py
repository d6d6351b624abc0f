"""Delivery hub placement using demand-weighted k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, struct

from tallymart.plans.lookups import LocationLookup
from tallymart.plans.marketplace import open_marketplace
from tallymart.schema.tables import CUSTOMER
from tallymart.session import materialize

POSITION = ("latitude", "longitude")

# A hub has converged once it is within this many degrees of its region's centroid.
CONVERGENCE_TOLERANCE = 0.001
MAX_MOVES = 500

# K-means seeding depends on partitioning, so the count is fixed. It is ample for postal prefixes.
_SEED_PARTITIONS = 4

Point = tuple[float, float]


def delivery_hub_placement(
    spark: SparkSession, folder: str, hubs: int = 8
) -> DataFrame:
    """Cluster customer postal prefixes into regions with k-means, weighted by item count.

    Each prefix is assigned to its nearest hub, and each hub is its region's weighted centroid.
    Hubs are numbered from south to north, and the result is deterministic.
    """
    sales = open_marketplace(spark, folder).sales(LocationLookup(CUSTOMER, "home"))
    prefix_counts = (
        sales.groupBy("home_prefix", "home_latitude", "home_longitude").count().dropna()
    )
    demand = materialize(prefix_counts.toDF("zip_code_prefix", *POSITION, "item_count"))
    count = min(hubs, demand.select(*POSITION).distinct().count())
    centres = _refine_centres(demand, _fit_centres(demand, count), count)
    return _assign_nearest_centre(demand, centres).drop("distance")


def _fit_centres(demand: DataFrame, count: int) -> list[Point]:
    if count < 2:
        return [(0.0, 0.0)]
    points = (
        demand.groupBy(*POSITION)
        .agg(F.sum("item_count").alias("item_count"))
        .repartition(_SEED_PARTITIONS, *POSITION)
        .sortWithinPartitions(*POSITION)
        .withColumn("features", array_to_vector(array(*POSITION)))
    )
    kmeans = KMeans(
        k=count,
        weightCol="item_count",
        seed=0,
        maxIter=500,
        tol=CONVERGENCE_TOLERANCE / 10,
    )
    model = kmeans.fit(points)
    # Round for reproducibility, since distributed floating-point sums vary slightly between runs.
    return [
        (round(float(lat), 6), round(float(lng), 6))
        for lat, lng in model.clusterCenters()
    ]


def _refine_centres(demand: DataFrame, centres: list[Point], count: int) -> list[Point]:
    """Iterate to convergence, since the initial fit may stop early or leave a cluster empty."""
    for _ in range(count + MAX_MOVES):
        centres = sorted(set(centres))
        assigned_df = _assign_nearest_centre(demand, centres)
        weighted_coords = [
            col(axis).cast("decimal(13,10)") * col("item_count") for axis in POSITION
        ]
        means = [
            (F.sum(value) / F.sum("item_count")).cast("double")
            for value in weighted_coords
        ]
        centroids = assigned_df.groupBy("hub_id").agg(*means).collect()
        updates = {centres[hub_id - 1]: (lat, lng) for hub_id, lat, lng in centroids}
        if len(updates) == count and all(
            math.dist(*update) <= CONVERGENCE_TOLERANCE for update in updates.items()
        ):
            return centres
        centres = list(updates.values())
        if len(centres) < count:
            farthest_expr = F.max(struct("distance", *POSITION))
            farthest = (
                _assign_nearest_centre(demand, centres).agg(farthest_expr).first()[0]
            )
            centres.append((farthest.latitude, farthest.longitude))
    raise ArithmeticError(f"the hubs have not settled after {MAX_MOVES} moves")


def _assign_nearest_centre(demand: DataFrame, centres: list[Point]) -> DataFrame:
    candidates_sql = ", ".join(
        f"struct(hypot(latitude - {lat!r}D, longitude - {lng!r}D) AS distance, {hub_id} AS hub_id,"
        f" {lat!r}D AS hub_latitude, {lng!r}D AS hub_longitude)"
        for hub_id, (lat, lng) in enumerate(centres, start=1)
    )
    assigned_df = demand.withColumn(
        "nearest", expr(f"array_min(array({candidates_sql}))")
    )
    return assigned_df.select(*demand.columns, "nearest.*")
