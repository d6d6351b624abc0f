"""Exact nearest-neighbour search on the globe without a cross join.

Sites are indexed in a hierarchical grid of cubes. For each place, the search descends from the
eight octants and prunes cubes whose bounding box is farther away than a known site. This leaves
only a few candidate cubes per level, regardless of the distance to the nearest site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sqrt,
    struct,
)

from tallymart.functions.geo import great_circle_km, unit_vector
from tallymart.session import materialize

SITES_PER_CUBE = 64

# With 21 bits per axis, the finest cubes are about six metres wide and a cube id fits in 63 bits.
_BITS = 21
_LEVELS = range(1, _BITS + 1, 2)
# Prevents rounding errors from pruning a cube, so ties reach the exact distance comparison.
_EPSILON = 1e-9


def find_nearest_sites(
    places: DataFrame, sites: DataFrame, sites_per_cube: int = SITES_PER_CUBE
) -> DataFrame:
    """Return each ``place`` with its nearest ``site`` and ``distance_km``.

    Ties are broken by the lowest ``site``. Each input has an id column (``place`` or ``site``),
    ``latitude`` and ``longitude``. The result is empty if there are no sites.
    """
    positions = sites.groupBy("latitude", "longitude").agg(F.min("site").alias("site"))
    positions = materialize(positions.withColumns(unit_vector()))
    cube_index = materialize(_build_cube_index(positions))
    max_split_level = (
        cube_index.filter(col("sites") > sites_per_cube).agg(F.max("level")).first()[0]
        or 0
    )
    levels = [level for level in _LEVELS if level - _LEVELS.step <= max_split_level]

    octants = [
        x << 2 * _BITS | y << _BITS | z for x in (0, 1) for y in (0, 1) for z in (0, 1)
    ]
    frontier = places.select("place", "latitude", "longitude").withColumns(
        unit_vector()
    )
    frontier = frontier.withColumn("cube", explode(lit(octants)))
    for level in levels[1:]:
        frontier = _refine_candidate_cubes(
            frontier, cube_index.filter(col("level") == level)
        )

    candidates = positions.select(
        _cube_id(lit(levels[-1])).alias("cube"),
        "site",
        col("latitude").alias("site_latitude"),
        col("longitude").alias("site_longitude"),
    )
    distance = great_circle_km(
        "latitude", "longitude", "site_latitude", "site_longitude"
    )
    best_match = F.min(struct(distance.alias("distance_km"), "site")).alias("best")
    nearest_sites = frontier.join(candidates, "cube").groupBy("place").agg(best_match)
    return nearest_sites.select("place", "best.site", "best.distance_km")


def _cube_id(level: Column) -> Column:
    """Return the id of the cube containing a unit vector, with ``2 ** level`` cubes per axis."""
    grid_size = F.pow(2, level).cast("long")
    x, y, z = (
        least(floor((col(axis) + 1) / 2 * grid_size), grid_size - 1) for axis in "xyz"
    )
    return (x * 2**_BITS + y) * 2**_BITS + z


def _build_cube_index(positions: DataFrame) -> DataFrame:
    """Compute the site count, bounding box and a representative site per level and occupied cube."""
    level = col("level")
    return (
        positions.withColumn("level", explode(lit(list(_LEVELS))))
        .groupBy(
            "level",
            _cube_id(level - _LEVELS.step).alias("cube"),
            _cube_id(level).alias("child"),
        )
        .agg(
            count("*").alias("sites"),
            F.min(struct(*"xyz")).alias("witness"),
            struct(*[F.min(axis).alias(axis) for axis in "xyz"]).alias("low"),
            struct(*[F.max(axis).alias(axis) for axis in "xyz"]).alias("high"),
        )
    )


def _refine_candidate_cubes(frontier: DataFrame, children: DataFrame) -> DataFrame:
    """Replace each place's candidate cubes with the children that may contain its nearest site."""
    box_dist_sq = " + ".join(
        f"pow(greatest(low.{a} - {a}, {a} - high.{a}, 0), 2)" for a in "xyz"
    )
    site_dist_sq = " + ".join(f"pow(witness.{a} - {a}, 2)" for a in "xyz")
    upper_bound = F.min(sqrt(expr(site_dist_sq))).over(Window.partitionBy("place"))
    return (
        frontier.join(children, "cube")
        .withColumn("promising", sqrt(expr(box_dist_sq)) <= upper_bound + _EPSILON)
        .filter("promising")
        .withColumn("cube", col("child"))
        .select(frontier.columns)
    )
