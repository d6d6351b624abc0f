"""Per-group geometric medians, computed to a guaranteed tolerance.

A group's points are never collected into one task. Spark aggregates them into the cell centroids of
a polar grid centred on an initial estimate. The grid is fine near the estimate and coarse far from
it, and only this bounded-size summary is passed to the solver. Replacing points with their centroid
cannot increase their mean distance to any location, so the summary also gives a lower bound on the
true optimum. A group has converged when its actual mean distance is within the tolerance of that
bound. The remaining groups run another pass on a finer grid around the updated estimate.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    collect_list,
    count,
    flatten,
    floor,
    hypot,
    log,
    pandas_udf,
    percentile_approx,
)

from tallymart.operators.joins import union_all
from tallymart.session import materialize

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECTORS = 256
# Maximum grid resolution, which bounds the size of each group's summary.
MAX_SECTORS = 2048
MAX_PASSES = 16
# Absolute tolerance: smaller differences are below the precision of the coordinates.
_RESOLUTION = 1e-12
# Groups that need more iterations, or stall on rounding, resume from their new estimate next pass.
_STEPS_PER_PASS = 5000


def geometric_medians(
    points: DataFrame, tolerance: float = 1e-3, sectors: int = SECTORS
) -> DataFrame:
    """For each ``group``, find the position minimizing the mean distance to its ``(x, y)`` points.

    Returns ``group``, ``point_count``, ``median_x``, ``median_y`` and ``mean_distance``, which is
    within the relative ``tolerance`` of the optimum. Raises ``ArithmeticError`` if that cannot be
    verified for every group within ``MAX_PASSES`` passes.
    """
    axis_medians = [
        percentile_approx(axis, 0.5, 100).alias(f"median_{axis}") for axis in "xy"
    ]
    estimates = materialize(points.groupBy("group").agg(*axis_medians))
    is_converged = col("mean_distance") <= col("bound") * (1 + tolerance) + _RESOLUTION
    results = []
    while not results or not estimates.isEmpty():
        if len(results) == MAX_PASSES:
            raise ArithmeticError(
                f"some medians are not proven after {MAX_PASSES} passes"
            )
        active_points = points.join(estimates, "group")
        solutions = materialize(_solve_summaries(active_points, sectors, tolerance / 4))
        distance = hypot(col("x") - col("median_x"), col("y") - col("median_y"))
        evaluated = materialize(
            points.join(solutions, "group")
            .groupBy(solutions.columns)
            .agg(count("*").alias("point_count"), avg(distance).alias("mean_distance"))
        )
        results.append(evaluated.where(is_converged))
        estimates = evaluated.where(~is_converged).select(estimates.columns)
        sectors = min(2 * sectors, MAX_SECTORS)
    return union_all(results).select(
        "group", "point_count", "median_x", "median_y", "mean_distance"
    )


def _solve_summaries(points: DataFrame, sectors: int, tolerance: float) -> DataFrame:
    """Update each group's estimate to its grid summary's median and add the lower ``bound``."""
    group_columns = ["group", "median_x", "median_y"]
    dx = col("x") - col("median_x")
    dy = col("y") - col("median_y")
    sector = floor(atan2(dy, dx) * sectors / math.tau)
    ring = floor(log(hypot(dx, dy)) * sectors / 16)
    cells = points.groupBy(*group_columns, sector, ring).agg(
        array(avg(dx), avg(dy), count("*").cast("double")).alias("cell")
    )
    summaries = cells.groupBy(*group_columns).agg(
        flatten(collect_list("cell")).alias("cells")
    )

    @pandas_udf("dx double, dy double, bound double")
    def solve(batch: pd.Series) -> pd.DataFrame:
        x, y, weights = np.concatenate(batch.to_numpy()).reshape(-1, 3).T
        group_sizes = batch.map(len).to_numpy() // 3
        medians, bounds = weighted_medians(x + 1j * y, weights, group_sizes, tolerance)
        return pd.DataFrame({"dx": medians.real, "dy": medians.imag, "bound": bounds})

    return summaries.withColumn("step", solve("cells")).selectExpr(
        "group",
        "median_x + step.dx AS median_x",
        "median_y + step.dy AS median_y",
        "step.bound",
    )


def weighted_medians(
    points: np.ndarray, weights: np.ndarray, group_sizes: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute weighted geometric medians of complex ``points`` stored contiguously by group.

    Uses Weiszfeld's algorithm with the nearest point's term kept exact, so it can converge on an
    input point. Returns the medians and dual lower bounds on their mean distances.
    """
    medians = np.zeros(len(group_sizes), complex)
    bounds = np.zeros(len(group_sizes))
    active = np.arange(len(group_sizes))
    weights = weights / np.repeat(
        np.add.reduceat(weights, np.cumsum(group_sizes) - group_sizes), group_sizes
    )
    for _ in range(_STEPS_PER_PASS):
        starts = np.cumsum(group_sizes) - group_sizes
        offsets = points - np.repeat(medians[active], group_sizes)
        distances = np.abs(offsets)
        min_distances = np.minimum.reduceat(distances, starts)
        min_indices = np.flatnonzero(distances == np.repeat(min_distances, group_sizes))
        nearest = min_indices[np.searchsorted(min_indices, starts)]
        coeffs = weights / np.maximum(distances, 1e-150)
        coeffs[nearest] = 0
        neg_gradient = np.add.reduceat(coeffs * offsets, starts)
        coeff_sum = np.add.reduceat(coeffs, starts)

        # The nearest point's dual term cancels the other points' gradient, up to its own weight.
        nearest_weight = weights[nearest]
        nearest_dual = (
            -neg_gradient
            * nearest_weight
            / np.maximum(np.abs(neg_gradient), nearest_weight)
        )
        mean_distances = np.add.reduceat(weights * distances, starts)
        dual_value = (
            mean_distances
            - nearest_weight * distances[nearest]
            + (nearest_dual.conj() * offsets[nearest]).real
        )
        correction = (
            (neg_gradient + nearest_dual).conj()
            * np.add.reduceat(weights * offsets, starts)
        ).real
        bounds[active] = (dual_value - correction) / (
            1 + np.abs(neg_gradient + nearest_dual)
        )
        unconverged = (
            mean_distances > bounds[active] * (1 + tolerance) + _RESOLUTION / 4
        )

        direction = neg_gradient - coeff_sum * offsets[nearest]
        step = (
            direction
            * (1 - nearest_weight / np.maximum(np.abs(direction), nearest_weight))
            / np.maximum(coeff_sum, 1e-150)
        )
        medians[active[unconverged]] = (points[nearest] + step)[unconverged]
        point_mask = np.repeat(unconverged, group_sizes)
        points = points[point_mask]
        weights = weights[point_mask]
        group_sizes = group_sizes[unconverged]
        active = active[unconverged]
        if not len(active):
            break
    return medians, bounds
