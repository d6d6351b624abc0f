"""Linear regression model of freight cost per item."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop

from tallymart.plans.lookups import ROUTE_LOOKUPS, InnerLookup, route_distance_km
from tallymart.plans.marketplace import open_marketplace
from tallymart.schema.tables import PRODUCT
from tallymart.sources.literals import literal_rows

TERMS = {
    "distance_km": "distance_km",
    "weight_kg": "product_weight_g / 1000",
    "price": "preco",
}

# Terms whose correlation matrix is this close to singular are treated as linearly dependent.
_RANK_TOLERANCE = 1e-11


def fit_freight_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress freight on distance, weight and price using ordinary least squares.

    A single aggregation over the sales facts computes the means and covariances, and the three
    normal equations are solved on the driver. Coefficients are null if there is no unique solution.
    """
    market = open_marketplace(spark, folder)
    variables = {**TERMS, "freight": "valor_frete"}
    sales = market.sales(InnerLookup(PRODUCT), *ROUTE_LOOKUPS).withColumn(
        "distance_km", route_distance_km()
    )
    train_df = sales.selectExpr(
        *[f"double({sql}) AS {name}" for name, sql in variables.items()]
    )
    covariances = [array(*[covar_pop(a, b) for b in variables]) for a in TERMS]
    summary = train_df.dropna().agg(
        count("*").alias("items"),
        array(*[F.min(name) < F.max(name) for name in TERMS]).alias("varies"),
        array(*map(avg, variables)).alias("means"),
        array(*covariances).alias("covariances"),
    )
    moments = summary.first()
    coefficients = zip(["intercept", *TERMS], _solve_coefficients(moments))
    rows = [(term, coefficient, moments.items) for term, coefficient in coefficients]
    schema = {"term": "string", "coefficient": "double", "item_count": "bigint"}
    return literal_rows(spark, rows, schema)


def _solve_coefficients(moments: Row) -> list[float | None]:
    """Return the intercept and each term's slope, or all None if there is no unique solution."""
    null_coefficients = [None] * (len(TERMS) + 1)
    if not all(moments.varies):
        return null_coefficients
    covariances = np.array(moments.covariances)
    means = np.array(moments.means)
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    correlations = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.matrix_rank(correlations, tol=_RANK_TOLERANCE) < len(TERMS):
        return null_coefficients
    slopes = np.linalg.solve(correlations, cov_xy / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *map(float, slopes)]
