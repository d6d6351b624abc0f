"""Zip prefix reports: cleaner city names and coordinates than the dimension's, and nearest sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from tallymart.functions.geo import is_valid_coordinate
from tallymart.functions.text import normalize_text
from tallymart.operators.median import geometric_medians
from tallymart.operators.nearest import find_nearest_sites
from tallymart.plans.dimensions import validate_members, select_valid_members
from tallymart.plans.lookups import get_geolocated_members
from tallymart.plans.marketplace import open_marketplace
from tallymart.schema.tables import CUSTOMER, GEOGRAPHY, SELLER
from tallymart.session import materialize
from tallymart.sources.landing import Landing

ZIP_PREFIX_KEY = GEOGRAPHY.natural_key


def canonical_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent city per zip prefix, ignoring differences in case and accents."""
    spelling_counts = (
        _points(spark, folder)
        .filter("city IS NOT NULL")
        .groupBy(ZIP_PREFIX_KEY, "city")
        .count()
    )
    city_counts = spelling_counts.groupBy(ZIP_PREFIX_KEY, normalize_text("city")).agg(
        F.sum("count").alias("rows"),
        F.min("city").alias("lowest"),
        min_by("city", struct(-col("count"), "city")).alias("usual"),
    )
    return city_counts.groupBy(ZIP_PREFIX_KEY).agg(
        min_by("usual", struct(-col("rows"), "lowest")).alias("city"),
        F.max("rows").alias("city_rows"),
        F.sum("rows").alias("total_rows"),
        count("*").alias("name_count"),
    )


def geography_median_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zip prefix's geometric median, which is more robust to outliers than the mean."""
    points = (
        _points(spark, folder)
        .filter(is_valid_coordinate())
        .select(ZIP_PREFIX_KEY, "latitude", "longitude")
    )
    medians = geometric_medians(points.toDF("group", "x", "y"))
    return medians.toDF(
        ZIP_PREFIX_KEY, "point_count", "latitude", "longitude", "mean_distance"
    )


def nearest_seller_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest seller location for each customer zip prefix, with no distance limit."""
    members = open_marketplace(spark, folder).members
    coord_cols = ["latitude", "longitude"]
    customer_locations = materialize(
        get_geolocated_members(CUSTOMER, members)
        .groupBy(col(ZIP_PREFIX_KEY).alias("place"), *coord_cols)
        .count()
    )
    seller_locations = get_geolocated_members(SELLER, members).select(
        col(ZIP_PREFIX_KEY).alias("site"), *coord_cols
    )
    nearest = customer_locations.join(
        find_nearest_sites(customer_locations, seller_locations), "place", "left"
    ).drop(*coord_cols)
    return nearest.withColumnsRenamed(
        {"place": "customer_prefix", "count": "customer_count", "site": "seller_prefix"}
    )


def _points(spark: SparkSession, folder: str) -> DataFrame:
    """Read the geolocation extract rows that pass the dimension's validation."""
    raw_points = Landing(spark, folder).read(GEOGRAPHY.source.extract)
    return select_valid_members(
        validate_members(raw_points, GEOGRAPHY), GEOGRAPHY.source
    )
