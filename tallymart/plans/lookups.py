"""Lookup strategies for enriching reports with dimension columns.

A report declares the lookups it needs, and the marketplace decides where to apply them in the plan.
This allows a customer to be resolved once per order rather than once per item.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallymart.functions.geo import great_circle_km, is_valid_coordinate
from tallymart.functions.text import pad_prefix
from tallymart.plans.dimensions import with_double_coordinates
from tallymart.schema.tables import (
    CUSTOMER,
    GEOGRAPHY,
    POSTAL_PREFIX,
    SELLER,
    Dimension,
)

MemberReader = Callable[[Dimension], DataFrame]

_AREA_COLUMNS = (GEOGRAPHY.natural_key, "latitude", "longitude")


def get_join_key(df: DataFrame, dimension: Dimension) -> str:
    """Return the dimension's surrogate key column if ``df`` has it, otherwise its natural key."""
    surrogate_key = dimension.surrogate_key
    return surrogate_key if surrogate_key in df.columns else dimension.natural_key


@dataclass(frozen=True)
class Lookup(ABC):
    dimension: Dimension

    @abstractmethod
    def attach(self, df: DataFrame, read_members: MemberReader) -> DataFrame:
        """Join dimension columns to ``df``, which must contain the surrogate or natural key."""


@dataclass(frozen=True)
class InnerLookup(Lookup):
    """Inner join all dimension attributes, dropping rows without a known member."""

    def attach(self, df: DataFrame, read_members: MemberReader) -> DataFrame:
        return df.join(read_members(self.dimension), get_join_key(df, self.dimension))


@dataclass(frozen=True)
class LeftLookup(Lookup):
    """Left join all dimension attributes, leaving them null for unmatched rows."""

    def attach(self, df: DataFrame, read_members: MemberReader) -> DataFrame:
        return df.join(
            read_members(self.dimension), get_join_key(df, self.dimension), "left"
        )


@dataclass(frozen=True)
class AttributeLookup(Lookup):
    """Left join a single attribute, using the unknown member's value for unmatched rows."""

    name: str

    def attach(self, df: DataFrame, read_members: MemberReader) -> DataFrame:
        key = get_join_key(df, self.dimension)
        lookup_df = read_members(self.dimension).selectExpr(
            key, self.name, "true AS _known"
        )
        fallback = self.dimension.unknown[self.name]
        value = when(col("_known"), col(self.name)).otherwise(fallback)
        return (
            df.join(lookup_df, key, "left").withColumn(self.name, value).drop("_known")
        )


@dataclass(frozen=True)
class LocationLookup(Lookup):
    """Left join ``<role>_prefix``, ``_latitude`` and ``_longitude`` for geolocated members."""

    role: str

    def attach(self, df: DataFrame, read_members: MemberReader) -> DataFrame:
        key = get_join_key(df, self.dimension)
        aliases = [
            f"{self.role}_{suffix}" for suffix in ("prefix", "latitude", "longitude")
        ]
        locations = (
            get_geolocated_members(self.dimension, read_members)
            .select(key, *_AREA_COLUMNS)
            .toDF(key, *aliases)
        )
        return df.join(locations, key, "left")


ROUTE_LOOKUPS = (
    LocationLookup(SELLER, "origin"),
    LocationLookup(CUSTOMER, "destination"),
)


def route_distance_km() -> Column:
    """Return the distance between the ``ROUTE_LOOKUPS`` endpoints, or null if either is missing."""
    return great_circle_km(
        "origin_latitude",
        "origin_longitude",
        "destination_latitude",
        "destination_longitude",
    )


def get_geolocated_members(
    dimension: Dimension, read_members: MemberReader
) -> DataFrame:
    """Return the known customers or sellers whose postal prefix has valid coordinates."""
    postal_areas = (
        with_double_coordinates(read_members(GEOGRAPHY))
        .filter(is_valid_coordinate())
        .select(*_AREA_COLUMNS)
    )
    members_df = read_members(dimension).withColumn(
        _AREA_COLUMNS[0], pad_prefix(POSTAL_PREFIX[dimension])
    )
    return members_df.join(postal_areas, _AREA_COLUMNS[0])
