"""Merge changes into stored dimensions while preserving their surrogate keys.

Customers, sellers and products keep no history: a change overwrites the member (SCD type 1).
Geography is append-only: existing members never change (SCD type 0).
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallymart.jobs.dimensions import (
    is_loaded,
    load_dimension,
    dimension_quarantine_table,
    replace_dimension,
)
from tallymart.operators.changes import compare_members, newer_changes
from tallymart.operators.constraints import rejected, require_unique
from tallymart.operators.keys import assign_surrogate_keys, get_max_key, number_rows
from tallymart.plans.dimensions import (
    get_latest_member_changes,
    members,
    validate_changes,
    validate_members,
    with_double_coordinates,
)
from tallymart.schema.tables import (
    CUSTOMER,
    GEOGRAPHY,
    PRODUCT,
    SELLER,
    Dimension,
    Table,
    quarantine_table,
)
from tallymart.session import cached, run_concurrently
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Audit, Warehouse


def change_quarantine_table(dimension: Dimension) -> Table:
    """Return the quarantine table for a dimension's change feed."""
    feed = dimension.feed.extract
    return quarantine_table(f"{dimension.name}_updates", feed.columns, feed.key)


def merge_changes(
    warehouse: Warehouse, dimension: Dimension, changes: DataFrame
) -> None:
    """Upsert each member's latest change, assigning new members keys above the current maximum.

    Each member records its last applied change, so older or duplicate changes have no effect,
    regardless of how the feed is batched. Invalid changes are quarantined. Only the changed
    members are written.
    """
    natural_key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    flagged = validate_changes(changes, dimension)

    def merge(draft: Warehouse) -> None:
        existing = draft.read(dimension, hidden=True)
        latest = get_latest_member_changes(flagged, dimension)
        with cached(
            newer_changes(latest, existing, natural_key, [surrogate_key])
        ) as updates:
            if not updates.count():
                return
            keyed = assign_surrogate_keys(
                updates,
                surrogate_key,
                [natural_key],
                get_max_key(existing, surrogate_key),
            )
            with cached(keyed) as upserts:
                draft.upsert(
                    dimension, upserts, audit=_unique_keys_audit(dimension, upserts)
                )

    def quarantine(draft: Warehouse) -> None:
        draft.append_new(
            change_quarantine_table(dimension), rejected(flagged).distinct()
        )

    with warehouse.draft() as draft:
        run_concurrently(draft.spark, partial(merge, draft), partial(quarantine, draft))


def add_postal_areas(warehouse: Warehouse, points: DataFrame) -> None:
    """Append the postal prefixes in ``points`` that are missing from the geography dimension."""
    flagged = validate_members(points, GEOGRAPHY)
    existing = warehouse.read(GEOGRAPHY)
    surrogate_key = GEOGRAPHY.surrogate_key
    new_members = members(flagged, GEOGRAPHY).join(
        existing, GEOGRAPHY.natural_key, "left_anti"
    )
    with cached(new_members), warehouse.draft() as draft:
        draft.append_new(dimension_quarantine_table(GEOGRAPHY), rejected(flagged))
        if new_members.count():
            keyed = number_rows(
                new_members,
                surrogate_key,
                GEOGRAPHY.key,
                get_max_key(existing, surrogate_key),
            )
            draft.append(GEOGRAPHY, keyed, audit=_unique_keys_audit(GEOGRAPHY, keyed))


def is_measured_since(since: date) -> Column:
    """Return a predicate for points whose ``extract_date`` is on or after ``since``, or null."""
    return coalesce(col("extract_date") >= since, lit(True))


def _unique_keys_audit(dimension: Dimension, written_df: DataFrame) -> Audit:
    keys = [dimension.natural_key, dimension.surrogate_key]
    return lambda table: require_unique(table, written_df, keys)


def _load_and_merge(
    spark: SparkSession, folder: str, target: str | None, dimension: Dimension
) -> DataFrame:
    landing = Landing(spark, folder)
    warehouse = Warehouse.at(spark, target)
    if not is_loaded(warehouse, dimension):
        load_dimension(landing, warehouse, dimension)
    before = warehouse.read(dimension)
    merge_changes(warehouse, dimension, landing.read(dimension.feed.extract))
    after = warehouse.read(dimension)
    return compare_members(
        before, after, dimension.natural_key, dimension.surrogate_key
    )


def scd1_merge_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge customer profile changes and return each member with its change type."""
    return _load_and_merge(spark, folder, target, CUSTOMER)


def scd1_merge_sellers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge seller profile changes and return each member with its change type."""
    return _load_and_merge(spark, folder, target, SELLER)


def scd1_merge_products(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge product catalogue changes and return each member with its change type."""
    return _load_and_merge(spark, folder, target, PRODUCT).drop("category_name_english")


def scd0_merge_geography(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    since: date = date(2018, 1, 1),
) -> DataFrame:
    """Append the postal prefixes first measured on or after ``since`` to those measured earlier."""
    warehouse = Warehouse.at(spark, target)
    points = Landing(spark, folder).read(GEOGRAPHY.source.extract)
    is_recent = is_measured_since(since)
    if not is_loaded(warehouse, GEOGRAPHY):
        replace_dimension(warehouse, GEOGRAPHY, points.filter(~is_recent))
    before = warehouse.read(GEOGRAPHY)
    add_postal_areas(warehouse, points.filter(is_recent))
    after = warehouse.read(GEOGRAPHY)
    compared = compare_members(
        before, after, GEOGRAPHY.natural_key, GEOGRAPHY.surrogate_key
    )
    return with_double_coordinates(compared)
