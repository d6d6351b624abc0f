"""Change data capture (CDC) operators for late, duplicate and out-of-order records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from tallymart.operators.joins import prefilter_by_keys


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each key, ordered by ``changed_at`` and then ``update_id``.

    These columns are renamed to ``last_changed_at`` and ``last_update_id``. Using an aggregate
    instead of a window allows partial aggregation of hot keys before the shuffle, and also works
    on streaming DataFrames.
    """
    payload_cols = [
        name for name in changes.columns if name not in (key, "changed_at", "update_id")
    ]
    version_cols = [
        col(name).alias(f"last_{name}") for name in ("changed_at", "update_id")
    ]
    latest = max_by(struct(*payload_cols, *version_cols), struct(*version_cols))
    return changes.groupBy(key).agg(latest.alias("latest")).select(key, "latest.*")


def newer_changes(
    latest_df: DataFrame,
    target_df: DataFrame,
    key: str,
    target_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop stale changes that are not newer than their key's version in ``target_df``.

    Adds ``target_cols`` from the matching target row, or nulls for new keys. The target table is
    prefiltered by the changed keys to avoid shuffling all of it.
    """
    version = struct("last_changed_at", "last_update_id")
    current_df = prefilter_by_keys(target_df, latest_df.select(key))
    joined_df = latest_df.join(
        current_df.select(key, version.alias("_stored"), *target_cols), key, "left"
    )
    is_newer = col("_stored.last_update_id").isNull() | (version > col("_stored"))
    return joined_df.filter(is_newer).drop("_stored")


def differences(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ, with ``is_new`` true if ``new_df`` has more."""
    combined_df = old_df.withColumn("_side", lit(-1)).unionByName(
        new_df.withColumn("_side", lit(1))
    )
    diff_df = (
        combined_df.groupBy(old_df.columns)
        .agg(F.sum("_side").alias("_side"))
        .filter("_side != 0")
    )
    return diff_df.withColumn("is_new", col("_side") > 0).drop("_side")


def compare_members(
    before_df: DataFrame, after_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add the merge action and previous surrogate key to each dimension member in ``after_df``."""
    attributes = struct(
        *[c for c in after_df.columns if c not in (natural_key, surrogate_key)]
    )
    previous_df = before_df.select(
        natural_key,
        attributes.alias("_attributes"),
        col(surrogate_key).alias("previous_sk"),
    )
    action = (
        when(isnull("previous_sk"), "inserted")
        .when(attributes.eqNullSafe(col("_attributes")), "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(previous_df, natural_key, "left")
    return joined_df.select(
        *after_df.columns, action.alias("merge_action"), "previous_sk"
    )
