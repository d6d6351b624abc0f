"""Join helpers that handle skewed keys and avoid shuffling large tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

# Bloom filter size in 64-bit words. False positive rate: about 3% at 2M keys, 60% at 10M.
SIEVE_WORDS = 2**18
# A lookup table of this many narrow rows, such as an id and its keys, takes roughly 150 MB.
MAX_BROADCAST_ROWS = 1_000_000


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to ``summary_df``, an aggregate with one row per join key.

    This replaces a window partitioned by the key, which would send all rows of a hot key to one
    task. Adaptive query execution can split a skewed join partition, but only if both sides read
    directly from a shuffle. An aggregate on the same key does not, as it is already partitioned.
    Adding the key's hash to the join condition forces a new shuffle on both sides.
    """
    summary_keys = [f"_summary_{name}" for name in on]
    key_conditions = [
        col(left).eqNullSafe(col(right)) if nulls_match else col(left) == col(right)
        for left, right in zip(on, summary_keys)
    ]
    # Equal values only produce the same hash if they have the same type.
    cast_keys = [
        col(right).cast(df.schema[left].dataType)
        for left, right in zip(on, summary_keys)
    ]
    hash_condition = xxhash64(*on) == xxhash64(*cast_keys)
    renamed = summary_df.withColumnsRenamed(dict(zip(on, summary_keys)))
    return df.join(renamed, [hash_condition, *key_conditions], how).drop(*summary_keys)


def drop_existing_keys(
    df: DataFrame, table_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop rows whose key exists in the much larger ``table_df``, using null-safe equality.

    An anti join cannot broadcast its left side. Semi-joining the table to ``df`` first does allow
    a broadcast, so for a small batch the table is scanned without being shuffled.
    """
    table_columns = [f"_stored_{name}" for name in key]
    key_conditions = [
        col(left).eqNullSafe(col(right)) for left, right in zip(key, table_columns)
    ]
    existing_keys = (
        table_df.select(*key).toDF(*table_columns).join(df, key_conditions, "left_semi")
    )
    return df.join(existing_keys, key_conditions, "left_anti")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, passing: bool = True
) -> DataFrame:
    """Keep all rows that match ``keys_df`` on its columns, plus some false positives.

    A semi join shuffles all of ``df`` once there are too many keys to broadcast. This broadcasts a
    bounded-size Bloom filter instead, so the subsequent exact join shuffles only the rows that
    pass. Rows with equal keys get the same result. ``passing=False`` returns the complement.
    """
    dtypes = dict(df.dtypes)
    keys_sql = ", ".join(f"cast({name} AS {dtypes[name]})" for name in keys_df.columns)
    word_sql = f"(xxhash64({keys_sql}) & {SIEVE_WORDS - 1})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({keys_sql}), {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_filter = keys_df.groupBy(expr(word_sql).alias("_word")).agg(
        expr(f"bit_or({mask_sql}) AS _bits")
    )
    might_contain = expr(f"{word_sql} = _word AND (({mask_sql}) & ~_bits) = 0")
    return df.join(
        broadcast(bloom_filter), might_contain, "left_semi" if passing else "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)
