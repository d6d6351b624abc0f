"""Integrity constraints that a relational database would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    shiftright,
    split,
    when,
    xxhash64,
)

from tallymart.operators.joins import join_summary, union_all
from tallymart.session import cached

VIOLATIONS = "violations"


class ConstraintViolation(Exception):
    """Raised when rows violate a constraint. The target table is left unchanged."""


def flag_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``violations``, a comma-separated list of the rules whose condition is true."""
    violated_rules = [when(condition, name) for name, condition in rules.items()]
    return df.withColumn(VIOLATIONS, concat_ws(",", *violated_rules))


def filter_valid_rows(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter(col(VIOLATIONS) == "").drop(VIOLATIONS)


def rejected(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.filter(col(VIOLATIONS) != "")


def explode_violations() -> Column:
    """Return a column that explodes rejected rows into one row per violated ``rule``."""
    return explode(split(VIOLATIONS, ",")).alias("rule")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur more than once, with their ``row_count``."""
    return df.groupBy(*key).agg(count("*").alias("row_count")).filter("row_count > 1")


def may_have_duplicate_keys(df: DataFrame, key: Sequence[str]) -> bool:
    """Check for duplicates by shuffling only key hashes. False guarantees the keys are unique."""
    return not find_duplicate_keys(
        df.select(xxhash64(*key).alias("hash")), ["hash"]
    ).isEmpty()


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate identical rows. ``df`` is read twice, so cache it if it is expensive."""
    return df.distinct() if may_have_duplicate_keys(df, df.columns) else df


def flag_duplicate_keys(flagged_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Flag all otherwise valid rows that share a key, since the correct one cannot be determined.

    Duplicates are rare, so the keys are checked first and full rows are joined only when needed.
    """
    if not may_have_duplicate_keys(filter_valid_rows(flagged_df), key):
        return flagged_df
    duplicate_keys = find_duplicate_keys(filter_valid_rows(flagged_df), key)
    is_duplicate = col("row_count").isNotNull() & (col(VIOLATIONS) == "")
    return (
        join_summary(flagged_df, duplicate_keys, key, "left")
        .withColumn(
            VIOLATIONS, when(is_duplicate, "repeated_key").otherwise(col(VIOLATIONS))
        )
        .drop("row_count")
    )


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` with a few example rows unless ``invalid_df`` is empty."""
    examples = invalid_df.take(3)
    if examples:
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_types(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Require each column to have its declared type, so a write cannot round or truncate it."""
    mismatches = {
        name: dtype for name, dtype in df.dtypes if dtype != expected_types[name]
    }
    if mismatches:
        raise ConstraintViolation(
            f"columns do not have their declared types: {mismatches}"
        )


def require_unique(
    table_df: DataFrame, written_df: DataFrame, columns: Sequence[str]
) -> None:
    """For each of ``columns``, require the values in ``written_df`` to be unique in ``table_df``.

    The rest of the table was validated when it was written, so it is scanned but not aggregated.
    """
    values = union_all(
        table_df.join(written_df.select(name), name, "left_semi").select(
            lit(name).alias("column"), col(name).cast("string").alias("value")
        )
        for name in columns
    )
    require_empty(
        find_duplicate_keys(values, ["column", "value"]), "keys are not unique"
    )


def has_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> bool:
    """Check for orphaned foreign keys. Exact, but much cheaper than :func:`count_orphans`.

    If a parent's keys are contiguous from 1 to its maximum, a range check validates the keys in
    that range. The rest are packed into 64-bit bitmap words, so dense keys produce few groups.
    """
    parent_keys = union_all(
        parent.toDF("key").selectExpr(f"{slot} AS slot", "bigint(key) AS key")
        for slot, parent in enumerate(parents.values())
    )
    with cached(_as_words(parent_keys)) as parent_bitmap:
        positive_count = expr(
            "sum(bit_count(if(word = 0, bits & ~1L, bits))) AS positive"
        )
        key_stats = (
            parent_bitmap.filter("word >= 0")
            .groupBy("slot")
            .agg(F.max("top").alias("top"), positive_count)
        )
        contiguous_max = dict(
            key_stats.filter("top = positive").select("slot", "top").collect()
        )
        keys_to_check = [
            expr(
                f"if({name} BETWEEN 1 AND {contiguous_max.get(slot, 0)}, NULL, bigint({name}))"
            )
            for slot, name in enumerate(parents)
        ]
        child_bitmap = _as_words(
            df.select(posexplode(array(*keys_to_check)).alias("slot", "key"))
        )
        bitmaps = child_bitmap.selectExpr("*", "false AS valid").union(
            parent_bitmap.selectExpr("*", "true")
        )
        missing = expr(
            "bit_or(if(valid, 0L, bits)) & ~bit_or(if(valid, bits, 0L)) AS missing"
        )
        return (
            not bitmaps.groupBy("slot", "word")
            .agg(missing)
            .filter("missing != 0")
            .isEmpty()
        )


def _as_words(keys: DataFrame) -> DataFrame:
    """Pack each ``slot``'s keys into 64-bit bitmap words, with each word's max key in ``top``."""
    words = keys.dropna().groupBy("slot", shiftright("key", 6).alias("word"))
    bits = expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    return words.agg(bits, F.max("key").alias("top"))


def count_orphans(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphaned integer foreign keys in a single pass. Null keys are ignored.

    ``parents`` maps each foreign key column to a single-column DataFrame of valid keys. Returns one
    row per ``key_column`` with ``checked_rows``, ``orphan_rows`` and the distinct count
    ``orphan_keys``.
    """
    keys = array(*[col(name).cast("long") for name in parents])
    key_counts = (
        df.select(posexplode(keys).alias("slot", "key")).groupBy("slot", "key").count()
    )
    parent_keys = union_all(
        parent.toDF("key").selectExpr(
            f"{slot} AS slot", "bigint(key) AS key", "true AS found"
        )
        for slot, parent in enumerate(parents.values())
    )
    joined = key_counts.filter("key IS NOT NULL").join(
        parent_keys, ["slot", "key"], "left"
    )
    # A zero-count row keeps each column in the result even when there are no rows to check.
    zero_counts = df.sparkSession.range(len(parents), numPartitions=1).selectExpr(
        "int(id) AS slot", "0L AS count", "true AS found"
    )
    return (
        joined.drop("key")
        .unionByName(zero_counts)
        .groupBy(lit(list(parents))[col("slot")].alias("key_column"))
        .agg(
            F.sum("count").alias("checked_rows"),
            expr("sum(if(found, 0, count))").alias("orphan_rows"),
            count_if(isnull("found")).alias("orphan_keys"),
        )
    )
