"""Prefix sums, ranks and top-k selection that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, row_number, signum, zeroifnull

from tallymart.operators.joins import join_summary


def add_exclusive_prefix_sums(
    df: DataFrame,
    measures: Mapping[str, Column],
    levels: Sequence[str],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a column per measure with its sum over the preceding rows of the ``within`` group.

    Rows are ordered by ``levels``, from coarse to fine, and then by ``order_by``. The levels split
    each group into buckets, and each window partition covers only one bucket. A bucket's starting
    offset is computed recursively from the bucket totals, one level up.
    """
    partition_columns = [*within, *levels]
    window = Window.partitionBy(*partition_columns).orderBy(*order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    local_sums = df.withColumns(
        {
            name: zeroifnull(F.sum(measure).over(preceding))
            for name, measure in measures.items()
        }
    )
    if not levels:
        return local_sums
    offset_names = {name: f"{name}_offset" for name in measures}
    totals = df.groupBy(*partition_columns).agg(
        *[F.sum(measures[n]).alias(offset_names[n]) for n in measures]
    )
    bucket_measures = {name: col(name) for name in offset_names.values()}
    offsets = add_exclusive_prefix_sums(
        totals, bucket_measures, levels[:-1], levels[-1:], within
    )
    return (
        join_summary(local_sums, offsets, partition_columns, nulls_match=True)
        .withColumns({name: col(name) + col(offset_names[name]) for name in measures})
        .drop(*offset_names.values())
    )


def magnitude_bucket(value: Column) -> Column:
    """Assign values to logarithmic buckets about 0.1% wide, without scanning the data.

    Bucketing preserves order, and all 64-bit values map to fewer than 100,000 buckets.
    """
    return floor(1000 * signum(value) * log1p(F.abs(value)))


def count_rows_below(
    df: DataFrame, value_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """For each distinct value of ``value_col`` in a group, count the rows with a lower value.

    Ties are aggregated before sorting, so a heavily skewed value contributes only one row.
    """
    counts = (
        df.groupBy(*within, value_col)
        .count()
        .withColumn("_band", magnitude_bucket(col(value_col)))
    )
    cumulative = add_exclusive_prefix_sums(
        counts, {output_col: col("count")}, ["_band"], [value_col], within
    )
    return cumulative.select(*within, value_col, output_col)


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], within: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``position``.

    Spark limits each input partition to ``k`` rows per group before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)
