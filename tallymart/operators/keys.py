"""Surrogate key generation."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    row_number,
    shiftleft,
    shiftright,
)

_BUCKETS_PER_TASK = 256
_MAX_BUCKET_BITS = 16
_MIN_ROWS_PER_TASK = 10_000
# Each task sorts once to number its rows and again to write them. Both sorts should fit in memory.
_MAX_ROWS_PER_TASK = 750_000


def number_rows(
    rows: DataFrame,
    name: str,
    key: Sequence[str],
    after: int = 0,
    lead: Column | None = None,
    count: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers from ``after + 1``, ordered by the MD5 hash of ``key``.

    The digest's leading bits bucket the rows evenly, regardless of the key distribution. Bucket
    sizes determine each bucket's starting offset and are used to balance the buckets across tasks.
    Numbering depends only on the keys, so it is deterministic across retries, reruns and clusters.

    ``lead`` is a low-cardinality integer, such as a month, used as the leading sort key so that
    each task holds few of its values. ``rows`` is read twice, or three times if ``count`` is not
    provided, so cache it if it is expensive.
    """
    count = rows.count() if count is None else count
    num_tasks = _task_count(rows.sparkSession, count)
    bucket_bits = min(_MAX_BUCKET_BITS, (_BUCKETS_PER_TASK * num_tasks).bit_length())
    digest_sql = (
        f"bigint(conv(substr(md5(concat_ws('/', {', '.join(key)})), 1, 15), 16, 10))"
    )
    bucket = shiftright("_digest", 60 - bucket_bits)
    if lead is not None:
        bucket += shiftleft(lead.cast("long"), bucket_bits)
    bucketed = rows.withColumn("_digest", expr(digest_sql)).withColumn(
        "_bucket", bucket
    )

    # The global window and the broadcast handle at most 2 ** _MAX_BUCKET_BITS rows per lead value.
    sizes = bucketed.groupBy("_bucket").count()
    offsets = sizes.selectExpr(
        "_bucket", "sum(count) OVER (ORDER BY _bucket) - count AS _offset"
    )
    bucket_tasks = offsets.selectExpr(
        "*", f"int(_offset div {count // num_tasks + 1}) AS _task"
    )

    bucket_window = Window.partitionBy("_bucket", "_task").orderBy("_digest", *key)
    return (
        bucketed.join(broadcast(bucket_tasks), "_bucket", "left")
        .repartitionById(num_tasks, "_task")
        .withColumn(name, col("_offset") + row_number().over(bucket_window) + after)
        .drop("_digest", "_bucket", "_offset", "_task")
    )


def _task_count(spark: SparkSession, count: int) -> int:
    """Return the fewest tasks, in full waves, for ``count`` rows. Spark will not coalesce them."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wave_size = min(
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
        count // _MIN_ROWS_PER_TASK + 1,
    )
    return wave_size * max(1, ceil(count / (wave_size * _MAX_ROWS_PER_TASK)))


def assign_surrogate_keys(
    rows: DataFrame, name: str, key: Sequence[str], after: int
) -> DataFrame:
    """Fill nulls in column ``name`` with new keys from ``after + 1``, preserving existing keys."""
    new_rows = number_rows(rows.filter(isnull(name)), name, key, after)
    return rows.filter(isnotnull(name)).unionByName(new_rows)


def get_max_key(rows: DataFrame, name: str) -> int:
    """Return the maximum key in column ``name``, or 0 if there are no positive keys."""
    return max(rows.agg(F.max(name)).first()[0] or 0, 0)
