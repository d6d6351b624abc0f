"""Shared helpers for distributing work to Python tasks."""

from __future__ import annotations

import io
import math
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

import tallymart
from tallymart.session import materialize, scratch_path
from tallymart.sources.files import Folder

_ARCHIVE = "tallymart-modules.zip"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not the executors have it installed."""
    package_dir = Path(tallymart.__file__).parent
    already_shipped = any(
        name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
    )
    # A package that is not a directory was loaded from an archive, which Spark already distributes.
    if already_shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, scratch_path(spark, "modules")).absolute()
    folder.write_bytes(_ARCHIVE, buffer.getvalue())
    folder.remove_on_exit()
    spark.sparkContext.addPyFile((folder / _ARCHIVE).path)


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def num_partitions(total_size: float, max_partition_size: float) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, math.ceil(total_size / max_partition_size))


def hash_partition_id(count: Column | int, *keys: Column | str) -> Column:
    """Hash rows evenly to partition ids 0 to ``count - 1``, deterministically across retries."""
    return pmod(xxhash64(*keys), lit(count)).cast("int")


def with_round_robin_partition(df: DataFrame, col_name: str, count: int) -> DataFrame:
    """Add a partition id column. Unlike :func:`hash_partition_id`, this also spreads duplicates.

    A retried task may generate different row ids, so the result is materialized.
    """
    return materialize(
        df.withColumn(col_name, hash_partition_id(count, monotonically_increasing_id()))
    )


def explode_partition_ids(count: Column | int) -> Column:
    """Replicate a row once for each partition id from 0 to ``count - 1``."""
    return explode(sequence(lit(0), lit(count).cast("int") - 1))
