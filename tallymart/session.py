"""Spark session configuration and shared scratch storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.files import Folder

# A best-selling product or a reseller can account for a third of all rows. Spark's default
# thresholds miss this skew on a small cluster, and AQE never splits a skewed partition if the next
# step could reuse the join's partitioning. Applied to every session that uses the library.
DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

# Additional defaults for any session that opens a warehouse.
WAREHOUSE_DEFAULTS = {
    # Use a shuffled hash join to avoid two sorts when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A small cached batch should not keep a partition count sized for the full fact table.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached data is mostly IDs, so compression doubles the caching time and saves little space.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# The remaining settings apply only to sessions created by the library.
TUNING = {
    **WAREHOUSE_DEFAULTS,
    # One load generates more classes than the default codegen cache holds, which would force
    # recompilation for every later job or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Folders that only this library reads do not need a _SUCCESS marker.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Spark's default codec cannot compress IDs, and higher zstd levels cost time for no gain.
ID_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def new_session() -> SparkSession.Builder:
    """Return a configured session builder. ``spark-submit`` sets the master and resources."""
    return SparkSession.builder.appName("tallymart").config(map=TUNING)


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str] = DEFAULTS) -> None:
    """Apply ``defaults`` without overriding values already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallymart-"))
        base_dir = spark.sparkContext.getCheckpointDir()
    return f"{base_dir.rstrip('/')}/{prefix}_{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    The copy truncates the lineage, survives executor loss and gives the planner accurate size
    statistics. It is deleted when the application exits.
    """
    folder = Folder(rows.sparkSession, scratch_path(rows.sparkSession, "intermediate"))
    materialized_df = _write_and_read_back(folder, rows)
    folder.remove_on_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the ``with`` block exits."""
    folder = Folder(rows.sparkSession, scratch_path(rows.sparkSession, "intermediate"))
    try:
        yield _write_and_read_back(folder, rows, **ID_COMPRESSION)
    finally:
        folder.remove()


def _write_and_read_back(folder: Folder, rows: DataFrame, **options: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER, **options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    return [future.result() for future in try_run_concurrently(spark, *actions)]


def try_run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any]
) -> list[Future]:
    """Like :func:`run_concurrently`, but return each result or exception in a completed future."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        return [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
