"""Shared streaming utilities: checkpoint locations, triggers and idempotent running totals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallymart.schema.tables import Table
from tallymart.session import apply_defaults, cached
from tallymart.sources.warehouse import Warehouse

# No stream drops late rows, so state is never evicted. RocksDB keeps it off the executors' heaps.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
    feeds: Table | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, resuming from its checkpoint.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query keeps running. Otherwise
    it stops after processing the available data. An interrupted batch is retried, so
    ``process_batch`` must be idempotent.

    ``feeds`` is the stream's target table. A full reload of that table discards the stream's
    output, so the query then fails and reprocesses all files on its next start.
    """
    apply_defaults(warehouse.spark, STATE_DEFAULTS)

    def get_generation() -> str | None:
        return warehouse.notes(feeds).get("generation") if feeds else None

    start_generation = get_generation()

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        if get_generation() != start_generation:
            raise RuntimeError(
                f"{feeds.name} was loaded afresh; start the stream again"
            )
        with cached(batch_df):
            # Consuming the whole batch also commits the state of upstream stateful operators.
            if batch_df.count():
                process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_cached_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    checkpoint = (
        warehouse.root
        / "_streams"
        / (f"{name}_{start_generation}" if start_generation else name)
    )
    return writer.start(checkpointLocation=checkpoint.path)


def add_to_totals(
    warehouse: Warehouse, table: Table, deltas_df: DataFrame, batch_id: int
) -> None:
    """Add a micro-batch's deltas to a small aggregate table, exactly once.

    The batch ID is committed with the totals, so a retried batch is skipped. Groups whose first
    measure falls to zero are dropped.
    """
    if warehouse.notes(table).get("batch_id") == batch_id:
        return
    measures = [name for name in table.columns if name not in table.key]
    sums = [F.sum(name).alias(name) for name in measures]
    totals_df = (
        warehouse.read(table).unionByName(deltas_df).groupBy(*table.key).agg(*sums)
    )
    warehouse.replace(
        table, totals_df.filter(col(measures[0]) != 0), notes={"batch_id": batch_id}
    )
