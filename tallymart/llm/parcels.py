"""Shuffle large numbers of small records as a few compressed rows.

Operators that emit a record per word, or per few bytes of text, would shuffle many times their
input size as ordinary rows. Each task therefore serializes all its records for a *shard* into a
single row, called a *message*. Spark shuffles the messages and passes each shard's messages to one
function call. Documents are also partitioned into evenly sized shards, called *blocks*, so that
results can be routed back to them.

At high shard counts a message would hold only one record. Records are then shuffled in two stages,
first to a shard group and then to the target shard, which keeps messages large in both stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, zeroifnull

from tallymart.llm.arrays import (
    strings_to_buffers,
    run_offsets,
    stable_argsort,
    strings_from_buffers,
)
from tallymart.llm.tasks import (
    hash_partition_id,
    with_round_robin_partition,
    num_partitions,
)

MESSAGE_SCHEMA = "shard int, kind string, records int, payload binary, to_relay string"

_MIN_RECORDS_TO_COMPRESS = 16
_MAX_DIRECT_SHARDS = 1 << 15
_SHARDS_PER_RELAY = 1 << 11
_SHARDS_PER_TASK = 2
# Above this limit, each task processes more shards sequentially.
_MAX_PARTITIONS = 50_000
_MIN_BLOCK_BYTES = 1 << 19


class RecordKind:
    """A fixed-width record schema, defined by numpy types, and its serialization to messages."""

    def __init__(self, name: str, **fields):
        self.name = name
        self.dtype = np.dtype(list(fields.items()))
        # Numeric data compresses best when byte-transposed (all first bytes, then all second
        # bytes, and so on). Text must stay contiguous.
        has_text = any(self.dtype[field].kind == "S" for field in fields)
        self._layout = "C" if has_text else "F"
        self._as_one_field = f"{'S' if has_text else 'V'}{self.dtype.itemsize}"

    def records(self, **fields: np.ndarray | int) -> np.ndarray:
        """Build a structured array from one array per field. Scalars are broadcast."""
        num_records = next(len(values) for values in fields.values() if np.ndim(values))
        records = np.empty(num_records, self.dtype)
        for name in self.dtype.names:
            records[name] = fields[name]
        return records

    def send(
        self, target_shards: np.ndarray | int, **fields: np.ndarray | int
    ) -> pa.Table:
        return self.pack(target_shards, self.records(**fields))

    def pack(self, target_shards: np.ndarray | int, records: np.ndarray) -> pa.Table:
        """Serialize records for ``target_shards``. Records for a single shard keep their order."""
        shard_ids = np.broadcast_to(target_shards, len(records)).astype(np.int32)
        if not len(shard_ids) or np.ptp(shard_ids) < _MAX_DIRECT_SHARDS:
            return self._parcels(shard_ids, records)
        content_dtype = self._as_one_field
        shard_offsets = shard_ids % _SHARDS_PER_RELAY
        relay_kind = _relay_record_kind(self.name, content_dtype)
        relay_records = relay_kind.records(
            onward=shard_offsets, content=records.view(content_dtype)
        )
        return relay_kind._parcels(
            shard_ids - shard_offsets, relay_records, content_dtype
        )

    def _parcels(
        self, shard_ids: np.ndarray, records: np.ndarray, relay_dtype: str = ""
    ) -> pa.Table:
        shard_order = stable_argsort(shard_ids)
        record_size = self.dtype.itemsize
        shard_ids = shard_ids[shard_order]
        raw_bytes = records.view(np.uint8).reshape(-1, record_size).take(shard_order, 0)
        offsets = run_offsets(shard_ids)
        counts = np.diff(offsets)
        small_indices = np.flatnonzero(counts < _MIN_RECORDS_TO_COMPRESS)
        large_indices = np.flatnonzero(counts >= _MIN_RECORDS_TO_COMPRESS)
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(raw_bytes[offsets[i] : offsets[i + 1]].ravel(self._layout))
            for i in large_indices
        ]
        uncompressed = strings_from_buffers(
            raw_bytes.ravel(), offsets * record_size
        ).take(small_indices)
        order = np.concatenate([small_indices, large_indices])
        return pa.table(
            {
                "shard": shard_ids[offsets[order]],
                "kind": pa.repeat(self.name, len(order)),
                "records": counts[order].astype(np.int32),
                "payload": pa.concat_arrays(
                    [uncompressed, pa.array(compressed, pa.binary())]
                ),
                "to_relay": pa.repeat(relay_dtype, len(order)),
            }
        )

    def among(self, messages: pa.Table | pa.RecordBatch) -> pa.Table | pa.RecordBatch:
        return messages.filter(pc.equal(messages["kind"], self.name))

    def unpack(self, messages: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Deserialize the records of this kind from ``messages``. Message order is arbitrary."""
        messages = self.among(messages)
        counts = messages["records"].to_numpy()
        record_size = self.dtype.itemsize
        is_compressed = counts >= _MIN_RECORDS_TO_COMPRESS
        raw_bytes = np.empty((counts.sum(), record_size), np.uint8)
        decompress = zstandard.ZstdDecompressor().decompress
        offset = 0
        for payload, count in zip(
            messages["payload"].filter(is_compressed), counts[is_compressed].tolist()
        ):
            decompressed = np.frombuffer(decompress(payload.as_py()), np.uint8)
            raw_bytes[offset : offset + count] = decompressed.reshape(
                count, record_size, order=self._layout
            )
            offset += count
        raw_bytes[offset:] = strings_to_buffers(
            messages["payload"].filter(~is_compressed)
        )[0].reshape(-1, record_size)
        return raw_bytes.ravel().view(self.dtype)

    def of(self, messages: DataFrame) -> DataFrame:
        return messages.filter(col("kind") == self.name)


@dataclass(frozen=True)
class Shards:
    """The shard count and the number of Spark partitions the shards are distributed across."""

    count: int
    partitions: int

    @classmethod
    def for_bytes(
        cls, spark: SparkSession, total_bytes: int, block_bytes: int
    ) -> Shards:
        """Choose enough shards for blocks of about ``block_bytes`` and for shuffle parallelism."""
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_partitions = min(
            shuffle_partitions, num_partitions(total_bytes, _MIN_BLOCK_BYTES)
        )
        shard_count = max(min_partitions, num_partitions(total_bytes, block_bytes))
        return cls(
            shard_count,
            max(
                min_partitions,
                min(num_partitions(shard_count, _SHARDS_PER_TASK), _MAX_PARTITIONS),
            ),
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Co-partition messages with the blocks by shard, so cogrouping needs no extra shuffle."""
        if self.count > _MAX_DIRECT_SHARDS:
            # A group has as many relays as shards, so each handles about one shard's records.
            group_start = col("shard") - col("shard") % _SHARDS_PER_RELAY
            routed_df = messages.withColumn(
                "relay", group_start + hash_partition_id(_SHARDS_PER_RELAY, "payload")
            )
            messages = routed_df.groupBy("relay").applyInArrow(_relay, MESSAGE_SCHEMA)
        return messages.repartitionById(self.partitions, "shard")


def partition_into_blocks(
    docs: DataFrame, block_bytes: int
) -> tuple[Shards, DataFrame]:
    """Partition rows with ``doc_id`` and ``text`` into a number of shards based on total size.

    Rows are hash-partitioned by content, which needs no materialization but puts duplicates in the
    same block. If the duplicates of one id could fill a block, round-robin is used to avoid skew.
    """
    row_bytes = zeroifnull(octet_length("text")) + 8
    id_sizes_df = docs.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("bytes"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
    )
    total_bytes, max_duplicate_bytes = id_sizes_df.agg(
        F.sum("bytes"), F.max("repeated")
    ).first()
    shards = Shards.for_bytes(docs.sparkSession, total_bytes or 0, block_bytes)
    if total_bytes and max_duplicate_bytes > block_bytes:
        sharded_df = with_round_robin_partition(docs, "shard", shards.count)
    else:
        sharded_df = docs.withColumn(
            "shard", hash_partition_id(shards.count, "doc_id", "text")
        )
    return shards, sharded_df.repartitionById(shards.partitions, "shard")


def apply_per_shard(
    func: Callable, *sharded_dfs: DataFrame, schema=MESSAGE_SCHEMA
) -> DataFrame:
    """Call ``func`` once per shard, with its rows from one or two shard-partitioned DataFrames."""
    first, *rest = (df.groupBy("shard") for df in sharded_dfs)
    # Wrap in lambdas: Spark chooses arguments by parameter count, and miscounts for bound methods.
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda left, right: func(left, right), schema
        )
    return first.applyInArrow(lambda table: func(table), schema)


def map_shard_batches(func: Callable, sharded_df: DataFrame) -> DataFrame:
    """Like :func:`apply_per_shard`, for a ``func`` that consumes and yields message batches."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    return sharded_df.groupBy("shard").applyInArrow(process_batches, MESSAGE_SCHEMA)


def get_shard_id(table: pa.Table) -> int:
    return table["shard"][0].as_py()


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's documents so that row positions are deterministic across passes."""
    return block.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def _relay_record_kind(name: str, content_dtype: str) -> RecordKind:
    return RecordKind(name, onward="u2", content=content_dtype)


def _relay(arrived: pa.Table) -> pa.Table:
    """Unpack the messages sent to a shard group and repack their records by target shard."""
    arrived = arrived.drop_columns("relay")
    is_direct = pc.equal(arrived["to_relay"], "")
    outputs = [arrived.filter(is_direct)]
    relay_messages = arrived.filter(pc.invert(is_direct))
    for group_key in (
        relay_messages.group_by(["kind", "to_relay"]).aggregate([]).to_pylist()
    ):
        relay_records = _relay_record_kind(
            group_key["kind"], group_key["to_relay"]
        ).unpack(relay_messages)
        shard_ids = get_shard_id(relay_messages) + relay_records["onward"].astype(
            np.int32
        )
        kind = RecordKind(group_key["kind"], content=group_key["to_relay"])
        outputs.append(kind.send(shard_ids, content=relay_records["content"]))
    return pa.concat_tables(outputs)
