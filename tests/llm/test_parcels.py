"""Tests for serializing records into messages, routing them to shards and deserializing them."""

import numpy as np
import pyarrow as pa
import pytest

from tallymart.llm.parcels import (
    MESSAGE_SCHEMA,
    RecordKind,
    Shards,
    partition_into_blocks,
)
from tests.llm.support import make_documents, generate_text
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("count", [0, 5, 3000])
@pytest.mark.parametrize("label", ["f4", "S7"])
def test_partitions_records_by_shard_and_preserves_order(count, label):
    kind = RecordKind("wanted", number="i8", label=label)
    other_kind = RecordKind("other", flag="?")
    shards = np.random.default_rng(0).zipf(1.5, count) % 50
    records = kind.records(
        number=np.arange(count) - 9, label=np.arange(count).astype(label)
    )
    messages = pa.concat_tables(
        [other_kind.send(1, flag=[True]), kind.pack(shards, records)]
    )
    assert len(messages) == 1 + len(set(shards))
    for shard in range(50):
        shard_records = kind.unpack(
            messages.filter(messages["shard"].to_numpy() == shard)
        )
        assert shard_records.tolist() == records[shards == shard].tolist()
    assert sorted(kind.unpack(messages).tolist()) == records.tolist()


@pytest.mark.parametrize("label", ["f4", "S7"])
def test_routes_records_through_relays_for_large_shard_counts(spark, label):
    kind = RecordKind("wanted", number="i8", label=label)
    other_kind = RecordKind("other", flag="?")
    shards = np.random.default_rng(0).zipf(1.3, 4000) % 300 * 331
    records = kind.records(number=shards, label=np.arange(4000).astype(label))
    batches = [
        kind.pack(shards[half], records[half])
        for half in (slice(2000), slice(2000, None))
    ]
    sent = pa.concat_tables([*batches, other_kind.send(77_777, flag=[True])])
    assert len(sent) < 100

    received = (
        Shards(100_000, 4)
        .deliver(spark.createDataFrame(sent, MESSAGE_SCHEMA))
        .toArrow()
    )
    assert other_kind.among(received)["shard"].to_pylist() == [77_777]
    for shard in set(shards):
        shard_records = kind.unpack(
            received.filter(received["shard"].to_numpy() == shard)
        )
        assert sorted(shard_records.tolist()) == sorted(
            records[shards == shard].tolist()
        )


def test_small_integers_compress_well():
    kind = RecordKind("counts", slot="u4", count="i8")
    message = kind.send(0, slot=np.arange(100_000), count=np.arange(100_000) % 3)
    assert message.nbytes < 10_000


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_is_balanced_across_blocks(spark, hot_id):
    texts = [
        *[generate_text(0, 20)] * 1000,
        *(generate_text(seed, 20) for seed in range(2000)),
    ]
    docs = make_documents(spark, texts, [*[hot_id] * 1000, *range(100, 2100)])
    shards, blocks = partition_into_blocks(docs, block_bytes=20_000)
    assert collect_sorted_rows(blocks, "doc_id", "text") == collect_sorted_rows(docs)
    assert max(collect_sorted_rows(blocks.groupBy("shard").count(), "count")) < (
        1.5 * 3000 / shards.count,
    )
