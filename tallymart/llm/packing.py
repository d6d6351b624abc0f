"""Online packing of tokenised documents into training sequences, with bounded memory.

Each partition keeps a fixed number of open windows and assigns each document to the best-fitting
one. If none fits, the fullest window is emitted to make room for a new one. Windows that are still
underfilled at the end of their partition are merged in a second pass; only those are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
    when,
)
from tokenizers import Tokenizer

from tallymart.llm.arrays import to_list_array, lengths_to_offsets
from tallymart.llm.tasks import (
    hash_partition_id,
    num_partitions,
    ship_library,
    text_or_empty,
)
from tallymart.llm.words import WordCache, compute_in_batches
from tallymart.session import materialize

ID_TYPE = np.dtype("<u4")

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "sequence_length",
)
_PIECE_SCHEMA = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + ", ids binary"
_PIECE_ARROW_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)
_WINDOWS_PER_BATCH = 256
_WINDOWS_PER_MERGE = 64
# Per-word caching is only enabled for tokenizers that split this text at these word boundaries.
_PROBE_WORDS = [
    "It's",
    " a",
    " well-known ",
    " fact",
    ":\n",
    " New",
    " York",
    ",",
    " 1,024",
    " É ",
]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    open_windows: int = 32,
    max_padding: float = 0.005,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and pack the token ids into sequences.

    Returns one row per document piece: ``doc_id``, ``doc_tokens``, the piece's ``start`` and
    ``length`` within the document, its ``sequence_id``, its ``offset`` in that sequence, the
    ``sequence_length``, and its ``ids`` as little-endian 32-bit integers. Sequence ids are unique
    but not consecutive.

    A document is split if it is longer than ``capacity``, or to fill a window whose padding
    fraction would otherwise exceed ``max_padding``. Only the last sequence of each merge group can
    exceed that limit.

    A null or empty text yields only the EOS token. Each row is packed independently, even if its
    ``doc_id`` is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer = spark.sparkContext.broadcast(
        _Tokenizer(Path(tokenizer_path).read_text("utf-8"))
    )
    slack = int(capacity * max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for piece in tokenizer.value.pieces(batch, eos_id)
        )
        windows = pack_best_fit(pieces, capacity, open_windows, slack)
        return _as_batches(windows, series=2 * TaskContext.get().partitionId())

    def merge_windows(underfilled: pa.Table) -> pa.Table:
        sorted_pieces = underfilled.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        pieces = (
            Piece(**row | {"ids": np.frombuffer(row["ids"], ID_TYPE)})
            for row in sorted_pieces.select(Piece._fields).to_pylist()
        )
        windows = pack_best_fit(pieces, capacity, 1, slack)
        series = 2 * underfilled["merge"][0].as_py() + 1
        return pa.Table.from_batches(_as_batches(windows, series), _PIECE_ARROW_SCHEMA)

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty("text")).toDF(
        "doc_id", "text"
    )
    # A retried task may pack differently, so materialize to give both branches the same result.
    packed_df = materialize(texts_df.mapInArrow(pack_partition, _PIECE_SCHEMA))
    is_underfilled = col("sequence_length") < capacity - slack
    underfilled_df = packed_df.filter(is_underfilled)
    num_groups = num_partitions(
        underfilled_df.agg(F.sum("length")).first()[0] or 0,
        _WINDOWS_PER_MERGE * capacity,
    )
    assigned_df = underfilled_df.withColumn(
        "merge", hash_partition_id(num_groups, "sequence_id")
    )
    merged_df = (
        assigned_df.repartitionById(num_groups, "merge")
        .groupBy("merge")
        .applyInArrow(merge_windows, _PIECE_SCHEMA)
    )
    return packed_df.filter(~is_underfilled).unionByName(merged_df)


def padded_sequences(pieces: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its ``length`` and padded ``ids``.

    Sequences whose length is a power of two are left unpadded; the rest are padded to ``capacity``.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    output_ids = when(bit_count("length") == 1, ids).otherwise(padded_ids)
    return sequences_df.select("sequence_id", "length", output_ids.alias("ids"))


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as many tokens of ``piece`` as fit, and return the remainder."""
        num_tokens = min(self.room, len(piece.ids))
        self.pieces.append(piece._replace(ids=piece.ids[:num_tokens]))
        self.room -= num_tokens
        return piece._replace(
            start=piece.start + num_tokens, ids=piece.ids[num_tokens:]
        )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int, slack: int
) -> Iterator[Window]:
    """Pack pieces into windows using online best-fit bin packing.

    Only windows still open at the end of the input can have more than ``slack`` unused tokens.
    """
    get_free_space = attrgetter("room")
    windows: list[Window] = []
    for piece in pieces:
        while len(piece.ids):
            best_fit_index = bisect_left(windows, len(piece.ids), key=get_free_space)
            if best_fit_index < len(windows):
                window = windows.pop(best_fit_index)
            elif len(windows) < max_open or len(piece.ids) >= capacity:
                window = Window(capacity)
            elif windows[0].room <= slack:
                yield windows.pop(0)
                window = Window(capacity)
            else:
                window = windows.pop(0)
            piece = window.fill(piece)
            if window.room:
                insort(windows, window, key=get_free_space)
            else:
                yield window
    yield from windows


class _Tokenizer:
    """A ``tokenizers`` wrapper that caches encodings per word when that gives identical output."""

    def __init__(self, definition: str):
        self._definition = definition

    def pieces(self, docs: pa.RecordBatch, eos_id: int) -> Iterator[Piece]:
        texts = docs["text"]
        encoded = self._words.of_texts(texts) if self._words else self._encode(texts)
        values = encoded.values.to_numpy()
        offsets = encoded.offsets.to_pylist()
        for doc_id, start, end in zip(docs["doc_id"].to_pylist(), offsets, offsets[1:]):
            ids = np.append(values[start:end], eos_id).astype(ID_TYPE)
            yield Piece(doc_id, len(ids), 0, ids)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache | None:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return (
                [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]
                if pre_tokenizer
                else [normalized]
            )

        if pre_tokenize("".join(_PROBE_WORDS)) != [
            part for word in _PROBE_WORDS for part in pre_tokenize(word)
        ]:
            return None
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        cache = WordCache(self._encode, 64 << 20)
        probe = pa.array([" a ".join([*added_tokens, ""])])
        return cache if cache.of_texts(probe).equals(self._encode(probe)) else None

    def _encode(self, strings: pa.Array) -> pa.ListArray:
        def encode_batch(batch: list[str]) -> pa.ListArray:
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            return to_list_array(
                np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
            )

        return compute_in_batches(encode_batch, strings)


def _as_batches(windows: Iterator[Window], series: int) -> Iterator[pa.RecordBatch]:
    """Assign sequence ids to windows and yield their pieces as record batches.

    ``series`` forms the high bits of each id and must not be shared with another task.
    """
    windows_with_ids = zip(count(series << 32), windows)
    while batch := list(islice(windows_with_ids, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, window in batch:
            sequence_length = sum(len(piece.ids) for piece in window.pieces)
            offset = 0
            for doc_id, doc_tokens, start, ids in window.pieces:
                numeric_values = (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    sequence_length,
                )
                rows.append((*numeric_values, ids.tobytes()))
                offset += len(ids)
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_ARROW_SCHEMA)
