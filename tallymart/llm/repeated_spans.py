"""Exact substring deduplication: remove passages that occur earlier in the corpus, by suffix sort.

A *window* is the first ``length`` bytes of a suffix. Equal windows fall into the same suffix array
bucket, where all but the earliest are repeats. The full suffix array is never materialized:

1. Each window is assigned an initial bucket by its *anchor* (minimizer), its q-gram with the lowest
   hash. Equal windows share an anchor, as do about 35 adjacent ones, shuffled as one *context*.
2. Contexts are counted per bucket. Most buckets hold only one, so their text needs no shuffle.
3. The remaining contexts are shuffled to their bucket's shard and sorted by bucket-pointer
   refinement. Byte-identical contexts are sorted once. A skewed bucket, such as that of a line in
   every third document, is repartitioned by full-window hash, so no task receives all of it.
4. The repeats are shuffled back to their documents' blocks and removed.

Hashes are used only for partitioning. Equality is decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm import arrays
from tallymart.llm.bucket_pointers import (
    PREFIX_BYTES,
    bucket_pointers,
    prefix_sort_keys,
)
from tallymart.llm.parcels import (
    RecordKind,
    partition_into_blocks,
    sort_block,
    apply_per_shard,
    get_shard_id,
    map_shard_batches,
)
from tallymart.llm.tasks import ship_library

_BUCKET_OCCURRENCE = RecordKind("sighting", bucket="u8", block="u4", contexts="u4")
_SHARED_BUCKET = RecordKind("shared", bucket="u8", crowded="?")
_REPEAT = RecordKind("repeat", start="u4", windows="u4")

_OUTPUT_FIELDS = (
    "n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"
)
_POSITION_BITS = 16
_CONTEXT_BYTES_PER_BATCH = 16 << 20
_SORT_BYTES_PER_BATCH = 1 << 18


def remove_repeats(docs: DataFrame, length: int = 100, **limits) -> DataFrame:
    """Remove from each ``text`` every byte in a ``length``-byte window that also occurs earlier.

    Earlier means in a document with a lower ``doc_id``, or at a lower offset in the same one.
    Matches may overlap, never cross documents, and are evaluated against the original input.

    ``text`` is replaced by ``n_bytes``, the maximal ``removed_spans`` as byte ranges, and the
    ``kept`` bytes. Existing columns with those names are overwritten and all others preserved. A
    null text has zero bytes and a null ``kept``. Null ids sort last. Among rows with the same id,
    one is treated as earlier, so a duplicate row's text is removed like any other repeat. Empty
    input gives empty output.

    ``limits`` accepts ``block_bytes`` and ``crowded_above``, which only bound per-task memory.
    """
    deduped_df = _remove_repeated_spans(docs, length, whole_characters=False, **limits)
    output_columns = deduped_df.columns[1:]
    passthrough_columns = [
        col("others")[name].alias(name)
        for name in docs.drop("text", *output_columns).columns
    ]
    return deduped_df.select(*passthrough_columns, *output_columns)


def without_repeats(
    docs: DataFrame, length: int = 100, length_column: str | None = None, **limits
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`remove_repeats`, preserving the input columns.

    If any UTF-8 byte of a character is removed, the whole character is, so the text stays valid.
    Documents whose text is removed entirely are dropped. For other modified documents,
    ``length_column`` is updated to the new character count, if that column exists.
    """
    deduped_df = _remove_repeated_spans(docs, length, whole_characters=True, **limits)
    text = col("kept").cast("string")
    changed = F.size("removed_spans") > 0
    columns = {name: col("others")[name] for name in docs.columns} | {"text": text}
    if length_column in columns:
        new_length = F.length(text).cast(docs.schema[length_column].dataType)
        columns[length_column] = when(changed, new_length).otherwise(
            columns[length_column]
        )
    remaining_df = deduped_df.where(~changed | (text != ""))
    return remaining_df.select([column.alias(name) for name, column in columns.items()])


def _remove_repeated_spans(
    docs: DataFrame,
    length: int,
    whole_characters: bool,
    block_bytes: int = 8 << 20,
    crowded_above: int = 4000,
) -> DataFrame:
    """Return ``others``, a struct of all input columns except ``text``, and ``_OUTPUT_FIELDS``."""
    if not PREFIX_BYTES <= length <= 1 << (_POSITION_BITS - 2):
        raise ValueError(
            f"length must be from {PREFIX_BYTES} to {1 << (_POSITION_BITS - 2)}"
        )
    ship_library(docs.sparkSession)
    input_df = docs.select(
        coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max)).alias(
            "doc_id"
        ),
        col("text").cast("binary").alias("text"),
        struct("*").dropFields("text").alias("others"),
    )
    shards, blocks = partition_into_blocks(input_df, block_bytes)
    steps = _TaskSteps(length, shards.count, crowded_above, whole_characters)

    # The three passes over the blocks share one query plan, so the text is shuffled only once.
    occurrences = shards.deliver(apply_per_shard(steps.list_buckets, blocks))
    shared_buckets = shards.deliver(apply_per_shard(steps.find_shared, occurrences))
    contexts = shards.deliver(
        apply_per_shard(steps.send_contexts, blocks, shared_buckets)
    )
    repeats = shards.deliver(map_shard_batches(steps.sort_contexts, contexts))
    output_schema = StructType(
        [input_df.schema["others"], *StructType.fromDDL(_OUTPUT_FIELDS)]
    )
    # Timestamps arrive in the session time zone, but Spark only accepts UTC in the output.
    arrow_schema = to_arrow_schema(output_schema)
    return apply_per_shard(
        lambda *tables: steps.cut(*tables).cast(arrow_schema),
        blocks,
        repeats,
        schema=output_schema,
    )


@dataclass(frozen=True)
class _TaskSteps:
    """The executor-side steps of the pipeline, in execution order."""

    length: int
    shards: int
    crowded_above: int
    whole_characters: bool

    def list_buckets(self, block: pa.Table) -> pa.Table:
        data, offsets = arrays.strings_to_buffers(sort_block(block)["text"])
        buckets, counts = np.unique(self._anchor(data, offsets)[2], return_counts=True)
        return _BUCKET_OCCURRENCE.send(
            buckets >> 32, bucket=buckets, block=get_shard_id(block), contexts=counts
        )

    def find_shared(self, messages: pa.Table) -> pa.Table:
        occurrences = _BUCKET_OCCURRENCE.unpack(messages)
        _, bucket_indices = np.unique(occurrences["bucket"], return_inverse=True)
        sizes = np.bincount(bucket_indices, occurrences["contexts"])[bucket_indices]
        shared = occurrences[sizes > 1]
        is_skewed = sizes[sizes > 1] > self.crowded_above
        return _SHARED_BUCKET.send(
            shared["block"], bucket=shared["bucket"], crowded=is_skewed
        )

    def send_contexts(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        block = sort_block(block)
        shared = _SHARED_BUCKET.unpack(messages)
        data, offsets = arrays.strings_to_buffers(block["text"])
        starts, window_counts, buckets = self._anchor(data, offsets)
        shared_indices = np.flatnonzero(np.isin(buckets, shared["bucket"]))
        skewed_buckets = shared["bucket"][shared["crowded"]]
        doc_ids = block["doc_id"].to_numpy()
        outputs = [messages[:0]]
        for batch in arrays.batch_slices(
            np.full(len(shared_indices), self._width), _CONTEXT_BYTES_PER_BATCH
        ):
            indices = shared_indices[batch]
            contexts = self._context.records(
                bucket=buckets[indices],
                doc_id=doc_ids[np.searchsorted(offsets, starts[indices], "right") - 1],
                block=get_shard_id(block),
                start=starts[indices],
                windows=window_counts[indices],
                text=self._excerpts(data, starts[indices], window_counts[indices]),
            )
            contexts, duplicates = self._without_copies(contexts)
            is_skewed = np.isin(contexts["bucket"], skewed_buckets)
            outputs += [duplicates, self._post(contexts[~is_skewed])]
            outputs += map(self._post, self._single_windows(contexts[is_skewed]))
        return pa.concat_tables(outputs)

    def sort_contexts(
        self, message_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        contexts = np.zeros(0, self._context.dtype)
        for messages in message_batches:
            yield _REPEAT.among(messages)
            sizes = messages["records"].to_numpy().astype(np.int64) * self._width
            for batch in arrays.batch_slices(sizes, _CONTEXT_BYTES_PER_BATCH):
                new_contexts = self._context.unpack(messages[batch])
                contexts, duplicates = self._without_copies(
                    np.concatenate([contexts, new_contexts])
                )
                yield from duplicates.to_batches()
        order = np.argsort(contexts["bucket"], kind="stable")
        sizes = np.diff(arrays.run_offsets(contexts["bucket"][order]))
        order = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        offsets = arrays.lengths_to_offsets(sizes)
        for batch in arrays.batch_slices(sizes * self._width, _SORT_BYTES_PER_BATCH):
            batch_contexts = contexts.take(
                order[offsets[batch.start] : offsets[batch.stop]]
            )
            yield from self._later_windows(batch_contexts).to_batches()

    def cut(self, block: pa.Table, messages: pa.Table) -> pa.Table:
        block = sort_block(block)
        repeats = _REPEAT.unpack(messages)
        data, offsets = arrays.strings_to_buffers(block["text"])
        order = np.argsort(repeats["start"])
        starts = repeats["start"][order].astype(np.int64)
        ends = starts + repeats["windows"][order] + (self.length - 1)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        if self.whole_characters:
            is_continuation = np.append(data & 0xC0 == 0x80, False)
            is_continuation[offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]

        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        starts = starts[is_boundary[:-1]]
        doc_indices = doc_indices[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_indices], ends - offsets[doc_indices]],
            ["start", "end"],
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        kept_offsets = offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        kept_text = arrays.strings_from_buffers(data[keep_mask], kept_offsets)
        return pa.table(
            {
                "others": block["others"],
                "n_bytes": np.diff(offsets),
                "removed_spans": arrays.to_list_array(spans, span_offsets),
                "kept": pc.if_else(block["text"].is_valid(), kept_text, None),
            }
        )

    @property
    def _gram(self) -> int:
        return max(PREFIX_BYTES, self.length // 3)

    @property
    def _width(self) -> int:
        """The maximum number of bytes covered by the windows that share one anchor."""
        return 2 * self.length - self._gram

    @cached_property
    def _context(self) -> RecordKind:
        location_fields = {"doc_id": "i8", "block": "u4", "start": "u4"}
        return RecordKind(
            "context",
            bucket="u8",
            **location_fields,
            windows="u2",
            text=f"S{self._width}",
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        """Build bucket ids from a shard id and 32 hash bits. Colliding buckets are sorted as one."""
        hashes = arrays.mix64(hashes)
        return ((hashes >> 32) % self.shards) << 32 | hashes & 0xFFFFFFFF

    def _post(self, contexts: np.ndarray) -> pa.Table:
        return self._context.pack(contexts["bucket"] >> 32, contexts)

    def _anchor(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Group a block's windows into contexts; return their starts, window counts and buckets."""
        sizes = np.diff(offsets)
        windows_per_doc = np.maximum(sizes - self.length + 1, 0)
        run_lengths = np.column_stack(
            [windows_per_doc, sizes - windows_per_doc]
        ).ravel()
        is_window = np.repeat(np.tile([True, False], len(sizes)), run_lengths)
        positions = np.arange(1 << _POSITION_BITS, dtype=np.uint64)
        results = [
            (np.zeros(0, np.uint32), np.zeros(0, np.uint16), np.zeros(0, np.uint64))
        ]
        step = len(positions) - self.length
        for chunk_start in range(0, len(data) - self.length + 1, step):
            hashes = _ngram_hashes(
                data[chunk_start : chunk_start + step + self.length - 1], self._gram
            )
            indexed_hashes = hashes & ~positions[-1] | positions[: len(hashes)]
            anchors = _sliding_window_reduce(
                np.minimum, indexed_hashes, 1, self.length - self._gram + 1
            )
            valid = is_window[chunk_start : chunk_start + len(anchors)]
            runs = arrays.run_offsets(anchors, valid)
            starts = runs[:-1][valid[runs[:-1]]]
            counts = np.diff(runs)[valid[runs[:-1]]]
            buckets = self._bucket(hashes[anchors[starts] & positions[-1]])
            results.append(
                (
                    (chunk_start + starts).astype(np.uint32),
                    counts.astype(np.uint16),
                    buckets,
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _excerpts(
        self, data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Return the bytes covered by each run of windows, zero-padded to a fixed width."""
        padded = np.concatenate([data, np.zeros(self._width, np.uint8)])
        excerpts = sliding_window_view(padded, self._width)[starts]
        excerpts *= self._covered(window_counts)
        return excerpts.view(f"S{self._width}").ravel()

    def _covered(self, window_counts: np.ndarray) -> np.ndarray:
        return np.arange(self._width, dtype=np.uint16) < window_counts[:, None] + (
            self.length - 1
        )

    def _joined(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the contexts' concatenated bytes and their offsets."""
        padded = (
            np.ascontiguousarray(contexts["text"])
            .view(np.uint8)
            .reshape(-1, self._width)
        )
        window_counts = contexts["windows"]
        return padded[self._covered(window_counts)], arrays.lengths_to_offsets(
            window_counts + (self.length - 1)
        )

    def _without_copies(self, contexts: np.ndarray) -> tuple[np.ndarray, pa.Table]:
        """Return the deduplicated contexts in corpus order, and the duplicates as repeats."""
        order = np.lexsort((contexts["start"], contexts["block"], contexts["doc_id"]))
        raw = contexts.view(np.uint8).reshape(-1, contexts.itemsize)
        content = raw[order, contexts.dtype.fields["windows"][1] :]
        offsets = np.arange(len(content) + 1) * content.shape[1]
        codes = (
            arrays.strings_from_buffers(content.ravel(), offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_first = _is_first_occurrence(codes)
        duplicate_indices = order[~is_first]
        span_fields = {
            name: contexts[name][duplicate_indices] for name in ("start", "windows")
        }
        return contexts.take(order[is_first]), _REPEAT.send(
            contexts["block"][duplicate_indices], **span_fields
        )

    def _single_windows(self, contexts: np.ndarray) -> Iterator[np.ndarray]:
        """Explode contexts into one context per window, bucketed by the full window's hash."""
        counts = contexts["windows"].astype(np.int64)
        for batch in arrays.batch_slices(
            counts * self._width, _CONTEXT_BYTES_PER_BATCH
        ):
            data, offsets = self._joined(contexts[batch])
            starts = arrays.concat_ranges(offsets[:-1], counts[batch])
            exploded = np.repeat(contexts[batch], counts[batch])
            exploded["start"] = arrays.concat_ranges(
                contexts["start"][batch], counts[batch]
            )
            exploded["windows"] = 1
            exploded["text"] = self._excerpts(data, starts, exploded["windows"])
            exploded["bucket"] = self._bucket(_ngram_hashes(data, self.length)[starts])
            yield exploded

    def _later_windows(self, contexts: np.ndarray) -> pa.Table:
        """Sort complete buckets, each given in corpus order, and emit later duplicate windows."""
        data, offsets = self._joined(contexts)
        suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        pointers = bucket_pointers(data, suffix_lengths, self.length)
        is_repeat = ~_is_first_occurrence(pointers[suffix_lengths >= self.length])
        counts = contexts["windows"].astype(np.int64)
        blocks = np.repeat(contexts["block"], counts)[is_repeat]
        starts = arrays.concat_ranges(contexts["start"], counts)[is_repeat]
        runs = arrays.run_offsets(blocks, starts - np.arange(len(starts)))
        return _REPEAT.send(
            blocks[runs[:-1]], start=starts[runs[:-1]], windows=np.diff(runs)
        )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Mark the first occurrence of each small non-negative integer."""
    indices = np.arange(len(codes))
    first_indices = np.full(codes.max(initial=0) + 1, len(codes))
    np.minimum.at(first_indices, codes, indices)
    return first_indices[codes] == indices


def _ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-byte n-gram starting at each position."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left ^ left >> 29) * arrays.GOLDEN_GAMMA + right

    return _sliding_window_reduce(
        combine, arrays.mix64(prefix_sort_keys(data)), PREFIX_BYTES, size
    )


def _sliding_window_reduce(
    combine, values: np.ndarray, span: int, size: int
) -> np.ndarray:
    """Reduce over windows of ``size`` positions by doubling. Each input value covers ``span``."""
    while span < size:
        step = min(span, size - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
