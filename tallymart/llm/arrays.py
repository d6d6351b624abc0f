"""Array helpers for the code that runs inside tasks.

Ragged data is held the way Arrow holds it: one flat array, and ``offsets`` that say where each row
begins, with the total length at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

MAX_SLICE_ROWS = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread 64-bit hashes, one to one."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= _SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers of each row. An empty row gives 0."""
    running = np.cumsum(np.concatenate([np.zeros(1, values.dtype), values]))
    return np.diff(running[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs of neighbours that agree in all ``keys``."""
    begins = np.ones(len(keys[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and each key's place among them, in half the memory of numpy's."""
    order = np.argsort(keys)
    keys = keys[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_new, dtype=np.int32)
    codes -= 1
    return keys[is_new], codes


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` for non-negative 31-bit keys, at the speed of a plain sort."""
    tagged = keys.astype(np.int64) << 32
    tagged |= np.arange(len(keys))
    tagged.sort()
    tagged &= 0xFFFFFFFF
    return tagged


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def strings_to_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings and their offsets. Null counts as empty."""
    filled = combine_chunks(strings).cast(pa.large_binary()).fill_null(b"")
    if len(filled) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Cut bytes into strings without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    hashes = [np.zeros(0, np.uint64)]
    for part in text_slices(strings, 1 << 18):
        data, offsets = strings_to_buffers(part)
        places = concat_ranges(0, np.diff(offsets))
        hashes.append(mix64(row_sums(mix64(places << 8 | data), offsets)))
    return np.concatenate(hashes)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive lots of at most ``limit`` in size. A larger item goes alone."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, last)
        first = last


def text_slices(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut a column into slices of about ``limit`` bytes and at most ``MAX_SLICE_ROWS`` rows."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for lot in batch_slices(sizes + limit // MAX_SLICE_ROWS + 1, limit):
        yield texts[lot]
