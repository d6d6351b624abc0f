"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), to a given depth.

Suffixes are first sorted into buckets by their prefix. A suffix's *pointer* is the index in the
suffix array where its bucket starts. A bucket is refined by sorting its members on the pointers
of the suffixes that start a fixed offset later. The updated pointers are the sort keys of the next
refinement, which doubles the sorted depth. Singleton buckets are not refined further.
"""

from __future__ import annotations

import numpy as np

from tallymart.llm.arrays import run_offsets

PREFIX_BYTES = 8


def prefix_sort_keys(data: np.ndarray) -> np.ndarray:
    """Encode the ``PREFIX_BYTES`` bytes at each position as an order-preserving integer."""
    count = max(0, len(data) - PREFIX_BYTES + 1)
    return np.ndarray(count, ">u8", np.ascontiguousarray(data), strides=(1,)).astype(
        np.uint64
    )


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Sort the suffixes of the concatenated strings in ``data`` by their first ``depth`` bytes.

    ``suffix_lengths`` is each suffix's length within its own string. Suffixes of at least ``depth``
    bytes get pointers that compare exactly as those bytes do. Other pointers are undefined.
    """
    pointers = np.zeros(len(data), np.int64)

    def refine_buckets(
        suffixes: np.ndarray, keys: np.ndarray, sorted_depth: int
    ) -> None:
        """Split buckets by ``keys``, which order suffixes by their first ``sorted_depth`` bytes."""
        order = np.argsort(keys)
        suffixes = suffixes[order]
        offsets = run_offsets(keys[order])
        bucket_starts = offsets[:-1]
        sizes = np.diff(offsets)
        parent_pointers = pointers[suffixes[bucket_starts]]
        parent_offsets = run_offsets(parent_pointers)
        relative_starts = bucket_starts - np.repeat(
            bucket_starts[parent_offsets[:-1]], np.diff(parent_offsets)
        )
        pointers[suffixes] = np.repeat(parent_pointers + relative_starts, sizes)

        step = min(sorted_depth, depth - sorted_depth)
        tied = suffixes[
            np.repeat(sizes > 1, sizes)
            & (suffix_lengths[suffixes] >= sorted_depth + step)
        ]
        if step and len(tied):
            refine_buckets(
                tied, pointers[tied] << 32 | pointers[tied + step], sorted_depth + step
            )

    starts = np.flatnonzero(suffix_lengths >= PREFIX_BYTES)
    refine_buckets(starts, prefix_sort_keys(data)[starts], PREFIX_BYTES)
    return pointers
