"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020).

A shingle's weight is its occurrence count. The probability Jaccard similarity of two texts is the
sum, over their shared shingles i, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. When no shingle
repeats, this reduces to the ordinary Jaccard similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm import arrays
from tallymart.llm.words import dictionary_encode_words

_HASH_BITS = 48
_MAX_ARRIVALS_PER_BATCH = 32


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, sorted by hash within each text."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


def shingle(texts: pa.Array, size: int) -> Shingles:
    """Count case-insensitive shingles of ``size`` words in up to ``MAX_SLICE_ROWS`` texts.

    A text with fewer than ``size`` words, including an empty one, yields a single shingle.
    """
    words, codes, offsets = dictionary_encode_words(pc.utf8_split_whitespace(texts))
    lengths = np.diff(offsets)
    # Zero-pad after each text so that shingles do not cross text boundaries.
    starts = offsets[:-1] + size * np.arange(len(texts))
    padded_hashes = np.zeros(offsets[-1] + size * len(texts), np.uint64)
    padded_hashes[arrays.concat_ranges(starts, lengths)] = arrays.hash_strings(
        pc.utf8_lower(words)
    )[codes]
    rolling_hashes = padded_hashes
    for shift in range(1, size):
        rolling_hashes = (
            rolling_hashes[:-1] * arrays.GOLDEN_GAMMA + padded_hashes[shift:]
        )
    counts = np.maximum(lengths - size + 1, 1)
    text_prefixes = np.arange(len(texts), dtype=np.uint64) << _HASH_BITS
    hashes = (
        arrays.mix64(rolling_hashes[arrays.concat_ranges(starts, counts)])
        >> 64 - _HASH_BITS
    )
    keys = np.sort(np.repeat(text_prefixes, counts) | hashes)
    run_offsets = arrays.run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]]
    offsets = np.append(
        np.searchsorted(distinct_keys, text_prefixes), len(distinct_keys)
    )
    return Shingles(
        offsets, distinct_keys & (1 << _HASH_BITS) - 1, np.diff(run_offsets)
    )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return one signature per text. The fraction of matching registers estimates similarity.

    Each shingle generates arrivals from a Poisson process whose rate is its weight, seeded only by
    its hash. Each arrival is assigned to a random register, which stores the shingle with the
    earliest arrival time. A shingle is dropped once it can no longer update any register of its
    text, so most shingles of a long text need only one draw.
    """
    # Pack the arrival time above the shingle hash so that the minimum is the earliest arrival.
    empty_register = np.uint64(np.float32(np.inf).view(np.uint32)) << 32
    signatures = np.full((len(shingles.offsets) - 1, n_registers), empty_register)
    text_indices = arrays.offsets_to_row_indices(shingles.offsets)
    hashes = shingles.hashes
    weights = shingles.weights
    arrival_times = np.zeros(len(hashes))
    n_arrivals = 0
    while len(hashes):
        batch_size = min(1 + n_arrivals // 2, _MAX_ARRIVALS_PER_BATCH)
        for seed_offset in (
            np.arange(n_arrivals, n_arrivals + batch_size, dtype=np.uint64)
            * arrays.GOLDEN_GAMMA
        ):
            random_bits = arrays.mix64(hashes + seed_offset)
            arrival_times -= np.log(((random_bits >> 32) + 0.5) / 2**32) / weights
            register_indices = ((random_bits & 0xFFFFFFFF) * n_registers >> 32).astype(
                np.int64
            )
            time_bits = (
                arrival_times.astype(np.float32).view(np.uint32).astype(np.uint64)
            )
            packed_arrivals = time_bits << 32 | hashes & 0xFFFFFFFF
            np.minimum.at(
                signatures.reshape(-1),
                text_indices * n_registers + register_indices,
                packed_arrivals,
            )
        n_arrivals += batch_size
        active = np.flatnonzero(packed_arrivals < signatures.max(axis=1)[text_indices])
        text_indices = text_indices[active]
        hashes = hashes[active]
        weights = weights[active]
        arrival_times = arrival_times[active]
    return signatures.astype(np.uint32)


def probability_jaccard(
    x: np.ndarray, y: np.ndarray, x_total: int, y_total: int
) -> float:
    """Compute the exact similarity from the shared shingles' weights and each text's total weight."""
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # After sorting, x_j / x_i is the larger ratio for j >= i, and y_j / y_i for j < i.
    x_suffix_sums = x_total - (np.cumsum(x) - x)
    y_prefix_sums = y_total - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))


class TextComparer:
    """Check whether texts have an exact probability Jaccard similarity of at least ``threshold``."""

    def __init__(self, texts: list[str], size: int, threshold: float):
        self._offsets, hashes, self._weights = shingle(
            pa.array(texts, pa.string()), size
        )
        distinct_hashes, self._codes = np.unique(hashes, return_inverse=True)
        self._totals = arrays.row_sums(self._weights, self._offsets)
        self._spread = np.zeros(len(distinct_hashes), np.int64)
        # Allow for floating-point error so that pairs exactly at the threshold still match.
        self._threshold = threshold - 1e-9

    def __call__(self, text: int, others: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ``others`` that are similar to ``text``."""
        text_slice = slice(self._offsets[text], self._offsets[text + 1])
        lengths = self._offsets[others + 1] - self._offsets[others]
        shingle_indices = arrays.concat_ranges(self._offsets[others], lengths)
        offsets = arrays.lengths_to_offsets(lengths)
        self._spread[self._codes[text_slice]] = self._weights[text_slice]
        x = self._spread[self._codes[shingle_indices]]
        self._spread[self._codes[text_slice]] = 0
        y = self._weights[shingle_indices] * (x > 0)

        # Prune by upper bound: with shared weight fractions a and b, similarity <= ab / (a + b - ab).
        a = np.add.reduceat(x, offsets[:-1]) / self._totals[text]
        b = np.add.reduceat(y, offsets[:-1]) / self._totals[others]
        is_similar = (a > 0) & (a * b >= self._threshold * (a + b - a * b))
        for idx in np.flatnonzero(is_similar):
            shared_indices = offsets[idx] + np.flatnonzero(
                x[offsets[idx] : offsets[idx + 1]]
            )
            totals = self._totals[text], self._totals[others[idx]]
            is_similar[idx] = (
                probability_jaccard(x[shared_indices], y[shared_indices], *totals)
                >= self._threshold
            )
        return is_similar


class SketchComparer:
    """Check whether sketches match closely enough that their similarity could reach ``threshold``.

    A sketch is the low byte of each register. The cutoff allows a margin of five standard deviations.
    """

    def __init__(self, sketches: list[bytes], threshold: float):
        self._sketches = np.frombuffer(b"".join(sketches), np.uint8).reshape(
            len(sketches), -1
        )
        n_registers = self._sketches.shape[1]
        self._least = n_registers * threshold - 5 * np.sqrt(
            n_registers * threshold * (1 - threshold)
        )

    def __call__(self, sketch_index: int, others: np.ndarray) -> np.ndarray:
        matches = self._sketches.take(others, axis=0) == self._sketches[sketch_index]
        return matches.sum(axis=1, dtype=np.uint16) >= self._least
