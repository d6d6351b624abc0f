"""Text pre-tokenization and caching of per-word results."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm.arrays import (
    strings_to_buffers,
    to_list_array,
    lengths_to_offsets,
    row_sums,
    strings_from_buffers,
    text_slices,
)

SPACE = ord(" ")

# Possible leading bytes of a UTF-8 encoded Unicode whitespace character.
_BEGINS_WHITE_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?#$%&*"))
_SLICE_BYTES = 8 << 20
_NEW_WORD_BYTES = 1 << 16


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def dictionary_encode_words(
    word_lists: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode non-empty words, returning the dictionary, indices and row offsets."""
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    offsets = lengths_to_offsets(row_sums(non_empty, word_lists.offsets.to_numpy()))
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def pre_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that always start a pre-token under the common split patterns.

    These are spaces followed by non-whitespace, and punctuation preceded by a letter.
    """
    is_start = data == SPACE
    is_start[:-1] &= ~_BEGINS_WHITE_SPACE[data[1:]]
    is_start[offsets[offsets > 0] - 1] = False
    is_start[1:] |= _IS_PUNCTUATION[data[1:]] & ((data[:-1] | 0x20) - ord("a") < 26)
    return is_start


def first_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the first space in every run of spaces."""
    is_start = data == SPACE
    is_start[1:] &= data[:-1] != SPACE
    return is_start


class WordCache:
    """Maps words to lists of integers, calling ``compute`` only on cache misses.

    Entries are stored in Arrow arrays, using about a quarter of the memory of a dict. Above
    ``max_bytes`` the newer half is evicted, since frequent words tend to be cached first.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.ListArray], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)

    def of_words(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Look up ``words`` and concatenate their values into one list per row of ``offsets``."""
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        encoded = words.dictionary_encode()
        dict_idx = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1, np.int32)
        cache_idx[dict_idx[dict_idx >= 0]] = np.flatnonzero(dict_idx >= 0)
        new_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        word_values = self._values.take(cache_idx[encoded.indices.to_numpy()])
        return to_list_array(
            word_values.values, word_values.offsets.to_numpy()[offsets]
        )

    def of_texts(
        self, texts: pa.Array, find_word_starts: Callable = pre_token_starts
    ) -> pa.ListArray:
        """Split texts using ``find_word_starts`` and concatenate the word values of each text."""
        results = [self._values[:0]]
        for batch in text_slices(texts, _SLICE_BYTES):
            data, offsets = strings_to_buffers(batch)
            is_boundary = np.append(find_word_starts(data, offsets), True)
            is_boundary[offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words = strings_from_buffers(data, word_offsets, pa.string())
            results.append(self.of_words(words, np.searchsorted(word_offsets, offsets)))
        return pa.concat_arrays(results)


def compute_in_batches(
    compute: Callable[[list[str]], object],
    words: pa.Array,
    item_type: pa.DataType = pa.int32(),
) -> pa.ListArray:
    """Compute a list of ``item_type`` per word, batching to limit Python object overhead."""
    list_type = pa.list_(item_type)
    results = (
        compute(batch.to_pylist()) for batch in text_slices(words, _NEW_WORD_BYTES)
    )
    return pa.concat_arrays(
        [pa.array([], list_type), *(pa.array(result, list_type) for result in results)]
    )
