"""Exact token counts for every prefix of a text, using a SentencePiece BPE model.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the
encoding of its own text. A prefix's encoding therefore ends in the unique piece compatible with the
last piece of the shorter prefix before it, and its count is that prefix's count plus one. A single
left-to-right pass counts all prefixes, which reduces token budget queries to lookups.

Pieces never cross the start of a word, so the pass runs once per distinct word.
"""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, left, when

from tallymart.llm.arrays import to_list_array, text_slices
from tallymart.llm.tasks import ship_library, text_or_empty
from tallymart.llm.words import WordCache, first_spaces, compute_in_batches

# SentencePiece encodes a space as this character, and treats it as a space in the input.
_SPACE_MARK = "▁"
_NO_PIECE = -1
_MAX_CACHED_PAIRS = 400_000
_SLICE_BYTES = 4 << 20
# Detects unsupported models: normalisation, dropped spaces, a non-BPE type or no byte fallback.
_PROBE_TEXT = "  Tokenizers\tdiffer:  ﬁne ＡＢＣ,   1234 naïve \U0001f9ff͸\n "
_BUDGET_COLUMNS = ("n_tokens", "fit_chars", "fit_tokens")


def count_tokens(
    docs: DataFrame, model_path: str, max_tokens: int, text_col: str = "text"
) -> DataFrame:
    """Count each text's tokens and find its longest prefix with at most ``max_tokens`` tokens.

    Adds ``n_tokens``, ``over_limit``, and that prefix's ``fit_chars`` and ``fit_tokens``. Existing
    columns with those names are overwritten and all others preserved. Null is treated as an empty
    string, which has no tokens. Each row is counted in full and independently, including
    duplicates. Empty input gives empty output.
    """
    budget = _token_budget_column(docs, model_path, max_tokens, text_col)
    output_columns = {name: budget[name] for name in _BUDGET_COLUMNS}
    return docs.withColumns(
        {**output_columns, "over_limit": budget["n_tokens"] > max_tokens}
    )


def truncate(
    docs: DataFrame, model_path: str, max_tokens: int, text_col: str = "text"
) -> DataFrame:
    """Truncate each text to its longest prefix that encodes to at most ``max_tokens`` tokens.

    Nulls and all other columns are preserved. Other edge cases follow :func:`count_tokens`.
    """
    prefix_length = _token_budget_column(docs, model_path, max_tokens, text_col)[
        "fit_chars"
    ].cast("int")
    return docs.withColumn(
        text_col,
        when(isnotnull(text_col), left(text_or_empty(text_col), prefix_length)),
    )


def prefix_token_counts(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, where element ``i`` is the token count of the first ``i`` characters.

    Edge cases follow :func:`count_tokens`; a null or empty text gives ``[0]``.
    """
    counter = _broadcast_counter(docs, model_path)

    @arrow_udf("array<int>")
    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        return counter.value.counts(texts)

    return docs.withColumn(
        "prefix_tokens", count_prefix_tokens(text_or_empty(text_col))
    )


class PrefixCounter:
    """Counts prefix tokens by dynamic programming, given a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes):
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        special_checks = (tokenizer.is_control, tokenizer.is_unknown, tokenizer.is_byte)
        regular_ids = [
            i
            for i in range(len(tokenizer))
            if not any(check(i) for check in special_checks)
        ]
        self._pieces = [
            tokenizer.id_to_piece(i).replace(_SPACE_MARK, " ") for i in regular_ids
        ]
        self._scores = {
            piece: tokenizer.get_score(i) for piece, i in zip(self._pieces, regular_ids)
        }
        self._numbers = {piece: piece_id for piece_id, piece in enumerate(self._pieces)}
        self._known_pairs: dict[int, bool] = {}
        expected = [
            len(tokenizer.encode(_PROBE_TEXT[:end]))
            for end in range(1, len(_PROBE_TEXT) + 1)
        ]
        if np.cumsum(self._steps(" " + _PROBE_TEXT))[1:].tolist() != expected:
            raise ValueError(
                "expected a BPE model with byte fallback that leaves text as it is"
            )

    def counts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token counts of each text's prefixes of 0, 1, 2, ... characters."""
        # The model prepends a space to each text. Its result slot is reused for the empty prefix.
        prefixed_texts = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        deltas = self._cache.of_texts(prefixed_texts, first_spaces)
        values = deltas.values.to_numpy()
        offsets = deltas.offsets.to_numpy()
        starts = offsets[:-1]
        counts = np.cumsum(values, dtype=np.int32)
        counts -= np.repeat(counts[starts] - values[starts], np.diff(offsets))
        counts[starts] = 0
        return to_list_array(counts, offsets)

    @cached_property
    def _cache(self) -> WordCache:
        def compute_deltas(words: list[str]) -> list[list[int]]:
            return [self._steps(word) for word in words]

        return WordCache(
            lambda words: compute_in_batches(compute_deltas, words, pa.int16()),
            64 << 20,
        )

    def _steps(self, word: str) -> list[int]:
        """Return the token count delta for each character. A merge can make a delta negative."""
        piece_ids = self._numbers
        pair_cache = self._known_pairs
        vocab_size = len(self._pieces)
        last_ids, counts, deltas = [_NO_PIECE], [0], []
        for end, character in enumerate(word, 1):
            if character not in piece_ids:
                piece_id = _NO_PIECE
                count = counts[-1] + len(character.encode())
            else:
                for start in range(end - 1, -1, -1):
                    piece_id = piece_ids.get(word[start:end])
                    if piece_id is not None:
                        is_valid = pair_cache.get(
                            last_ids[start] * vocab_size + piece_id
                        )
                        if is_valid or (
                            is_valid is None
                            and self._may_follow(last_ids[start], piece_id)
                        ):
                            break
                count = counts[start] + 1
            deltas.append(count - counts[-1])
            last_ids.append(piece_id)
            counts.append(count)
        return deltas

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        """Check and cache whether BPE-encoding the two pieces' text reproduces the same pair."""
        pair = [
            self._pieces[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id != _NO_PIECE
        ]
        symbols = list("".join(pair))
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            best = scores.index(max(scores))
            if scores[best] == -np.inf:
                break
            symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
        if len(self._known_pairs) >= _MAX_CACHED_PAIRS:
            self._known_pairs.clear()
        self._known_pairs[left_id * len(self._pieces) + right_id] = symbols == pair
        return symbols == pair


def _token_budget_column(
    docs: DataFrame, model_path: str, max_tokens: int, text_col: str
) -> Column:
    if max_tokens < 0:
        raise ValueError("the token limit cannot be negative")
    counter = _broadcast_counter(docs, model_path)

    @arrow_udf(", ".join(f"{name} long" for name in _BUDGET_COLUMNS))
    def compute_budget(texts: pa.Array) -> pa.Array:
        batches = text_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [
                _longest_prefix_within_limit(counter.value.counts(batch), max_tokens)
                for batch in batches
            ]
        )

    return compute_budget(text_or_empty(text_col))


def _broadcast_counter(docs: DataFrame, model_path: str) -> Broadcast[PrefixCounter]:
    ship_library(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(
        PrefixCounter(Path(model_path).read_bytes())
    )


def _longest_prefix_within_limit(
    prefix_counts: pa.ListArray, max_tokens: int
) -> pa.StructArray:
    """Return each text's token total and the size of its longest prefix within ``max_tokens``."""
    counts = prefix_counts.values.to_numpy()
    offsets = prefix_counts.offsets.to_numpy()
    within_limit = counts <= max_tokens
    is_run_end = np.append(~within_limit[1:], True)
    is_run_end[offsets[1:] - 1] = True
    candidates = np.flatnonzero(within_limit & is_run_end)
    longest = candidates[np.searchsorted(candidates, offsets[1:]) - 1]
    columns = (counts[offsets[1:] - 1], longest - offsets[:-1], counts[longest])
    return pa.StructArray.from_arrays(
        [c.astype(np.int64) for c in columns], _BUDGET_COLUMNS
    )
