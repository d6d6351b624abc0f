"""Byte-level BPE encoding and decoding using a merge ranks file.

The segments of a pre-token are stored as a linked list. Mergeable adjacent pairs are queued in one
bucket per rank, and a two-level bitmap locates the lowest non-empty bucket. Merges never rescan
the pre-token, so even a megabyte of text without spaces is encoded in near-linear time.
"""

from __future__ import annotations

import base64
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    get,
    lit,
    split,
    transform,
    unhex,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallymart.llm.tasks import ship_library, text_or_empty
from tallymart.llm.words import WordCache, compute_in_batches

# Pre-tokenization pattern: matches contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BITS = 8
_IN_LEAF = (1 << _LEAF_BITS) - 1


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with each full text's token IDs, treating special tokens as plain text.

    An existing ``ids`` column is overwritten and other columns are preserved. Null or empty text
    yields an empty array. Rows are encoded independently, including duplicates, and empty input
    returns an empty DataFrame.
    """
    ship_library(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(read_ranks(ranks_path)))

    @arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts)

    return docs.withColumn("ids", encode_udf(text_or_empty(text)))


def decode(df: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Add a binary ``decoded`` column by decoding the token ID arrays in ``ids``.

    The output is binary because a slice of token IDs may end mid-character. A null array decodes
    to null, and a null or unknown ID to the bytes of U+FFFD. An existing ``decoded`` column is
    overwritten.
    """
    hex_by_rank = {rank: token.hex() for token, rank in read_ranks(ranks_path).items()}
    unknown_hex = "�".encode().hex()
    vocabulary_hex = " ".join(
        hex_by_rank.get(rank, unknown_hex) for rank in range(max(hex_by_rank) + 1)
    )
    vocabulary = split(lit(vocabulary_hex), " ")
    tokens = transform(ids, lambda token_id: get(vocabulary, token_id))
    return df.withColumn("decoded", unhex(array_join(tokens, "", unknown_hex)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file in which each line holds a base64-encoded token and its rank (token ID)."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not have a token for every byte")
    return ranks


class RankQueue:
    """Bucketed priority queue of merge positions, ordered by lowest rank, then leftmost position."""

    def __init__(self, num_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]
        # Two-level bitmap: leaf bits mark non-empty buckets, and summary bits mark non-zero leaves.
        self._leaves = [0] * ((num_ranks >> _LEAF_BITS) + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            leaf = rank >> _LEAF_BITS
            self._leaves[leaf] |= 1 << (rank & _IN_LEAF)
            self._summary |= 1 << leaf
        heappush(bucket, position)

    def drain(self):
        """Pop and yield ``(rank, position)`` until empty, including entries pushed while iterating."""
        buckets, leaves = self._buckets, self._leaves
        while summary := self._summary:
            leaf_bit = summary & -summary
            leaf = leaf_bit.bit_length() - 1
            bits = leaves[leaf]
            rank_bit = bits & -bits
            rank = (leaf << _LEAF_BITS) + rank_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                leaves[leaf] = bits ^ rank_bit
                if bits == rank_bit:
                    self._summary = summary ^ leaf_bit
            yield rank, position


class Encoder:
    """BPE encoder for text columns that caches results per distinct word and pre-token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Word boundaries are also pre-token boundaries, so words can be pre-tokenized independently.
        return self._words.of_texts(texts)

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token IDs."""
        get_rank, size = self._ranks.get, len(piece)
        if (rank := get_rank(piece)) is not None:
            return [rank]
        push = self._queue.push
        # Each segment is identified by the offset of its first byte.
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        pair_ranks = [get_rank(piece[pos : pos + 2]) for pos in range(size - 1)] + [
            None
        ]
        for pos, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, pos)
        for rank, pos in self._queue.drain():
            if pair_ranks[pos] != rank:
                continue  # Stale entry: one of its segments was merged after it was queued.
            right = next_pos[pos]
            end = next_pos[pos] = next_pos[right]
            prev_pos[end] = pos
            pair_ranks[right] = None
            rank = pair_ranks[pos] = (
                get_rank(piece[pos : next_pos[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, pos)
            if pos:
                left = prev_pos[pos]
                rank = pair_ranks[left] = get_rank(piece[left:end])
                if rank is not None:
                    push(rank, left)
        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(piece[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids

    @cached_property
    def _queue(self) -> RankQueue:
        return RankQueue(max(self._ranks.values()) + 1)

    @cached_property
    def _words(self) -> WordCache:
        # This regex engine matches the same Unicode letters as tiktoken's, whereas the regex
        # package also matches newer ones.
        pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

        def merge_batch(pieces: list[str]) -> list[list[int]]:
            return [self.merge(piece.encode()) for piece in pieces]

        def pre_tokenize_batch(words: list[str]) -> list[list[str]]:
            return [[piece for piece, _ in pre_tokenize(word)] for word in words]

        def encode_words(words: pa.Array) -> pa.ListArray:
            pre_tokens = compute_in_batches(pre_tokenize_batch, words, pa.string())
            return pre_token_cache.of_words(
                pre_tokens.values, pre_tokens.offsets.to_numpy()
            )

        pre_token_cache = WordCache(
            lambda pieces: compute_in_batches(merge_batch, pieces)
        )
        return WordCache(encode_words, 24 << 20)
