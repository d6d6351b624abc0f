"""Tests for packing: each token is in exactly one piece; sequences are contiguous and nearly full."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tallymart.llm import queries
from tallymart.llm.packing import (
    ID_TYPE,
    Piece,
    pack_best_fit,
    pack_documents,
    padded_sequences,
)
from tallymart.llm.words import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TOKENIZER = tokenizer_file(queries.PACKING_TOKENIZER)


def encode_texts(texts, path=TOKENIZER):
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def reassemble_documents(pieces):
    docs = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(docs[piece.doc_id])
        docs[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    return [token_ids for _, token_ids in sorted(docs.items())]


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.length > 0 and piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


def pack_lengths(lengths, **options):
    pieces = (Piece(n, length, 0, np.zeros(length)) for n, length in enumerate(lengths))
    return [
        [len(piece.ids) for piece in window.pieces]
        for window in pack_best_fit(pieces, **options)
    ]


def test_assigns_pieces_by_best_fit_and_evicts_fullest_window():
    windows = pack_lengths([5, 7, 2, 6, 4], capacity=10, max_open=2, slack=1)
    assert windows == [[7, 2], [6, 4], [5]]


def test_splits_piece_to_fill_underfull_window_before_eviction():
    assert pack_lengths([6, 7, 5], capacity=10, max_open=2, slack=1) == [[7, 3], [6, 2]]


def test_open_window_count_is_bounded():
    rng, buffered_tokens = random.Random(0), [0]

    def generate_pieces():
        for doc_id in range(5000):
            assert buffered_tokens[0] <= 4 * 100
            buffered_tokens[0] += (length := rng.randint(1, 250))
            yield Piece(doc_id, length, 0, np.zeros(length))

    for window in pack_best_fit(generate_pieces(), capacity=100, max_open=4, slack=3):
        buffered_tokens[0] -= 100 - window.room
    assert buffered_tokens == [0]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packing(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    path = tokenizer_file(name)
    docs = with_conflicting_columns(
        make_documents(spark, texts), "ids", "start", "sequence_id", "merge"
    )
    pieces = pack_documents(
        docs.repartition(5), path, 2, capacity=200, open_windows=3
    ).collect()
    assert reassemble_documents(pieces) == encode_texts(texts, path)
    assert set(sequence_lengths(pieces)[1:]) <= {199, 200}


def test_tokenizer_with_multiword_tokens_receives_full_texts(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 7}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(",", "removed")
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    pieces = pack_documents(
        make_documents(spark, ["a b,c,a b", None]), path, 2
    ).collect()
    assert reassemble_documents(pieces) == [[7, 0, 7, 2], [2]]


def test_packs_every_row_with_duplicate_or_null_id(spark):
    docs = make_documents(spark, ["a", "a", None], [1, 1, None])
    pieces = pack_documents(docs, TOKENIZER, 2)
    lengths = collect_sorted_rows(pieces, "doc_id", "length", "sequence_length")
    assert lengths == [(None, 1, 5), (1, 2, 5), (1, 2, 5)]
    assert pack_documents(docs.limit(0), TOKENIZER, 2).collect() == []


@pytest.mark.parametrize(("words", "padding"), [(19, []), (20, [9] * 11)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, words, padding
):
    text = "a " * words
    pieces = pack_documents(make_documents(spark, [text]), TOKENIZER, 2, capacity=16)
    partial, full = collect_sorted_rows(
        padded_sequences(pieces, 9, capacity=16), "length", "ids"
    )
    assert (
        np.frombuffer(full[1] + partial[1], ID_TYPE).tolist()
        == encode_texts([text])[0] + padding
    )


def test_packing_on_sample_data(spark, sample):
    docs = read_table_rows(sample, "documents")
    expected = dict(
        zip((doc["doc_id"] for doc in docs), encode_texts(doc["text"] for doc in docs))
    )
    pieces = queries.packed_pieces(spark, sample).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        token_ids = np.array(expected[doc_id], ID_TYPE)
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[start : start + length]),
            len(token_ids),
        )
    lengths = sequence_lengths(pieces)
    assert sum(lengths) == sum(map(len, expected.values()))
    assert lengths[1] >= 0.995 * 4096 and lengths[-1] <= 4096
