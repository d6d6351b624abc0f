"""Tests for token counting and byte-level BPE against SentencePiece and tiktoken."""

import hashlib
import time

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import byte_bpe, queries
from tallymart.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    prefix_token_counts,
    truncate,
)
from tallymart.llm.words import WordCache, compute_in_batches, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

MODEL = tokenizer_file(queries.COUNTING_MODEL)
RANKS = tokenizer_file(queries.ENCODING_RANKS)
TRICKY_TEXTS = st.lists(
    st.text(" \n\r\t▁'stlea1é.\u00a0\u2028日🧿", max_size=40), max_size=5
)


def make_tiktoken_encoding(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def counter(pieces):
    return PrefixCounter(pieces.serialized_model_proto())


@pytest.fixture(
    scope="module", params=[queries.ENCODING_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = byte_bpe.read_ranks(tokenizer_file(request.param))
    return byte_bpe.Encoder(ranks), make_tiktoken_encoding(ranks)


def every_prefix(pieces, text):
    return list(map(len, pieces.encode([text[:end] for end in range(len(text) + 1)])))


def test_prefix_counts_match_sentencepiece_on_edge_cases(spark, pieces):
    rows_by_id = collect_by_id(
        prefix_token_counts(make_documents(spark, EDGE_CASE_TEXTS), MODEL)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows_by_id[doc_id].prefix_tokens == every_prefix(
            pieces, text or ""
        ), text


@settings(deadline=None, max_examples=300, database=None)
@given(TRICKY_TEXTS)
def test_prefix_counts_match_sentencepiece_on_random_texts(counter, pieces, texts):
    prefix_counts = counter.counts(pa.array(texts, pa.string())).to_pylist()
    assert prefix_counts == [every_prefix(pieces, text) for text in texts]


@pytest.mark.parametrize("limit", [0, 3, 40])
def test_truncates_to_longest_prefix_within_token_limit(spark, pieces, limit):
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "the internationalization of understanding",
        generate_text(1, 60),
    ]
    rows_by_id = collect_by_id(count_tokens(make_documents(spark, texts), MODEL, limit))
    truncated = dict(truncate(make_documents(spark, texts), MODEL, limit).collect())
    for doc_id, text in enumerate(texts):
        counts, row = every_prefix(pieces, text or ""), rows_by_id[doc_id]
        max_length = max(end for end, count in enumerate(counts) if count <= limit)
        assert (row.n_tokens, row.over_limit) == (counts[-1], counts[-1] > limit)
        assert (row.fit_chars, row.fit_tokens) == (max_length, counts[max_length])
        assert truncated[doc_id] == (text and text[:max_length])


def test_count_tokens_handles_long_text_duplicates_and_null_ids(spark, pieces):
    long_text = generate_text(2, 150_000)
    docs_df = with_conflicting_columns(
        make_documents(spark, [long_text, "a b", "a b"], [None, 1, 1]), "N_TOKENS", "x"
    )
    counts_df = count_tokens(docs_df, MODEL, 10)
    expected = [
        (None, len(pieces.encode(long_text)), "mine"),
        (1, 2, "mine"),
        (1, 2, "mine"),
    ]
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens", "x") == expected
    assert count_tokens(docs_df.limit(0), MODEL, 10).collect() == []


def test_token_budgets_on_sample_data(spark, sample, pieces):
    rows_by_id = collect_by_id(queries.token_budgets(spark, sample))
    for doc in read_table_rows(sample, "documents"):
        n_tokens = len(pieces.encode(doc["text"]))
        assert rows_by_id[doc["doc_id"]][1:4] == (
            len(doc["text"].encode()),
            n_tokens,
            n_tokens > 4096,
        )


@settings(deadline=None, max_examples=300, database=None)
@given(TRICKY_TEXTS)
def test_encoding_matches_tiktoken_on_random_texts(encoders, texts):
    encoder, reference_encoder = encoders
    encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert encoded == list(map(reference_encoder.encode_ordinary, texts))


@settings(deadline=None, database=None)
@given(
    st.permutations([b"aa", b"ab", b"ba", b"aaa", b"aab", b"bab", b"abab"]),
    st.text("ab"),
)
def test_merge_can_enable_lower_rank_merge(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + tokens)
    }
    expected = make_tiktoken_encoding(ranks).encode_ordinary(text)
    assert byte_bpe.Encoder(ranks).encode(pa.array([text])).to_pylist() == [expected]


def test_merge_time_is_near_linear_in_pre_token_length(encoders):
    encoder, reference_encoder = encoders

    def time_merge(word_count):
        pre_token = generate_text(3, word_count).replace(" ", "").encode()
        start_time = time.process_time()
        encoder.merge(pre_token)
        return time.process_time() - start_time

    assert time_merge(80_000) < 60 * time_merge(8_000)
    text = generate_text(4, 5000).replace(" ", "")
    assert encoder.merge(text.encode()) == reference_encoder.encode_ordinary(text)


def test_edge_cases_match_tiktoken_and_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 100_000), "twice", "twice"]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts, [None, *[7] * len(texts)]), "ids", "decoded"
    )
    rows = byte_bpe.decode(byte_bpe.encode(docs_df, RANKS), RANKS).collect()
    encoding = make_tiktoken_encoding(byte_bpe.read_ranks(RANKS))
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.ids == encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert byte_bpe.encode(docs_df.limit(0), RANKS).collect() == []


def test_invalid_utf8_encodes_as_replacement_character(spark):
    invalid_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    decoded_df = byte_bpe.decode(byte_bpe.encode(invalid_df, RANKS), RANKS)
    assert collect_sorted_rows(decoded_df, "decoded") == [("a�b".encode(),)]


def test_unknown_token_ids_decode_to_replacement_character(spark):
    df = spark.createDataFrame(
        [([64, None, -1, 50256, 65],), (None,)], "ids array<int>"
    )
    assert collect_sorted_rows(byte_bpe.decode(df, RANKS), "decoded") == [
        (None,),
        ("a���b".encode(),),
    ]


def test_encoding_round_trip_on_sample_data(spark, sample):
    digests = collect_by_id(queries.encoding_round_trip(spark, sample))
    encoding = make_tiktoken_encoding(byte_bpe.read_ranks(RANKS))
    for doc in read_table_rows(sample, "documents"):
        ids = encoding.encode_ordinary(doc["text"])
        contents = " ".join(map(str, ids)), doc["text"]
        expected_digests = (
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )
        assert digests[doc["doc_id"]][1:] == (len(ids), *expected_digests)


def test_word_cache_reuses_results_and_stays_correct_after_eviction():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return [[len(word)] for word in words]

    cache = WordCache(
        lambda words: compute_in_batches(compute_lengths, words), max_bytes=200
    )
    assert cache.of_texts(pa.array(["a bb bb", "", "a"])).to_pylist() == [
        [1, 3, 3],
        [],
        [1],
    ]
    assert cache.of_texts(pa.array(["a bb"])).to_pylist() == [[1, 3]]
    assert computed_words == ["a", " bb"]
    for seed in range(20):
        text = generate_text(seed, 30)
        assert sum(cache.of_texts(pa.array([text]))[0].as_py()) == len(text)
