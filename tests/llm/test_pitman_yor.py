"""Tests for the Pitman-Yor language model: sampler, probabilities and held-out perplexity."""

import math
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymart.llm import queries
from tallymart.llm.pitman_yor import SamplerConfig, score_documents
from tallymart.llm.seating import draw_tables, log_stirling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


def unigram_scores(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    for doc_tokens in map(tokens, texts):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, base_score


def test_stirling_numbers_sum_weights_of_all_seating_arrangements():
    seatings = [[1]]
    for _ in range(5):
        joined_existing = [
            [*s[:i], s[i] + 1, *s[i + 1 :]] for s in seatings for i in range(len(s))
        ]
        seatings = joined_existing + [[*sizes, 1] for sizes in seatings]
    weights = np.zeros(7)
    for sizes in seatings:
        weights[len(sizes)] += math.prod(
            n - 0.7 for size in sizes for n in range(1, size)
        )
    assert np.exp(log_stirling(0.7)[6, :7]) == pytest.approx(weights)


@pytest.mark.parametrize(
    ("customers", "appeal", "discount"),
    list(product([2, 9, 128, 129, 900], [1e-6, 0.5, 20.0, 400.0, 1e6], [0.3, 0.85])),
)
def test_table_counts_follow_conditional_distribution(customers, appeal, discount):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(discount, 900)[
        customers, table_counts
    ] + table_counts * np.log(appeal)
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ table_counts
    std = np.sqrt(probabilities @ (table_counts - mean) ** 2)
    sampler_args = np.full(20_000, customers), np.full(20_000, appeal)
    samples = draw_tables(*sampler_args, discount, np.random.default_rng(0))
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, abs=0.01 + 0.15 * std)
    assert samples.std() == pytest.approx(std, rel=0.06, abs=0.02)


def test_probabilities_match_closed_form_for_unique_seating_arrangement(spark):
    config = SamplerConfig(
        discount=0.5, strength=1, parent_discount=0.25, parent_strength=2
    )
    scores = collect_by_id(
        score_documents(
            make_documents(spark, ["a b", "a c"]), col("doc_id") == 0, config
        )
    )
    oov_prob = (2 + 3 * 0.25) / 4 / 5
    unigram_prob = 0.75 / 5 + oov_prob
    bigram_prob = (0.5 + 1.5 * unigram_prob) / 2
    assert 10 ** scores[0].score == pytest.approx(bigram_prob**3)
    assert 10 ** scores[1].score == pytest.approx(
        bigram_prob * 1.5 * oov_prob / 2 * unigram_prob
    )


def test_probabilities_of_all_texts_sum_to_one(spark):
    train_texts = ["", "", "", "a", "a", "b"] * 400 + ["a b", "b b", "a a", "b a"] * 3
    # With this training data, texts longer than six words have negligible probability.
    eval_texts = [
        " ".join(words)
        for n in range(7)
        for words in product(["a", "b", "new"], repeat=n)
    ]
    docs = make_documents(spark, eval_texts + train_texts)
    scores = score_documents(docs, col("doc_id") >= len(eval_texts), block_bytes=10_000)
    total = scores.filter("NOT trained").agg(F.sum(F.pow(10, "score"))).first()[0]
    assert total == pytest.approx(1, abs=2e-5)


def test_learns_word_order_independently_of_row_order(spark):
    rng = np.random.default_rng(1)
    phrases = [generate_text(seed, 4) for seed in range(40)]
    texts = [" ".join(rng.choice(phrases, 20)) for _ in range(200)]
    texts[1] = " ".join(rng.permutation(texts[0].split()))
    docs = make_documents(spark, texts)
    is_train = col("doc_id") > 1
    scores = collect_by_id(score_documents(docs, is_train, block_bytes=30_000))
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[1].score < scores[0].base_score < 3 * scores[0].score
    assert (
        collect_by_id(
            score_documents(docs.repartition(5), is_train, block_bytes=30_000)
        )
        == scores
    )


@pytest.mark.parametrize("trained_below", [0, 12])
def test_handles_edge_case_rows(spark, trained_below):
    texts = [
        "twice A",
        "twice A",
        *EDGE_CASE_TEXTS,
        "end END",
        generate_text(1, 100_000),
        "a",
    ]
    ids = [0, 0, *range(2, len(texts) - 1), None]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids), "trained", "shard", "score"
    )
    scores = score_documents(docs, col("doc_id") < trained_below, block_bytes=100_000)
    expected = unigram_scores(texts, texts[:trained_below])
    actual = scores.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(actual.collect(), [(i, *row) for i, row in zip(ids, expected)])
    assert all(
        -math.inf < score <= 0 for (score,) in collect_sorted_rows(scores, "score")
    )


def test_duplicate_rows_across_blocks_score_the_same_as_with_unique_ids(spark):
    texts = [generate_text(seed * (seed % 3 > 0), 40) for seed in range(300)]
    duplicate_id_scores, unique_id_scores = (
        collect_sorted_rows(
            score_documents(docs, lit(True), block_bytes=10_000), "score"
        )
        for docs in (
            make_documents(spark, texts, [5] * 300),
            make_documents(spark, texts),
        )
    )
    assert np.allclose(duplicate_id_scores, unique_id_scores)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents(spark, []), lit(True)).collect() == []


def test_scores_on_sample_data(spark, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample, "documents")}
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    expected = unigram_scores(
        texts.values(), [t for i, t in texts.items() if not is_held_out[i]]
    )
    scores = queries.language_model_scores(spark, sample).collect()
    expected_rows = [
        (*document, *counts) for document, counts in zip(is_held_out.items(), expected)
    ]
    assert_same_rows([row[:6] for row in scores], expected_rows)
    held_out_rows = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
