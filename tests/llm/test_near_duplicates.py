"""Tests for near-duplicate detection against a brute-force pairwise similarity reference."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import near_duplicates, probminhash, queries
from tallymart.llm.linking import connected_components
from tallymart.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.support import (
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def shingles(text, size=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def similarity(x, y):
    weights = Counter((x[shingle], y[shingle]) for shingle in x | y).items()
    return sum(
        count / sum(n * max(Fraction(c, a), Fraction(d, b)) for (c, d), n in weights)
        for (a, b), count in weights
        if a and b
    )


def brute_force_clusters(texts):
    shingle_counts = [shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in enumerate(shingle_counts):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    labels = list(range(len(texts)))
    posting_lists = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in posting_lists for pair in combinations(ids, 2)}:
        x, y = shingle_counts[a], shingle_counts[b]
        # The fraction of a text's weight in shared shingles is an upper bound on the similarity.
        is_candidate = 2 * sum(map(x.get, x.keys() & y.keys())) >= x.total()
        if (
            labels[a] != labels[b]
            and is_candidate
            and similarity(x, y) >= Fraction(4, 5)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("abcd")).map(" ".join), min_size=2, max_size=2)
)
def test_verification_is_exact_at_threshold(texts):
    exact = float(similarity(*(shingles(text, 2) for text in texts)))
    for threshold, expected in ((exact, exact > 0), (exact + 1e-6, False)):
        assert (
            probminhash.TextComparer(texts, 2, threshold)(0, np.array([1]))[0]
            == expected
        )


@pytest.mark.parametrize(
    "other", ["a " * 9 + "b c", "a b " + "c " * 20, generate_text(0, 3000) + " a b c"]
)
def test_signature_match_rate_estimates_weighted_similarity(other):
    texts = ["a b c " + generate_text(0, 2000) * (len(other) > 100), other]
    signature_a, signature_b = probminhash.compute_signatures(
        probminhash.shingle(pa.array(texts), 1), 2000
    )
    exact = float(similarity(*(shingles(text, 1) for text in texts)))
    assert np.mean(signature_a == signature_b) == pytest.approx(exact, abs=0.04)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one", generate_text(1, 20), generate_text(2, 5000)]
    batched = probminhash.compute_signatures(
        probminhash.shingle(pa.array(texts), 5), 160
    )
    for text, signature in zip(texts, batched):
        unbatched = probminhash.compute_signatures(
            probminhash.shingle(pa.array([text]), 5), 160
        )
        assert (unbatched[0] == signature).all()


@pytest.mark.parametrize("tile_bytes", [1 << 20, 6000])
def test_clusters_stars_chains_and_shared_passages_at_any_tile_size(spark, tile_bytes):
    original = generate_text(1, 150)
    passage = generate_text(2, 100)
    chain = [generate_text(3, 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 3, step))
    texts = [
        *(apply_random_edits(original, 1 + seed % 5, seed) for seed in range(70)),
        *[original] * 40,
        *(f"{passage} {generate_text(seed, 8 + seed % 12)}" for seed in range(10, 50)),
        *chain,
        *(generate_text(seed, 60) for seed in range(100, 130)),
    ]
    random.Random(0).shuffle(texts)
    clusters = near_duplicate_classes(
        make_documents(spark, texts), tile_bytes=tile_bytes
    )
    assert collect_sorted_rows(clusters) == brute_force_clusters(texts)


@pytest.fixture
def regrouped(monkeypatch):
    """Capture the groups produced by splitting oversized buckets on rare shingles."""
    results = []
    original_regroup = near_duplicates._by_rare_shingles

    def regroup_spy(*args):
        results.append(original_regroup(*args))
        return results[-1]

    monkeypatch.setattr(near_duplicates, "_by_rare_shingles", regroup_spy)
    return results


def test_oversized_bucket_with_shared_passage_is_split_without_losing_matches(
    spark, regrouped
):
    passage = generate_text(1, 60)
    overlapping_texts = [
        f"{passage} {generate_text(seed, 17)}" for seed in range(10, 160)
    ]
    texts = [
        *overlapping_texts,
        *(
            apply_random_edits(text, 1, seed)
            for seed, text in enumerate(overlapping_texts[:10])
        ),
        *(f"{passage} {generate_text(seed, seed - 200)}" for seed in range(200, 215)),
    ]
    clusters = near_duplicate_classes(make_documents(spark, texts), tile_bytes=800)
    assert collect_sorted_rows(clusters) == brute_force_clusters(texts)
    assert regrouped[0].select("node").distinct().count() < 50


def test_prunes_templated_pages_that_cannot_reach_threshold(spark, regrouped):
    # The template has 80 shingles, so two pages are similar if they add at most 20 between them.
    suffix_lengths = [8, 10, 12, *(13 + page % 7 for page in range(150))]
    suffixes = (
        " ".join(f"p{page}w{n}" for n in range(size))
        for page, size in enumerate(suffix_lengths)
    )
    texts = [f"{generate_text(1, 84)} {suffix}" for suffix in suffixes]
    clusters = collect_sorted_rows(
        near_duplicate_classes(make_documents(spark, texts), tile_bytes=2000)
    )
    assert clusters == brute_force_clusters(texts) and clusters[:4] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
    ]
    assert regrouped[0].select("node").distinct().count() == 3


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_merges_chains_within_and_across_tasks(
    spark, links_per_task
):
    nodes = random.Random(0).sample(range(300), 300)
    chains = nodes[:250], nodes[250:]
    edges = spark.createDataFrame(
        [pair for c in chains for pair in pairwise(c)], ["node", "root"]
    )
    expected = sorted(
        (node, min(chain)) for chain in chains for node in sorted(chain)[1:]
    )
    assert collect_sorted_rows(connected_components(edges, links_per_task)) == expected


def test_clusters_short_empty_and_very_long_texts(spark):
    long_text = generate_text(4, 120_000)
    same_prefix_text = long_text[:50_000] + generate_text(5, 100_000)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\u00a0 b ",
        "a b c",
        long_text,
        apply_random_edits(long_text, 900, 0),
        same_prefix_text,
    ]
    clusters = near_duplicate_classes(make_documents(spark, texts))
    assert [label for _, label in collect_sorted_rows(clusters)] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        8,
    ]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    a, b, c = (generate_text(seed, 200) for seed in range(3))
    docs = make_documents(
        spark, [a, a, apply_random_edits(a, 1, 0), b, c, c, a], [5, 5, 8, 6, 6, 7, None]
    )
    docs = with_conflicting_columns(
        docs, "class_id", "node", "row", "position", "content"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, a),
        (5, a),
        (6, min(b, c)),
    ]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_handles_heavily_skewed_doc_id(spark):
    texts = [generate_text(seed, 100) for seed in range(500)]
    rows = [
        *[texts[0]] * 3000,
        *texts,
        *(f"{text} more" for text in texts),
        generate_text(500, 100),
    ]
    docs = make_documents(spark, rows, [*[7] * 3500, *range(100, 601)])
    expected = [(7, 7), *((doc_id, 7) for doc_id in range(100, 600)), (600, 600)]
    assert collect_sorted_rows(near_duplicate_classes(docs)) == expected


def test_duplicate_ids_are_pruned_before_shuffle(spark, capsys):
    deduplicated = drop_near_duplicates(
        make_documents(spark, ["b", "a"] * 500, [7] * 1000)
    )
    deduplicated.explain()
    assert re.search(r"WindowGroupLimit .* Partial", capsys.readouterr().out)
    assert collect_sorted_rows(deduplicated) == [(7, "a")]


def test_clusters_match_brute_force_on_sample_data(spark, sample):
    docs = sorted(read_table_rows(sample, "documents"), key=lambda doc: doc["doc_id"])
    expected = brute_force_clusters([doc["text"] for doc in docs])
    ids = [doc["doc_id"] for doc in docs]
    clusters = queries.duplicate_classes(spark, sample)
    assert collect_sorted_rows(clusters) == [
        (ids[i], ids[label]) for i, label in expected
    ]
