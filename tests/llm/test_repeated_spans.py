"""Tests for repeated-span removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import queries
from tallymart.llm.bucket_pointers import bucket_pointers
from tallymart.llm.repeated_spans import remove_repeats, without_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_remove_spans(texts, min_length):
    """Yield the removed spans and retained bytes for each text, in input order."""
    seen = set()
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, min_length, **limits):
    ids = [7 * i - 50 for i in range(len(texts))]
    actual = collect_by_id(
        remove_repeats(make_documents(spark, texts, ids), min_length, **limits)
    )
    for doc_id, (spans, retained_bytes) in zip(
        ids, brute_force_remove_spans(texts, min_length)
    ):
        assert (actual[doc_id].removed_spans, actual[doc_id].kept or b"") == (
            spans,
            retained_bytes,
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("\0a", max_size=60).map(str.encode), min_size=1),
    st.integers(8, 35),
)
def test_bucket_pointers_order_suffixes_by_prefix(strings, depth):
    strings = [*strings, strings[0] * 3]
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    suffix_lengths = np.array(list(map(len, suffixes)), np.int64)
    pointers = bucket_pointers(
        np.frombuffer(b"".join(strings), np.uint8), suffix_lengths, depth
    )
    buckets = sorted(
        {(p, s[:depth]) for p, s in zip(pointers, suffixes) if len(s) >= depth}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(buckets, buckets[1:]))


def test_repeated_span_must_reach_min_length_within_one_document(spark):
    passage = generate_text(1, 40)[:100]
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        passage[:50],
        passage[50:],
        passage,
        passage * 2,
    ]
    result = remove_repeats(make_documents(spark, texts))
    spans = [
        spans for _, spans in collect_sorted_rows(result, "doc_id", "removed_spans")
    ]
    assert spans == [[], [], [], [], [(0, 100)], [(0, 200)]]


@pytest.mark.parametrize("length", [8, 21, 100])
@pytest.mark.parametrize("limits", [{}, {"block_bytes": 15_000, "crowded_above": 3}])
def test_removes_overlapping_periodic_and_shared_spans(spark, length, limits):
    rng = random.Random(length)
    source = generate_text(2, 300, "fr") + "\0" * 130

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(260)] + generate_text(
            rng.random(), rng.randrange(9)
        )

    excerpt_texts = [
        "".join(sample_excerpt() for _ in range(rng.randrange(6))) for _ in range(150)
    ]
    low_entropy_texts = ["".join(rng.choices("ab", k=900)) for _ in range(4)]
    texts = [*EDGE_CASE_TEXTS, *excerpt_texts, *low_entropy_texts, *EDGE_CASE_TEXTS]
    assert_matches_brute_force(spark, texts, length, **limits)


def test_handles_very_long_text_and_frequent_boilerplate(spark):
    long_text = generate_text(3, 60_000)
    boilerplate = generate_text(4, 14)
    short_texts = [
        f"{generate_text(n, 9)} {boilerplate * (n % 3 == 0)} {generate_text(n % 20, 9)}"
        for n in range(300)
    ]
    assert_matches_brute_force(
        spark,
        [long_text + long_text[70_000:140_000], *short_texts],
        100,
        crowded_above=20,
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    first = generate_text(5, 50)
    second = generate_text(6, 50)
    docs = make_documents(
        spark, [first, first, second, second, None], [None, 9, 3, 3, 4]
    )
    docs = with_conflicting_columns(docs, "kept", "shard", "others", "a.b")
    result = remove_repeats(docs)
    assert result.columns == [
        "doc_id",
        "shard",
        "others",
        "a.b",
        "n_bytes",
        "removed_spans",
        "kept",
    ]
    expected = [
        (None, b""),
        (3, b""),
        (3, second.encode()),
        (4, None),
        (9, first.encode()),
    ]
    assert collect_sorted_rows(result, "doc_id", "kept") == expected
    assert remove_repeats(docs.limit(0)).collect() == []


def test_only_one_duplicate_row_across_blocks_retains_its_text(spark):
    text = generate_text(8, 50)
    result = remove_repeats(
        make_documents(spark, [text] * 400, [3] * 400), block_bytes=10_000
    )
    assert collect_sorted_rows(result, "kept") == [*[(b"",)] * 399, (text.encode(),)]


def test_preserves_valid_utf8_and_drops_fully_removed_documents(spark):
    passage = generate_text(7, 40)
    # These characters share their first or last UTF-8 byte, so the span boundaries fall mid-character.
    texts = [f"é{passage}é", f"x ɩ{passage}è y", passage, None, ""]
    docs = make_documents(spark, texts).selectExpr(
        "*", "-1L AS n_chars", "'mine' AS kept"
    )
    assert collect_sorted_rows(without_repeats(docs, length_column="n_chars")) == [
        (0, texts[0], -1, "mine"),
        (1, "x  y", 4, "mine"),
        (3, None, -1, "mine"),
        (4, "", -1, "mine"),
    ]


def test_text_is_shuffled_once(spark, sample, capsys):
    result = queries.repeated_passages(spark, sample)
    result.collect()
    result.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and "ENSURE_REQUIREMENTS" not in final_plan


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample):
    docs = sorted(read_table_rows(sample, "documents"), key=lambda doc: doc["doc_id"])
    report = collect_by_id(queries.repeated_passages(spark, sample))
    for doc, (spans, retained_bytes) in zip(
        docs, brute_force_remove_spans((doc["text"] for doc in docs), 100)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert report[doc["doc_id"]][1:] == (
            size,
            size - len(retained_bytes),
            len(spans),
            digest,
        )
