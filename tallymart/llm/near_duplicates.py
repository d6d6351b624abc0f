"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

1. Deduplicate identical texts to one representative.
2. Bucket together representatives whose signatures match on an entire band.
3. Within each bucket, use sketches to prune pairs that only share a passage. The remaining pairs
   connect documents into candidate groups. No text is shuffled up to this point.
4. Within each candidate group, link texts by exact similarity.

Common boilerplate can fill a bucket with otherwise dissimilar texts, which would take quadratic
time to compare. Such a bucket becomes a single candidate group and is then split by prefix
filtering on its members' rarest shingles, which never separates two similar texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    coalesce,
    col,
    explode,
    first,
    inline,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.llm import arrays, probminhash
from tallymart.llm.linking import connected_components, spanning_links
from tallymart.llm.tasks import ship_library, text_or_empty
from tallymart.operators.joins import join_summary
from tallymart.operators.ranking import top_k
from tallymart.session import apply_defaults, materialize

_SLICE_BYTES = 1 << 19
_MAX_RARE_FREQUENCY = 100
# Added to weight fractions so rounding errors cannot drop a pair exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-6


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 5,
    tile_bytes: int = 1 << 20,
) -> DataFrame:
    """Map each ``doc_id`` to a ``class_id``, the minimum ID in its connected component.

    Two texts are linked if the probability Jaccard similarity of their word shingle counts is at
    least ``threshold``. Every link is verified against the full texts. With the defaults, the false
    negative rate is about three per million pairs at the threshold, and lower above it.

    Case and whitespace type are ignored. A text shorter than one shingle only matches texts with
    the same words. Null, empty and blank texts match each other. Rows with the same ID are treated
    as one document with the links of all its texts. Rows with a null ID are omitted, other columns
    are ignored, and empty input returns no rows. ``tile_bytes`` only limits per-task memory.
    """
    ship_library(docs.sparkSession)
    apply_defaults(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text"))
    texts = texts.toDF("doc_id", "content").filter(isnotnull("doc_id"))
    texts = texts.withColumn("digest", unhex(sha2("content", 256)))
    signatures = materialize(
        _compute_signatures(texts, shingle_words, bands, band_size)
    )
    deduplicated = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *[first(c).alias(c) for c in ("buckets", "sketch")],
    )
    # Document IDs may not be unique, so assign a surrogate key to each distinct text.
    representatives = materialize(
        deduplicated.withColumn("node", monotonically_increasing_id())
    )

    candidates = materialize(
        _find_candidate_groups(representatives, threshold, tile_bytes)
    )
    candidate_texts = texts.join(
        _hint_shuffle_hash(candidates.drop("group")), ["doc_id", "digest"]
    )
    contents = materialize(
        candidate_texts.select("node", "popularity", "content").distinct()
    )
    candidate_groups = candidates.select("group", "node")
    links = _verify_candidates(
        candidate_groups, contents, shingle_words, threshold, tile_bytes
    )
    for endpoint in ("node", "root"):
        id_lookup = _hint_shuffle_hash(
            candidates.select(col("node").alias(endpoint), "doc_id")
        )
        links = (
            links.join(id_lookup, endpoint)
            .drop(endpoint)
            .withColumnRenamed("doc_id", endpoint)
        )

    canonical_ids = _hint_shuffle_hash(
        representatives.select("digest", col("doc_id").alias("root"))
    )
    exact_links = (
        signatures.join(canonical_ids, "digest")
        .filter("doc_id != root")
        .select("doc_id", "root")
    )
    roots = connected_components(links.union(exact_links)).withColumnRenamed(
        "node", "doc_id"
    )
    classes = signatures.select("doc_id").distinct().join(roots, "doc_id", "left")
    return classes.select("doc_id", coalesce("root", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per class from :func:`near_duplicate_classes`, preserving all columns.

    The row with the lowest ``doc_id`` is retained, with ties broken by ascending text. Rows with a
    null ID belong to no class and are always retained.
    """
    classes = near_duplicate_classes(docs, **options)
    canonical_ids = materialize(classes.filter("doc_id = class_id").select("doc_id"))
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )
    keyed_docs = keyed_docs.filter(isnotnull("doc_id"))
    if not keyed_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        # top_k prunes rows map-side before the shuffle, so a hot key cannot skew the join.
        keyed_docs = top_k(keyed_docs, 1, [asc("row.text")], ["doc_id"])
    deduplicated = keyed_docs.join(
        _hint_shuffle_hash(canonical_ids), "doc_id", "left_semi"
    )
    return deduplicated.select("row.*").union(docs.filter(isnull("doc_id")))


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid broadcasting or sorting unique keys that grow with the corpus."""
    return df.hint("shuffle_hash")


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Replace each text with its LSH ``buckets`` (one per band) and its ``sketch``."""

    def compute_batch_signatures(batch: pa.Array) -> pa.StructArray:
        matrix = probminhash.compute_signatures(
            probminhash.shingle(batch, shingle_words), bands * band_size
        )
        buckets = arrays.mix64(np.arange(bands))
        for registers in np.split(matrix, band_size, axis=1):
            buckets = arrays.mix64(buckets + registers)
        row_bounds = np.arange(len(matrix) + 1)
        sketches = arrays.strings_from_buffers(
            matrix.astype(np.uint8).ravel(), row_bounds * matrix.shape[1]
        )
        fields = [
            arrays.to_list_array(buckets.view(np.int64).ravel(), row_bounds * bands),
            sketches,
        ]
        return pa.StructArray.from_arrays(fields, ["buckets", "sketch"])

    @arrow_udf("buckets array<long>, sketch binary")
    def signature_udf(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(
                map(compute_batch_signatures, arrays.text_slices(column, _SLICE_BYTES))
            )
        )

    signatures = texts.withColumn("signature", signature_udf("content"))
    return signatures.select("doc_id", "digest", "signature.*")


def _find_candidate_groups(
    representatives: DataFrame, threshold: float, tile_bytes: int
) -> DataFrame:
    """Return candidate texts, each with a ``group`` containing all its potential near-duplicates."""

    def link_to_leader(fallback_members: DataFrame) -> DataFrame:
        return fallback_members.select("node", col("leader").alias("root"))

    banded = representatives.select(explode("buckets").alias("group"), "node")
    buckets = materialize(_multi_member_groups(banded))
    popularity = _hint_shuffle_hash(
        buckets.groupBy("node").agg(F.sum("pull").alias("popularity"))
    )
    sketches = representatives.drop("buckets").withColumnRenamed("sketch", "content")
    sketches = materialize(sketches.join(popularity, "node"))
    sketch_comparer = partial(probminhash.SketchComparer, threshold=threshold)
    links = spanning_links(
        buckets.drop("pull"), sketches, sketch_comparer, tile_bytes, link_to_leader
    )
    components = connected_components(links)
    members = components.select("root", "node").union(
        components.select("root", "root").distinct()
    )
    return sketches.drop("content").join(members.toDF("group", "node"), "node")


def _verify_candidates(
    candidate_groups: DataFrame,
    contents: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_bytes: int,
) -> DataFrame:
    """Link the members of each candidate group whose exact similarity meets the threshold."""
    text_comparer = partial(
        probminhash.TextComparer, size=shingle_words, threshold=threshold
    )

    def regroup_and_verify(fallback_members: DataFrame) -> DataFrame:
        members = fallback_members.join(contents, "node")
        regrouped = materialize(_by_rare_shingles(members, shingle_words, threshold))
        groups = materialize(
            _multi_member_groups(regrouped.drop("shareable")).drop("pull")
        )
        # The text with the least unique content matches the most others, so make it the leader.
        popularity = regrouped.groupBy("node").agg(
            F.max("shareable").alias("popularity")
        )
        nodes = materialize(
            contents.drop("popularity").join(_hint_shuffle_hash(popularity), "node")
        )
        return spanning_links(groups, nodes, text_comparer, tile_bytes)

    return spanning_links(
        candidate_groups, contents, text_comparer, tile_bytes, regroup_and_verify
    )


def _by_rare_shingles(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Apply prefix filtering, assigning each text to a group for each of its rarest shingles.

    Similar texts share at least a ``threshold`` fraction of their weight. With shingles ordered by
    ascending frequency, at most ``1 - threshold`` of either text's weight therefore precedes their
    rarest common shingle. Texts with a frequent shingle in this prefix also keep their original
    group.

    ``shareable`` is the fraction of weight from a given shingle onward. Texts sharing fractions a
    and b of their weights have a similarity of at most ``1 / (1 / a + 1 / b - 1)``. A text is pruned
    from a group if this bound is below the threshold even against the group's maximum
    ``shareable``, which removes most pages generated from a common template.
    """

    def shingle_batch(batch: pa.Array) -> pa.ListArray:
        offsets, hashes, weights = probminhash.shingle(batch, shingle_words)
        entries = pa.StructArray.from_arrays(
            [hashes.view(np.int64), weights], ["shingle", "weight"]
        )
        return arrays.to_list_array(entries, offsets)

    @arrow_udf("array<struct<shingle: long, weight: long>>")
    def shingle_udf(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(shingle_batch, arrays.text_slices(column, _SLICE_BYTES)))
        )

    text_hash = xxhash64("content").alias("text")
    shingles = materialize(
        members.select("group", "node", text_hash, inline(shingle_udf("content")))
    )
    with_counts = join_summary(
        shingles, shingles.groupBy("shingle").count(), ["shingle"]
    )
    text_window = Window.partitionBy("node", "text")
    prefix_window = text_window.orderBy("count", "shingle").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_fraction = zeroifnull(F.sum("weight").over(prefix_window)) / F.sum(
        "weight"
    ).over(text_window)
    with_bounds = with_counts.withColumn(
        "shareable", 1 - prefix_fraction + _ROUNDING_TOLERANCE
    )
    prefix_shingles = with_bounds.filter(
        (col("shareable") >= threshold) & (col("count") > 1)
    )
    group_key = when(col("count") <= _MAX_RARE_FREQUENCY, col("shingle")).otherwise(
        col("group")
    )
    assignments = materialize(
        prefix_shingles.groupBy(group_key.alias("group"), "node").agg(
            F.max("shareable").alias("shareable")
        )
    )
    group_bounds = assignments.groupBy("group").agg(F.max("shareable").alias("best"))
    can_meet_threshold = 1 / (1 / col("shareable") + 1 / col("best") - 1) >= threshold
    return (
        join_summary(assignments, group_bounds, ["group"])
        .filter(can_meet_threshold)
        .drop("best")
    )


def _multi_member_groups(members: DataFrame) -> DataFrame:
    """Return ``group``, ``node`` and a ``pull`` weight for groups with more than one member.

    Near-duplicates co-occur in many groups, so groups with identical membership are deduplicated.
    ``pull`` is the group size multiplied by the number of identical groups.
    """
    group_sizes = members.groupBy("group").count().filter("count > 1")
    non_singletons = materialize(
        join_summary(members, _hint_shuffle_hash(group_sizes), ["group"])
    )
    fingerprints = non_singletons.groupBy("group", "count").agg(
        F.sum(xxhash64("node").cast("decimal(20, 0)")).alias("roster")
    )
    unique_groups = fingerprints.groupBy("count", "roster").agg(
        F.min("group").alias("group"), F.sum("count").alias("pull")
    )
    return join_summary(
        non_singletons.drop("count"), unique_groups.select("group", "pull"), ["group"]
    )
