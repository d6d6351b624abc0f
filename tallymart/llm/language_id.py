"""Nearest-centroid language identification with multiple centroids per language.

Texts are represented as L2-normalized TF-IDF vectors of hashed letter 1-, 2- and 3-grams. Training
texts are clustered per language to cover multiple scripts or styles, and each text is assigned the
language of the centroid with the highest cosine similarity. A prediction is rejected if its score
is far below the expected score for that language and text length. Identifiers such as URLs, email
addresses and keys are language-neutral and contribute no n-grams.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    isnotnull,
    xxhash64,
)

from tallymart.llm import arrays
from tallymart.llm.model_files import load_arrays, save_arrays
from tallymart.llm.tasks import ship_library, text_or_empty
from tallymart.sources.literals import literal_rows

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# Odd hash multipliers for the current, previous and next letter.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_SLICE_BYTES = 1 << 17
_TEXTS_PER_CENTROID = 25
_KMEANS_ITERATIONS = 6
_OUTPUT_COLUMNS = ("lang_pred", "score", "rejected")


@dataclass(frozen=True)
class LanguageModel:
    """Centroids stored as matrix columns, each with its language and expected-score parameters.

    The expected cosine similarity for ``n`` letters is ``ceiling * sqrt(n / (n + half_length))``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    ceilings: np.ndarray
    half_lengths: np.ndarray

    def identify(
        self, docs: DataFrame, text: str = "text", reject_below: float = 0.5
    ) -> DataFrame:
        """Classify each full text, adding ``lang_pred``, a cosine ``score`` and ``rejected``.

        A long text is rejected if it scores below ``reject_below`` times the expected score. The
        ratio is lowered for short texts, where a single name or loanword can dominate. Rejected
        texts are still assigned the nearest language, with ties broken by label sort order.

        Text that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model
        with no languages predicts ``und`` for every text but does not reject those with letters.

        Existing output columns are overwritten and other columns are preserved. Rows are
        classified independently, including duplicates, and empty input returns an empty DataFrame.
        """
        prediction = self.judgement(docs.sparkSession, text, reject_below)
        return docs.withColumns({name: prediction[name] for name in _OUTPUT_COLUMNS})

    def judgement(
        self, spark: SparkSession, text: str, reject_below: float = 0.5
    ) -> Column:
        """Return the outputs of :meth:`identify` as one struct column, also usable in filters."""
        ship_library(spark)
        model = spark.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def predict_udf(texts: pa.Array) -> pa.Array:
            batches = arrays.text_slices(texts, _SLICE_BYTES)
            return pa.concat_arrays(
                [model.value.judge(batch, reject_below) for batch in batches]
            )

        return predict_udf(text_or_empty(text))

    def judge(self, texts: pa.Array, reject_below: float) -> pa.StructArray:
        strings = texts.to_pylist()
        has_letter = np.array([any(map(str.isalpha, string)) for string in strings])
        labels = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        thresholds = np.full(len(strings), -1.0)
        if self.languages:
            counts = _count_ngrams(strings)
            cosines = counts.unit_tf_idf(self.idf).times(self.centroids)
            nearest = cosines.argmax(axis=1)
            labels[has_letter] = np.array(self.languages, object)[nearest[has_letter]]
            scores[has_letter] = cosines.max(axis=1).clip(0, 1)[has_letter]
            length_factors = _length_factor(counts.letters, self.half_lengths[nearest])
            thresholds = (reject_below * length_factors) * (
                self.ceilings[nearest] * length_factors
            )
        rejected = ~has_letter | (scores <= thresholds)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores, rejected], _OUTPUT_COLUMNS
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory for reuse on unlabelled corpora."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        params = load_arrays(spark, path)
        return cls(**params | {"languages": params["languages"].tolist()})


def fit_language_model(
    train_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_per_language: int = 500,
    centroids_per_language: int = 4,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on up to ``sample_per_language`` distinct full texts per label.

    Sampling is hash-based, so duplicates and row order do not affect it. Rows with a null label or
    no letters are ignored. If no rows remain or the input is empty, the model has no languages.
    Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    ship_library(train_df.sparkSession)
    examples = train_df.select(col(label).cast("string"), text_or_empty(text)).toDF(
        "label", "text"
    )
    sample = _sample_ngrams(examples, sample_per_language, max_languages)
    labels = np.array(sample["label"].to_pylist(), object)
    features, values = (
        arrays.combine_chunks(sample[name]) for name in ("features", "counts")
    )
    counts = _SparseVectors(
        arrays.lengths_to_offsets(features.value_lengths().to_numpy()),
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    doc_freq = np.bincount(counts.features, minlength=_FEATURES)
    idf = (1 + np.log((1 + len(labels)) / (1 + doc_freq))).astype(np.float32)
    if not len(labels):
        return LanguageModel(
            idf, np.zeros((_FEATURES, 0)), [], np.zeros(0), np.zeros(0)
        )

    vectors = counts.unit_tf_idf(idf)
    letter_counts = counts.letters
    centroid_blocks = []
    params = []
    for language in sorted(set(labels)):
        indices = np.flatnonzero(labels == language)
        centroids, cosines = _spherical_kmeans(
            vectors.rows(indices), centroids_per_language
        )
        centroid_blocks.append(centroids)
        params += [
            (language, *_fit_expected_cosine(cosines, letter_counts[indices]))
        ] * centroids.shape[1]
    centroids = np.hstack(centroid_blocks)
    languages, ceilings, half_lengths = map(np.array, zip(*params))
    mask = _reliable_centroid_mask(languages, labels, vectors.times(centroids))
    return LanguageModel(
        idf,
        centroids[:, mask].copy(),
        languages[mask].tolist(),
        ceilings[mask],
        half_lengths[mask],
    )


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse vectors in CSR layout, one row per text."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def letters(self) -> np.ndarray:
        """Number of letters per text, assuming the values are raw n-gram counts."""
        return arrays.row_sums(self.values, self.offsets) // len(_HASH_MULTIPLIERS)

    def unit_tf_idf(self, idf: np.ndarray) -> _SparseVectors:
        weights = (1 + np.log(self.values.astype(np.float32))) * idf[self.features]
        squared_norms = np.add.reduceat(
            np.append(weights * weights, np.float32(0)), self.offsets[:-1]
        )
        weights /= np.repeat(np.sqrt(squared_norms), np.diff(self.offsets))
        return _SparseVectors(self.offsets, self.features, weights)

    def rows(self, row_indices: np.ndarray) -> _SparseVectors:
        lengths = np.diff(self.offsets)[row_indices]
        indices = arrays.concat_ranges(self.offsets[row_indices], lengths)
        return _SparseVectors(
            arrays.lengths_to_offsets(lengths),
            self.features[indices],
            self.values[indices],
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        row_slices = map(slice, self.offsets[:-1], self.offsets[1:])
        return np.array(
            [
                self.values[row] @ matrix.take(self.features[row], 0)
                for row in row_slices
            ]
        )

    def sums(self, group_ids: np.ndarray) -> np.ndarray:
        """Sum the vectors by zero-based group ID, returning one dense column per group."""
        num_groups = group_ids.max() + 1
        flat_indices = (
            self.features * num_groups
            + group_ids[arrays.offsets_to_row_indices(self.offsets)]
        )
        return np.bincount(flat_indices, self.values, _FEATURES * num_groups).reshape(
            _FEATURES, num_groups
        )


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters and marks to lowercase and all else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    lowercase = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(lowercase, np.uint32)


def _identifier_positions(code_points: np.ndarray) -> np.ndarray:
    """Return the positions within identifiers: runs of visible ASCII containing a digit, / or @."""
    offsets = arrays.run_offsets((code_points > ord(" ")) & (code_points <= ord("~")))
    marker_positions = np.flatnonzero(
        (code_points - ord("/") <= 10) | (code_points == ord("@"))
    )
    run_indices = np.unique(np.searchsorted(offsets, marker_positions, "right")) - 1
    return arrays.concat_ranges(
        offsets[run_indices], offsets[run_indices + 1] - offsets[run_indices]
    )


def _count_ngrams(texts: list[str]) -> _SparseVectors:
    """Count hashed letter unigrams, left bigrams and centered trigrams, padding word boundaries."""
    joined = " ".join(["", *texts, ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    normalized = _lowercase_letter_table()[code_points]
    normalized[_identifier_positions(code_points)] = 0
    prev_letters = normalized[:-2]
    letters = normalized[1:-1]
    next_letters = normalized[2:]
    unigrams = letters * _HASH_MULTIPLIERS[0]
    bigrams = (unigrams + prev_letters + 1) * _HASH_MULTIPLIERS[1]
    trigrams = (bigrams + next_letters + 1) * _HASH_MULTIPLIERS[2]
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS
    prefixes = np.repeat(row_prefixes, [len(text) + 1 for text in texts])[:-1]
    letter_indices = np.flatnonzero(letters)
    ngrams = [
        (prefixes | h >> 32 - _FEATURE_BITS).take(letter_indices)
        for h in (unigrams, bigrams, trigrams)
    ]
    keys = np.sort(np.concatenate(ngrams))
    runs = arrays.run_offsets(keys)
    unique_keys = keys[runs[:-1]]
    offsets = np.append(np.searchsorted(unique_keys, row_prefixes), len(unique_keys))
    return _SparseVectors(
        offsets,
        (unique_keys % _FEATURES).astype(np.int32),
        np.diff(runs).astype(np.int32),
    )


def _sample_ngrams(df: DataFrame, size: int, max_languages: int) -> pa.Table:
    """Sample the ``size`` texts with the lowest hashes per label and count their n-grams."""

    @arrow_udf("features array<int>, counts array<int>")
    def count_ngrams_udf(texts: pa.Array) -> pa.Array:
        results = []
        for batch in arrays.text_slices(texts, _SLICE_BYTES):
            vectors = _count_ngrams(batch.to_pylist())
            fields = [
                arrays.to_list_array(c, vectors.offsets)
                for c in (vectors.features, vectors.values)
            ]
            results.append(pa.StructArray.from_arrays(fields, ["features", "counts"]))
        return pa.concat_arrays(results)

    valid = df.filter(isnotnull("label") & col("text").rlike(r"\p{L}"))
    hashed = valid.withColumn("hash", xxhash64("text"))
    label_counts = (
        hashed.groupBy("label").agg(count_distinct("hash")).take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    # Hashes are uniformly distributed, so a range filter selects the lowest ones without a sort.
    fractions = [
        (label, (size + 6 * size**0.5 + 10) / count) for label, count in label_counts
    ]
    schema = {"label": "string", "share": "double"}
    cutoffs = broadcast(literal_rows(df.sparkSession, fractions or [(None, 0)], schema))
    candidates = hashed.join(cutoffs, "label").filter(
        col("hash") / 2.0**64 + 0.5 <= col("share")
    )
    ngrams = (
        candidates.distinct()
        .withColumn("found", count_ngrams_udf("text"))
        .select("label", "hash", "found.*")
    )
    sample = ngrams.toArrow().sort_by([("label", "ascending"), ("hash", "ascending")])
    rows_per_label = np.diff(
        arrays.run_offsets(np.array(sample["label"].to_pylist(), object))
    )
    return sample.filter(arrays.concat_ranges(0, rows_per_label) < size)


def _spherical_kmeans(
    unit_vectors: _SparseVectors, max_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return spherical k-means centroids and each text's leave-one-out cosine to its cluster."""
    row_indices = np.arange(len(unit_vectors.offsets) - 1)
    cluster_ids = row_indices % np.clip(
        len(row_indices) // _TEXTS_PER_CENTROID, 1, max_clusters
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = unit_vectors.sums(cluster_ids)
        nearest = unit_vectors.times(sums / np.linalg.norm(sums, axis=0)).argmax(axis=1)
        cluster_ids = np.unique(nearest, return_inverse=True)[1]
    sums = unit_vectors.sums(cluster_ids)
    norms = np.linalg.norm(sums, axis=0)
    dot_products = unit_vectors.times(sums)[row_indices, cluster_ids]
    leave_one_out_norms = np.sqrt(
        np.maximum(norms[cluster_ids] ** 2 - 2 * dot_products + 1, 1)
    )
    return (sums / norms).astype(np.float32), (dot_products - 1) / leave_one_out_norms


def _length_factor(letter_counts: np.ndarray, half_length: np.ndarray) -> np.ndarray:
    """Return the factor that discounts the expected cosine of short texts, which have fewer n-grams."""
    return np.sqrt(letter_counts / (letter_counts + half_length))


def _fit_expected_cosine(
    cosines: np.ndarray, letter_counts: np.ndarray
) -> tuple[float, float]:
    """Fit the ceiling and half length by least absolute error, for robustness to outliers."""
    # If all texts have the same length, any half length fits. Search in descending order so ties
    # resolve to the largest, which rejects the fewest texts.
    half_lengths = np.geomspace(np.median(letter_counts) * 4, 1, 40)
    log_ceilings = np.log(
        np.maximum(cosines, 1e-3) / _length_factor(letter_counts, half_lengths[:, None])
    )
    medians = np.median(log_ceilings, axis=1)
    best_index = np.abs(log_ceilings - medians[:, None]).mean(axis=1).round(6).argmin()
    return min(1.0, np.exp(medians[best_index])), half_lengths[best_index]


def _reliable_centroid_mask(
    languages: np.ndarray, labels: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return a mask that excludes low-purity centroids, which mislabelled texts can produce.

    Many texts from other languages are nearly as close to such a centroid as to their nearest one.
    The highest-purity centroid of each language is always retained.
    """
    is_close = cosines >= 0.8 * cosines.max(axis=1, keepdims=True)
    purity = (is_close & (labels[:, None] == languages)).sum(axis=0) / np.maximum(
        is_close.sum(axis=0), 1
    )
    max_purity = np.array(
        [purity[languages == language].max() for language in languages]
    )
    return purity >= np.minimum(max_purity, 0.5)
