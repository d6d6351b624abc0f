"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous
stage. The first three stages preserve their input columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymart.llm.language_id import fit_language_model
from tallymart.llm.near_duplicates import drop_near_duplicates
from tallymart.llm.queries import read_table, training_pieces
from tallymart.llm.repeated_spans import without_repeats
from tallymart.session import materialize
from tallymart.sources.files import Folder, Journal


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the languages in the corpus's ``lang`` labels.

    Texts that are null or contain no letters are also dropped. A label or id is not required, and
    duplicate rows get the same result. If nothing is labelled, every text with a letter is kept.
    """
    return docs.filter(~fit_language_model(docs).judgement(spark, "text")["rejected"])


def keep_one_per_duplicate_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Rows that share an id are deduplicated
    to one, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 100 bytes or more that occur earlier, and drop documents this leaves empty.

    ``n_chars`` is updated to match the new text. Null, empty and short texts are unchanged. Null
    ids sort last, and duplicate rows are treated like any other repeated text.
    """
    return without_repeats(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every document. Return one row per chunk, with its ids and position.

    A null or empty text yields only the end token. Null and duplicate ids are passed through.
    """
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_duplicate_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage to ``output`` and skip completed stages.

    Each attempt writes to its own directory, so partial output from a failure is never read. An
    ``output`` is tied to one corpus directory, whose documents must not change between attempts.
    """
    journal = Journal(Folder(spark, output) / "_progress")
    version, progress = journal.latest()
    source_path = Folder(spark, sf_dir).absolute().path
    if progress.setdefault("source", source_path) != source_path:
        raise ValueError(f"{output} holds the stages of {progress['source']}")
    completed_stages = progress.setdefault("finished", {})
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed_stages:
            attempt_dir = f"{name}/{uuid.uuid4().hex[:16]}"
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{attempt_dir}")
            version, completed_stages[name] = version + 1, attempt_dir
            journal.add(version, progress)
        docs = spark.read.parquet(f"{output}/{completed_stages[name]}")
    return docs
