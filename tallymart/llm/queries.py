"""Queries that run each operator on a full corpus table with its production settings.

The corpus folder contains ``documents``, ``embeddings`` and ``pages`` as Parquet. Where an operator's
output is as large as the text itself, the query returns digests instead. Vocabulary files are read
from ``tokenizers``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tallymart.llm import byte_bpe, url_filter
from tallymart.llm.language_id import fit_language_model
from tallymart.llm.near_duplicates import near_duplicate_classes
from tallymart.llm.packing import pack_documents
from tallymart.llm.permutation_index import build_index
from tallymart.llm.pitman_yor import score_documents
from tallymart.llm.repeated_spans import remove_repeats
from tallymart.llm.tasks import text_or_empty
from tallymart.llm.token_counts import count_tokens
from tallymart.llm.url_filter import ALLOW, BLOCK, Rule
from tallymart.llm.vectors import select_valid_vectors
from tallymart.llm.voronoi_knn import INNER_PRODUCT, knn_join
from tallymart.llm.words import tokenizer_file

CONTEXT_TOKENS = 4096
COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Brute-force DuckDB SQL equivalent of top_inner_products.
TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantised to 1/64."""
    valid_vectors = select_valid_vectors(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    quantised = valid_vectors.withColumn(
        "vector", transform("vector", lambda x: floor(64 * x))
    )
    neighbours = knn_join(
        quantised.filter("id % 20 = 0"), quantised, 20, INNER_PRODUCT, "id", "vector"
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find 10 approximate nearest neighbours of every 100th embedding using a permutation index."""
    embeddings = read_table(spark, folder, "embeddings")
    neighbours = build_index(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), 10
    )
    return neighbours.withColumnRenamed("neighbour_id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    predictions = fit_language_model(docs.filter("NOT held_out")).identify(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its lowest document id."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def token_budgets(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and how much of it fits in one context window."""
    docs = read_table(spark, folder, "documents")
    token_counts = count_tokens(
        docs, tokenizer_file(COUNTING_MODEL, tokenizers), CONTEXT_TOKENS
    )
    n_bytes = octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id", n_bytes, "n_tokens", "over_limit", "fit_chars", "fit_tokens"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document stats on repeated spans of 100+ bytes, and a digest of the remaining text."""
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - zeroifnull(octet_length("kept"))).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2(coalesce("kept", lit(b"")), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the filter verdict for each page's URL, using templates fitted on junk-page labels."""
    pages = read_table(spark, folder, "pages")
    tree = url_filter.fit_template_tree(pages, url_filter.is_junk_page(col("html")))
    verdicts = url_filter.judge_urls(pages.select("page_id", "url"), tree, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return training_pieces(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def training_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into training sequences, returning each chunk's token ids and their checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizers)
    chunks = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, CONTEXT_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability, holding a seventh of the documents out of training."""
    scores = score_documents(
        read_table(spark, folder, "documents"), ~_is_held_out(folds=7)
    )
    return scores.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def encoding_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks_path = tokenizer_file(ENCODING_RANKS, tokenizers)
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks_path)
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    """Flag one of ``folds`` folds as held out, using CRC32 so other systems can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
