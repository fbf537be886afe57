"""Named queries over the corpus tables, each with the signature ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels`` and ``embeddings`` as ``<table>.parquet``.
Vocabularies are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.bpe import decode_documents, encode_documents
from dockpulse.llm.corpus import read_table
from dockpulse.llm.line_dedup import remove_duplicate_lines
from dockpulse.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from dockpulse.llm.neighbors import build_index, search_index
from dockpulse.llm.packing import pack_sequences, piece_index
from dockpulse.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity
from dockpulse.llm.vocabulary import vocabulary_file

PACKING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 1

# DuckDB reference query: builds exact groups by comparing all document pairs that share a shingle.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 4, 1) + 1)
    ]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = vocabulary_file(PACKING_VOCABULARY)
    return piece_index(pack_sequences(documents, vocabulary, END_OF_DOCUMENT_ID)).drop(
        "token_ids"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines within edit distance 1 of an earlier line."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents"))


def _sha256_of_ids(ids: pa.Array) -> pa.Array:
    digests = (
        hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids
    )
    return pa.array(digests, pa.string())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    vocabulary = vocabulary_file(MULTILINGUAL_VOCABULARY)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    token_checksums = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_of_ids, "string")("ids").alias("ids_sha256"),
    )
    decoded_checksums = decode_documents(encoded, vocabulary).select(
        F.col("doc_id").alias("decoded_id"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("decoded_id"))
    return token_checksums.join(decoded_checksums.distinct(), join_condition).drop(
        "decoded_id"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(build_index(embeddings), embeddings.filter("vec_id % 100 = 0"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with 20% of the labels held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
