"""Pipeline that turns raw documents into packed training sequences.

Toxic documents are filtered first, so deduplication never keeps one in place of a clean copy.
Duplicate lines are removed next, because shared boilerplate makes different documents look alike.
Near-duplicate documents are then deduplicated and the result is packed. Each stage is materialized
before the next reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.corpus import read_table
from dockpulse.llm.line_dedup import drop_duplicate_lines
from dockpulse.llm.near_duplicates import drop_near_duplicates
from dockpulse.llm.packing import pack_sequences, piece_index
from dockpulse.llm.queries import END_OF_DOCUMENT_ID, PACKING_VOCABULARY
from dockpulse.llm.toxicity import drop_toxic, fit_toxicity
from dockpulse.llm.vocabulary import vocabulary_file
from dockpulse.storage.workspace import materialize


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_docs, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left empty."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    vocabulary = vocabulary_file(PACKING_VOCABULARY)
    return piece_index(pack_sequences(docs, vocabulary, END_OF_DOCUMENT_ID))


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
