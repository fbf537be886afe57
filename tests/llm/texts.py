"""Builders for small synthetic documents."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Synthetic edge cases for text splitting and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  they'RE\n\n\n  spaced\N{NO-BREAK SPACE}out \x1c\x85 12345 <|endoftext|> ",
    "ÉCOLE école Straße 漢字かな 👩‍👩‍👧 e\N{COMBINING ACUTE ACCENT} \x00 end",
    "a" * 5000,
]


def words(count, seed):
    """Generate random pseudo-words in which repeated 5-grams are rare."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "vo", "na", "pli", "dor"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(word_count, seed):
    return " ".join(words(word_count, seed))


def documents(spark, rows, **extra_columns):
    """Create a three-partition DataFrame from (doc_id, text) pairs, with constant extra columns."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name, value in extra_columns.items():
        table = table.append_column(name, pa.repeat(value, len(rows)))
    return spark.createDataFrame(table).repartition(3)


def sort_records(rows):
    """Sort tuples with nulls first, matching the order of ``collect_records``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
