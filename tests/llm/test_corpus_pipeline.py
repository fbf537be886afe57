"""Test that each stage's output feeds the next, on a synthetic corpus with one case per stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from dockpulse.llm.corpus import read_table
from dockpulse.storage.workspace import materialize
from tests.llm.texts import DOCUMENTS_SCHEMA, generate_text
from tests.rows import collect_records, write_parquet

BOILERPLATE = "All rights reserved by their owners."


def write_corpus(folder, texts, toxic_ids):
    document_schema = pa.schema(
        [*DOCUMENTS_SCHEMA, ("source", pa.string()), ("n_chars", pa.int64())]
    )
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)}
        for doc_id in texts
        if doc_id < 100
    ]
    label_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    write_parquet(
        folder / "documents.parquet", pa.Table.from_pylist(rows, document_schema)
    )
    write_parquet(folder / "labels.parquet", pa.Table.from_pylist(labels, label_schema))
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    toxic_ids = {*range(0, 100, 5), 100}
    texts = {
        doc_id: generate_text(80, doc_id) + " snerk" * (doc_id in toxic_ids)
        for doc_id in range(101)
    }
    texts |= {
        101: f"{generate_text(80, 101)}\n{BOILERPLATE}",
        102: f"{generate_text(80, 102)}\n{BOILERPLATE[:-1]}",
        103: texts[1],
        104: texts[2] + " and two words",
        105: None,
    }
    folder = write_corpus(tmp_path_factory.mktemp("corpus"), texts, toxic_ids)
    results = {"input": read_table(spark, folder, "documents")}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], folder))
    return results


def test_each_filter_drops_expected_documents_and_preserves_schema(stages):
    *stage_ids, packed_ids = (
        {row[0] for row in collect_records(df, "doc_id")} for df in stages.values()
    )
    dropped_ids = [before - after for before, after in zip(stage_ids, stage_ids[1:])]
    assert (
        dropped_ids == [{*range(0, 101, 5)}, {103}, {104}]
        and packed_ids == stage_ids[-1]
    )
    assert all(df.dtypes == stages["input"].dtypes for df in [*stages.values()][:-1])


def test_line_removal_propagates_downstream(stages):
    [(text, n_chars)] = collect_records(
        stages["near_dedup"].filter("doc_id = 102"), "text", "n_chars"
    )
    assert text == generate_text(80, 102) and n_chars == len(text)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, ())).isEmpty()
