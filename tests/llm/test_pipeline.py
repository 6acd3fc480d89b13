import collections
import hashlib

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from starsift.llm.corpus import SCHEMAS, store
from tests.llm.texts import EDGE_CASE_DOCUMENTS, SCHEMA, make_document, generate_text
from tests.support import assert_same_rows, write_rows

# Synthetic low-quality documents.
LOW_QUALITY_DOCUMENTS = [
    make_document(200 + n, generate_text(n, 90).upper().replace(" ", "!! "))
    for n in range(12)
]


def write_corpus(corpus_dir, **tables):
    for table in ("documents", "labels"):
        schema = StructType.fromDDL(SCHEMAS[table])
        write_rows(corpus_dir / f"{table}.parquet", schema, tables.get(table, []))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, frame, tmp_path_factory):
    """Run the pipeline on edge-case and low-quality documents and collect each stage's output."""
    high_quality_ids = [5, 6, 7, 8, 9, 11, *range(100, 120)]
    labels = [(n, 1, 0) for n in high_quality_ids] + [
        (n, 0, 0) for n in (12, *range(200, 206))
    ]
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), labels=labels)
    docs = frame(EDGE_CASE_DOCUMENTS + LOW_QUALITY_DOCUMENTS, SCHEMA)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, corpus_dir))
        stage_outputs.append(docs.collect())
    return stage_outputs


def test_each_filter_drops_exactly_the_expected_rows(outputs):
    id_counts = [
        collections.Counter(row[0] for row in rows)
        for rows in (EDGE_CASE_DOCUMENTS + LOW_QUALITY_DOCUMENTS, *outputs)
    ]
    assert set(id_counts[0] - id_counts[1]) == {1, 2, 3, 12, *range(200, 212)}
    assert dict(id_counts[1] - id_counts[2]) == {7: 2, 9: 1, None: 1}
    assert dict(id_counts[2] - id_counts[3]) == {6: 1, 11: 1}
    assert {*map(tuple, outputs[2])} <= {*EDGE_CASE_DOCUMENTS}


def test_mix_upsamples_filtered_corpus_to_150_percent(outputs):
    filtered, mixed = outputs[2:4]
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (filtered, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert mixed[0].__fields__ == filtered[0].__fields__
    assert all(row.n_chars == len(row.text) for row in mixed)


def test_tokenization_of_mixed_rows_is_lossless(outputs):
    expected = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in outputs[3]
    ]
    assert_same_rows([(row.doc_id, row.decoded_sha256) for row in outputs[4]], expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
