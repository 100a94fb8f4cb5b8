"""The whole corpus pipeline, and operators on empty tables and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabforge.llm import html_text, packing, quality_model, warc

DOCS = "doc_id long, text string, lang string, source string, score long"
LABELS = "doc_id long, quality int, toxic int"


def _sentence(seed: int) -> str:
    return " ".join(f"word{(seed * 31 + i * i) % 997}" for i in range(40)) + "."


# Made-up texts: exact and near copies, repeated rows, null, empty and very long ones, and a column
# named like one that the classifier adds.
ROWS = ([(i, _sentence(i), "en", "web", i) for i in range(20)]
        + [(100 + i, _sentence(i), "en", "book", None) for i in range(5)]
        + [(200, _sentence(0) + " end", "en", "web", 1), (3, _sentence(3), "en", "web", 3),
           (300, None, None, None, None), (301, "", "en", "web", 1),
           (302, " ".join(_sentence(i) for i in range(1000, 1500)), "de", "book", 2)])


def _write(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")


def test_pipeline_packs_one_document_of_every_group(spark, scratch):
    # Without labels nothing is rejected, so the expected documents are known.
    _write(spark, scratch, ROWS, [])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.simpleString() == spark.createDataFrame([], DOCS).schema.simpleString()
    packed = corpus_pipeline.run(spark, scratch)
    kept = {(r.doc_id, r.text) for r in docs.collect()}
    texts = [text for _, text in kept]
    assert kept <= {row[:2] for row in ROWS} and len(set(texts)) == len(texts)
    assert not {_sentence(0), _sentence(0) + " end"} <= set(texts)
    rows = packed.collect()
    filled = {}
    for row in rows:
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in filled.values():
        pieces.sort()
        assert [start for start, _ in pieces] == [
            sum(length for _, length in pieces[:i]) for i in range(len(pieces))]
        assert sum(length for _, length in pieces) <= 4096
    assert {row.doc_id for row in rows} == {doc_id for doc_id, _ in kept}


def test_pipeline_of_empty_tables_is_empty(spark, scratch):
    _write(spark, scratch, [], [])
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.isEmpty()
    assert set(packing.pack_documents(spark.createDataFrame([], DOCS)).columns) <= set(packed.columns)


@pytest.mark.parametrize("labels", [[], [(i, i % 2, None) for i in range(20)] + [(None, 1, 1), (4, None, 0)]])
def test_every_odd_text_gets_a_quality_score(spark, labels):
    docs = spark.createDataFrame(ROWS, DOCS)
    labels = spark.createDataFrame(labels, LABELS)
    scores = quality_model.score_quality(docs, labels).collect()
    assert sorted(r.doc_id for r in scores) == sorted(row[0] for row in ROWS)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores)
    kept = quality_model.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in scores if r.predicted)
    assert quality_model.score_quality(docs.filter(F.lit(False)), labels).isEmpty()


def test_empty_tables_of_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_pages(pages).isEmpty()
    index = warc.write_archives(pages, f"{scratch}/archives")
    assert index.isEmpty() and warc.read_archives(index, f"{scratch}/archives").isEmpty()
