"""Test each stage of the document-to-sequence pipeline on targeted inputs and edge cases.

The toxic and low-quality texts in this module are synthetic test data.
"""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    prose,
    with_placeholder_columns,
)
from wattledger.llm.inputs import read_corpus
from wattledger.llm.packing import assemble_sequences
from wattledger.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = prose("passage", 70)
CLEAN_DOCS = {doc_id: prose(doc_id, 150) for doc_id in range(200)}
TOXIC_DOCS = {
    doc_id: f"{prose(doc_id, 70)} stupid worthless idiot {prose(-doc_id, 70)}"
    for doc_id in range(200, 260)
}
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id, 150).replace(" ", "$$$ | ") for doc_id in range(260, 320)
}
DUPLICATE_DOCS = {400: CLEAN_DOCS[1], 401: replace_random_words(CLEAN_DOCS[2], 1, 2)}
SHARED_PASSAGE_DOCS = {
    doc_id: f"{prose(doc_id, 100)} {doc_id} {PASSAGE}" for doc_id in (500, 501)
}


def with_char_count(docs):
    return docs.selectExpr("*", "CAST(length(text) AS bigint) AS n_chars")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
    )
    docs = documents(
        spark,
        [(doc_id, text, "en", f"site{doc_id % 3}") for doc_id, text in texts.items()],
    )
    with_char_count(docs).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in range(320)
        if doc_id % 4
    ]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tables, tmp_path):
    docs = read_corpus(spark, tables, "documents")
    expected = {
        "toxicity": CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS,
        "quality_classifier": CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS,
        "ngram_jaccard_join": CLEAN_DOCS | SHARED_PASSAGE_DOCS,
        "substring_dedup": CLEAN_DOCS
        | SHARED_PASSAGE_DOCS
        | {501: SHARED_PASSAGE_DOCS[501].removesuffix(PASSAGE)},
    }
    assert list(STAGES) == [*expected, "packing"]
    for name, texts in expected.items():
        result_df = materialize(STAGES[name](spark, docs, tables), name)
        assert result_df.dtypes == docs.dtypes
        assert collect_by_id(result_df) == {
            id: (id, text, "en", f"site{id % 3}", len(text))
            for id, text in texts.items()
        }
        docs = result_df
    sequences = collect_by_id(
        assemble_sequences(STAGES["packing"](spark, docs, tables))
    )
    assert {doc_id for row in sequences.values() for doc_id in row.doc_ids} == {
        *CLEAN_DOCS,
        *SHARED_PASSAGE_DOCS,
    }
    corpus_pipeline.main(["--data", tables, "--output", f"{tmp_path}/sequences"])
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/sequences")) == sequences


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(spark, tables, name):
    clean_rows = [
        (100, prose("new", 150)),
        (100, prose("new", 150)),
        (101, prose("long", 50_000)),
        (None, prose(1, 150)),
    ]
    docs = with_char_count(documents(spark, [*enumerate(EDGE_CASE_TEXTS), *clean_rows]))
    docs = with_placeholder_columns(
        docs, "score", "others", "removed_words", "component_id", "ids", "a.b"
    )
    result_df = STAGES[name](spark, docs, tables)
    assert {100, 101} <= {row.doc_id for row in result_df.collect()}
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        assert {row[5:] for row in result_df.collect()} == {tuple(docs.columns[5:])}
    assert STAGES[name](spark, docs.limit(0), tables).collect() == []
