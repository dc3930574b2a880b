"""Tests for the corpus pipeline, using documents crafted to exercise each stage."""

import pytest

import corpus_pipeline
from tests.llm.texts import generate_text

CONFLICTING_COLUMNS_DDL = "row string, n_dropped_lines string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CONFLICTING_COLUMNS_DDL}"
FOOTER = "All rights are reserved by this site"
QUESTION = generate_text(1000, 20)


@pytest.fixture
def folder(spark, data_dir) -> str:
    spark.createDataFrame([(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_applies_every_stage_and_keeps_clean_documents(spark, folder, tokenizer):
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(6)} | {
        6: generate_text(6, 30_000, vocabulary=10**6)
    }
    rows = [(doc_id, f"{text}\n{FOOTER}", "a") for doc_id, text in clean_texts.items()]
    rows += [
        (10, None, "a"),
        (11, "", None),
        (12, "too short", "a"),
        (13, clean_texts[0], None),
        rows[1],
    ]
    rows += [(14, f"{generate_text(14, 100)} {QUESTION}", "b")]
    docs_df = spark.createDataFrame(
        [
            (doc_id, text, None, source, len(text or ""), "x", "x")
            for doc_id, text, source in rows
        ],
        SCHEMA,
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")

    ids_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        output_df = stage_fn(spark, docs_df, folder)
        assert output_df.dtypes == docs_df.dtypes
        rows = sorted(output_df.collect())
        docs_df = spark.createDataFrame(rows, SCHEMA)
        ids_by_stage.append([row.doc_id for row in rows])
    assert ids_by_stage == [[0, 1, 1, 2, 3, 4, 5, 6, 13, 14]] * 2 + [
        [*clean_texts, 14],
        [*clean_texts],
    ]
    assert rows == [
        (doc_id, text, None, "a", len(text), "x", "x")
        for doc_id, text in clean_texts.items()
    ]

    encoded = {
        row.doc_id: row.ids for row in corpus_pipeline.run(spark, folder).collect()
    }
    assert encoded == {
        doc_id: tokenizer.encode(text).ids for doc_id, text in clean_texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
