"""Tests that each pipeline stage removes exactly the expected content."""

import corpus_pipeline
from gristline.llm.frames import stage
from tests.llm.corpora import EDGE_CASE_ROWS, prose, with_clashing_columns
from tests.support import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = " ".join(prose(100, 30))


def write_corpus(data_dir, rows, items):
    doc_rows = [
        (doc_id, text, "la", None, text and len(text) or 0) for doc_id, text in rows
    ]
    with_clashing_columns(table(SCHEMA, doc_rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table("item_id bigint, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {doc_id: " ".join(prose(doc_id, 200)) for doc_id in range(12)}
    rows = [
        (doc_id, f"{text}\nAll rights reserved") for doc_id, text in clean_texts.items()
    ]
    rows += [
        (20, "1 2 3"),
        (21, "ALL RIGHTS RESERVED"),
        (22, f"{clean_texts[3]} more"),
        (23, f"Before {ITEM}."),
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(tmp_path, rows, [(1, ITEM)])
    df, removed = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_df, df = df, stage(stage_fn(spark, df, data_dir), name)
        assert df.dtypes == input_df.dtypes
        removed.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(df.select("doc_id"))
                .collect()
            )
        )
    assert removed == [[20, 9001, 9002, 9003], [21], [22, 9004], [23]]

    retained_rows = df.collect()
    assert {
        row.doc_id: row.text for row in retained_rows if row.doc_id in clean_texts
    } == clean_texts
    assert all(
        row.n_chars == len(row.text) and row.score == "extra" for row in retained_rows
    )
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, df, data_dir).collect()
    assert len(encoded_rows) == len(retained_rows) and all(
        row.n_tokens == len(row.ids) > 0 for row in encoded_rows
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).isEmpty()
