"""Tests that line deduplication is exact regardless of batch and index run boundaries."""

import random
from collections import defaultdict

import pytest

from gristline.llm import queries, sql
from gristline.llm.line_dedup import (
    LineIndex,
    deduplicate_batch,
    drop_repeated_lines,
    line_keys,
)
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_ROWS, documents, sort_rows
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def brute_force(rows, min_documents):
    def normalize(line):
        return line.encode().strip().lower()

    docs_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_key[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if not normalize(line) or len(docs_by_key[normalize(line)]) < min_documents
        ]
        yield doc_id, "\n".join(retained), len(lines), len(lines) - len(retained)


def test_matches_brute_force_on_edge_case_rows():
    rng = random.Random(1)
    lines = [
        "Home",
        " HOME\t",
        "home\r",
        "Été",
        "été",
        " home",
        "",
        "one id",
        *map(str, range(120)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(60)
    ] + EDGE_CASE_ROWS
    rows += [(70, "only here\n" * 5), (71, "twice the very same row")]
    deduped_df = drop_repeated_lines(documents(rows), min_documents=3)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CLASHING_NAMES,
        "n_lines",
        "n_dropped",
    ]
    actual = deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, 3))


def test_batch_counts_accumulate_across_runs_compactions_and_restarts(spark, tmp_path):
    def open_index():
        return LineIndex(spark, str(tmp_path), min_documents=3, fan_in=2)

    results = [
        deduplicate_batch(open_index(), documents([(n, f"footer\nline {n}")]), n)
        .first()
        .text
        for n in range(4)
    ]
    assert results == ["footer\nline 0", "footer\nline 1", "line 2", "line 3"]

    new_keys_df = line_keys(documents([(4, "footer\nnew"), (5, "new")]))
    (tmp_path / "level0-batches4-4-buckets4-min3-interrupted").mkdir()
    open_index().add(new_keys_df, 4)
    open_index().add(new_keys_df, 4)
    runs = open_index().runs()
    assert [(run.level, run.first_batch, run.last_batch) for run in runs] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert collect_tuples(spark.read.parquet(runs[-1].path), "n") == [(2,)]
    assert open_index().repeated_keys().count() == 1
    assert "Exchange" not in get_physical_plan(open_index().repeated_keys())
    with pytest.raises(ValueError, match="before batch 7"):
        open_index().add(new_keys_df, 7)
    with pytest.raises(ValueError, match="stops counting at 3"):
        LineIndex(spark, str(tmp_path), min_documents=10)


def test_empty_input_returns_no_rows():
    assert drop_repeated_lines(documents([])).isEmpty()


def test_report_matches_reference_sql(tables):
    assert_same_rows(
        tables.result(queries.repeated_line_report),
        tables.expected(sql.REPEATED_LINE_REPORT),
    )
