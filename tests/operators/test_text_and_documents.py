import math

import numpy as np
import pytest
from gristline.operators import documents, images
from gristline.operators.cleaning import InvalidInputError
from tests.support import table, collect_tuples


def test_parse_html_table_reads_first_table_with_matching_class():
    # These pages are synthetic test data.
    page = """
        <table class="other"><tr><td>no</td></tr></table>
        <TABLE id=x class='wide list'><tr><th> Postal\ncode </th><th>Name</th></tr>
        <tr class="odd"><td> A&lt;b&gt;</td><td><a href="#">Caf&eacute;</a> &amp;amp;&nbsp;\n</td></tr></TABLE>
        <table class="wide list"><tr><td>second</td></tr></table>
    """
    df = documents.parse_html_table(
        table("body string", zip([page, "<p>none</p>", "", None])), "body", "wide list"
    )
    assert collect_tuples(df) == [(["postal_code", "name"], 1, [" A<b>", "Café &amp;"])]


def test_html_comments_quoted_brackets_omitted_end_tags_and_nested_tables():
    # These tables are synthetic test data; the last one is intentionally truncated.
    expected_by_body = {
        "<!-- <tr><td>old</td></tr> --><tr><td><a title='a>b'>B</a></td></tr></table>": [
            ["B"]
        ],
        "<tr><td>a<td>b<tr><td>c</table>": [["a", "b"], ["c"]],
        "<tr><td>a<table><tr><td>b</td></tr></table></td></tr><tr><td>c</td></tr></table>": [
            ["ab"],
            ["c"],
        ],
        "<tr><td>whole</td></tr><tr><td>ha": [["whole"]],
    }
    pages_df = table(
        "page int, body string",
        enumerate(f"<table class=t>{body}" for body in expected_by_body),
    )
    expected = [
        (page, cells)
        for page, rows in enumerate(expected_by_body.values())
        for cells in rows
    ]
    assert (
        collect_tuples(
            documents.parse_html_table(pages_df, "body", "t"), "page", "cells"
        )
        == expected
    )


def test_parse_csv_body_treats_only_first_line_as_header():
    df = documents.parse_csv_body(
        table("body string", zip(["A B,C\r\nA B,C\r\n\n1,\n", "only header"])), "body"
    )
    assert collect_tuples(df, "row_no", "cells", "header") == [
        (1, ["A B", "C"], ["a_b", "c"]),
        (3, ["1", ""], ["a_b", "c"]),
    ]


def test_parse_strict_json_returns_null_for_malformed_documents():
    # All bodies after the first two are intentionally malformed.
    bodies = [
        '{"a": [1], "b": 2}',
        ' {"a": [1]}\n',
        '{"a": [1], "b": 2',
        '{"a": [1]}}',
        '{"a": [1]} x',
        "{'a': [1]}",
        "",
        None,
    ]
    df = table("body string", zip(bodies)).select(
        documents.parse_strict_json("body", "struct<a: array<int>>")["a"]
    )
    assert [a for (a,) in df.collect()] == [[1], [1]] + [None] * 6


def test_to_tensor_handles_mixed_image_sizes():
    images_df = table(
        "id int, height int, width int, channels int, pixels array<smallint>",
        [
            (1, 1, 2, 1, [0, 255]),
            (2, 1, 1, 3, [255, 0, 51]),
            (3, 2, 2, 1, [1]),
            (4, None, None, None, None),
        ],
    )
    greyscale_row, rgb_row = collect_tuples(
        images_df.filter(images.is_readable()),
        "id",
        images.to_tensor(1, 4),
        images.to_tensor(1, 4, "bilinear"),
    )
    assert greyscale_row == (1, [0, 0, 1, 1], pytest.approx([0, 0.25, 0.75, 1]))
    assert rgb_row[1] == pytest.approx(
        np.repeat([0.515 / 0.229, -0.456 / 0.224, -0.206 / 0.225], 4)
    )


def test_apply_network_handles_partial_final_batch():
    df = table("x array<double>", [([float(n), 1.0],) for n in range(9)]).coalesce(1)
    outputs = collect_tuples(
        df, images.apply_network("x", lambda: lambda x: np.hypot(*x.T), batch_size=2)[0]
    )
    assert outputs == [pytest.approx((math.hypot(n, 1),)) for n in range(9)]


def test_apply_network_processes_tensors_in_bounded_chunks(spark):
    shape_exprs = "1 AS height", "1 AS width", "1 AS channels"
    images_df = spark.range(0, 200, 1, 1).selectExpr(
        "id", *shape_exprs, "array(smallint(id)) AS pixels"
    )

    def predict(tensors):
        return np.column_stack(
            [tensors.mean(axis=1) * 255, np.full(len(tensors), tensors.size)]
        )

    outputs = collect_tuples(
        images_df,
        "id",
        images.apply_network(images.to_tensor(100, 100), lambda: predict),
    )
    assert [intensity for _, (intensity, _) in outputs] == pytest.approx(range(200))
    assert max(chunk_size for _, (_, chunk_size) in outputs) <= 510_000
