import datetime as dt
import zipfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gristline.sources import (
    archives,
    database,
    delimited,
    folders,
    sparse_text,
    tables,
)
from tests.support import png, table, collect_tuples, write_files


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    schema = "id int, name string, seen timestamp_ntz"
    names = [
        "",
        None,
        " padded ",
        'say "hi", ok',
        "two\nlines",
        "back\\slash\\",
        "N/A",
        "#é" * 3000,
        "id",
    ]
    df = table(
        schema,
        [
            (key, name, dt.datetime(2019, 1, 2, 3, 4, 5, 678901))
            for key, name in enumerate(names)
        ],
    )
    delimited.write_csv(df, str(tmp_path / "out"))
    assert collect_tuples(
        delimited.read_csv(spark, str(tmp_path / "out"), schema, multiline=True)
    ) == collect_tuples(df)


def test_csv_headers_are_matched_by_normalized_name(spark, tmp_path):
    folder = write_files(
        tmp_path, {"teams.csv": 'Extra,"Current \nRank",Team\nx,N/A,"A, B"\nx,3,Team\n'}
    )
    result_df = delimited.read_csv(
        spark, folder, "team string, current_rank int", multiline=True, null_value="N/A"
    )
    assert collect_tuples(result_df) == [("A, B", None), ("Team", 3)]
    inferred_df = delimited.read_csv(spark, folder, multiline=True, null_value="N/A")
    assert inferred_df.dtypes == [
        ("extra", "string"),
        ("current_rank", "int"),
        ("team", "string"),
    ]
    with pytest.raises(ValueError, match="lacks the columns coach"):
        delimited.read_csv(spark, folder, "coach string", multiline=True)


@pytest.mark.parametrize(
    "texts",
    [
        ["a_id,b\n1,2", "b,a_id\n1,2"],
        ["A Id,B\n1,2", "B,A Id\n1,2"],
        ["a_id,b\n1,oops"],
    ],
)
def test_csv_read_fails_on_inconsistent_column_order_or_malformed_values(
    spark, tmp_path, texts
):
    files = {f"{index}.csv": text for index, text in enumerate(texts)}
    with pytest.raises((Py4JJavaError, PySparkException)):
        delimited.read_csv(
            spark, write_files(tmp_path, files), "a_id int, b int"
        ).collect()


def test_zipped_csv_columns_are_aligned_by_name(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.writestr(
            "s/2.csv", '﻿Name,Price,Unknown\r\n"two\nlines, quoted",7.5,x\r\n'
        )
        archive.writestr("s/1.CSV", "price\n1\n\n2\n")
        archive.writestr("notes.txt", "price\n99\n")
        archive.writestr("empty.csv", "")
    with zipfile.ZipFile(tmp_path / "b.zip", "w") as archive:
        archive.writestr("3.csv", "row_id,price\n70,\n")
    result_df = archives.read_zipped_csv(
        spark, str(tmp_path), "row_id bigint, name string, price double", "row_id"
    )
    assert collect_tuples(result_df) == [
        (0, None, 1),
        (1, None, 2),
        (2, "two\nlines, quoted", 7.5),
        (70, None, None),
    ]
    assert tables.detect_format(spark, str(tmp_path)) == "zip"


def test_jdbc_read_is_partitioned_by_key_range(spark, tmp_path):
    # Derby runs embedded in the test JVM and does not open a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:billing;create=true"
    rows = [(2**40 + n, n % 3, 1, "lite" if n else None) for n in range(40)]
    table(
        "INVOICE_ID bigint, CUSTOMER_ID int, INVOICE_ITEM_ID int, INVOICE_ITEM string",
        rows,
    ).write.jdbc(url, "invoices")
    result_df = tables.read_table(
        spark, tables.locate_table(spark, url, "invoices"), "invoices"
    )
    assert (
        collect_tuples(result_df) == rows
        and result_df.rdd.getNumPartitions() == 16
        and result_df.dtypes[1] == ("customer_id", "bigint")
    )
    assert database.read_database(
        spark, url, "(SELECT * FROM invoices WHERE 1 = 0) nothing", "invoice_id"
    ).isEmpty()


def test_text_files_are_labelled_by_parent_folder(spark, tmp_path):
    # The second file deliberately contains invalid UTF-8.
    root = write_files(
        tmp_path / "my corpus",
        {"pos/a+b é.txt": "Très\nbien", "neg/1.txt": b"bad \xff"},
    )
    expected = [
        (0, "bad �", "neg", "neg/1.txt"),
        (1, "Très\nbien", "pos", "pos/a+b é.txt"),
    ]
    assert collect_tuples(folders.read_text_folders(spark, root)) == expected


def test_text_reader_includes_empty_and_hidden_files(spark, tmp_path):
    root = write_files(
        tmp_path, {"_drafts/a.txt": "a", "pos/_b.txt": "b", "pos/c.txt": ""}
    )
    documents = collect_tuples(
        folders.read_text_folders(spark, root), "doc_id", "text", "source"
    )
    assert documents == [(0, "a", "_drafts"), (1, "b", "pos"), (2, "", "pos")]


def test_image_reader_decodes_pixels_in_rgb_order(spark, tmp_path):
    files = {
        "a/colour.png": png([[(1, 2, 3), (250, 251, 252)]]),
        "a/grey.png": png([[0], [100]]),
        "b/_DSC1.png": png([[7]]),
        "b/bad.png": "no",
        "b/empty.png": "",
        "b/x.txt": "no",
    }
    assert collect_tuples(
        folders.read_image_folders(spark, write_files(tmp_path, files), ".png")
    ) == [
        ("a/colour.png", 1, 2, 3, [1, 2, 3, 250, 251, 252]),
        ("a/grey.png", 2, 1, 1, [0, 100]),
        ("b/_DSC1.png", 1, 1, 1, [7]),
        ("b/bad.png", None, None, None, None),
        ("b/empty.png", None, None, None, None),
    ]


def test_sparse_text_round_trip(spark, tmp_path):
    df = table("label int, values array<smallint>", [(3, [0, 7, 0]), (0, [0, 0, 0])])
    sparse_text.write_sparse_text(df, "label", "values", str(tmp_path / "lines"))
    assert collect_tuples(spark.read.text(str(tmp_path / "lines"))) == [
        ("0",),
        ("3 2:7",),
    ]
    result_rows = sparse_text.read_sparse_text(
        spark, str(tmp_path / "lines"), 3
    ).collect()
    assert sorted(
        (row.label, list(row.features)) for row in result_rows
    ) == collect_tuples(df)
