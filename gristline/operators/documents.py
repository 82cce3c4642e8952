"""Parse stored web documents into rows: HTML tables, JSON item lists and CSV bodies."""

from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    from_json,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from gristline.functions.arrays import evaluate_once
from gristline.functions.literals import ColumnOrName
from gristline.functions.strings import strip

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class _HtmlTableParser(HTMLParser):
    """Parse the first table with the given CSS class into `rows` of (tag, text fragments) cells.

    Closing tags for cells and rows are optional. Text in a nested table is appended to the enclosing cell.
    """

    def __init__(self, css_class: str):
        super().__init__()
        self.rows: list[list[tuple[str, list[str]]]] = []
        self._classes = css_class.split()
        self._is_found = False
        self._depth = 0
        self._row = self._cell = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table":
            if (
                self._depth
                or not self._is_found
                and (dict(attrs).get("class") or "").split() == self._classes
            ):
                self._is_found, self._depth = True, self._depth + 1
        elif self._depth == 1 and tag in ("tr", "td", "th"):
            if tag == "tr" or self._row is None:
                self._row, self._cell = [], None
                self.rows.append(self._row)
            if tag != "tr":
                self._cell = []
                self._row.append((tag, self._cell))

    def handle_endtag(self, tag: str) -> None:
        if self._depth == 1 and tag in ("td", "th"):
            self._cell = None
        elif self._depth == 1 and tag in ("tr", "thead", "tbody", "tfoot", "table"):
            self._row = self._cell = None
        if self._depth and tag == "table":
            self._depth -= 1

    def handle_data(self, data: str) -> None:
        if self._cell is not None and self.cdata_elem is None:
            self._cell.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat `<![` as the start of a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i)

    def read(self, page: str) -> dict:
        """Return the table's `header` and data `rows`. If the page is truncated mid-row, that row is dropped."""
        self.feed(page)
        complete_rows = self.rows if self._row is None else self.rows[:-1]

        def get_cell_texts(row: list, cell_tag: str) -> list[str]:
            return [
                "".join(fragments).rstrip() for tag, fragments in row if tag == cell_tag
            ]

        header = next(
            filter(None, (get_cell_texts(row, "th") for row in complete_rows)), []
        )
        return {
            "header": header,
            "rows": [get_cell_texts(row, "td") for row in complete_rows],
        }


def _normalise_header(header: Column) -> Column:
    return transform(
        header, lambda name: lower(regexp_replace(strip(name), r"(?U)\s+", "_"))
    )


def parse_html_table(pages: DataFrame, body_column: str, css_class: str) -> DataFrame:
    """Parse each page's first table matching `css_class` into rows of `row_no`, `cells` and a normalised `header`.

    Cell text has tags and trailing whitespace removed and entities decoded. Each page is parsed once. Pages
    without a matching table produce no rows.
    """
    string_list_type = pa.list_(pa.string())

    @arrow_udf("struct<header: array<string>, rows: array<array<string>>>")
    def parse_first_table(bodies: pa.Array) -> pa.Array:
        tables = [
            _HtmlTableParser(css_class).read(page or "") for page in bodies.to_pylist()
        ]
        return pa.array(
            tables,
            pa.struct({"header": string_list_type, "rows": pa.list_(string_list_type)}),
        )

    return (
        pages.withColumn("_table", parse_first_table(body_column))
        .withColumn("header", _normalise_header(col("_table.header")))
        .select("*", posexplode_outer("_table.rows").alias("row_no", "cells"))
        .drop(body_column, "_table")
        .filter("size(cells) > 0")
    )


def parse_csv_body(files: DataFrame, body_column: str) -> DataFrame:
    """Parse unquoted CSV into data rows of `row_no`, `cells` and a normalised `header` taken from the first line."""
    header_line = regexp_extract(body_column, r"\A[^\r\n]*", 0)
    return (
        files.withColumn("header", _normalise_header(split(header_line, ",")))
        .select("*", posexplode(split(body_column, r"\r?\n")).alias("row_no", "_line"))
        .filter("row_no > 0 AND _line != ''")
        .withColumn("cells", split("_line", ","))
        .drop(body_column, "_line")
    )


def parse_strict_json(body_column: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object using a struct schema, returning null unless the entire text is valid.

    `from_json` ignores trailing content and may return partial results on error. To detect this, the body is
    wrapped with a trailing sentinel field that is only parsed if the body is complete.
    """
    wrapped = concat(lit('{"body": '), body_column, lit(', "complete": true}'))
    parsed = from_json(
        wrapped, f"body {schema}, complete boolean", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        parsed, lambda envelope: when(envelope["complete"], envelope["body"])
    )
