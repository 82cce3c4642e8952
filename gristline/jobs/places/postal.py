"""Extract postal areas from stored HTML pages and CSV coordinate files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, when

from gristline.functions.strings import fill_from_column
from gristline.operators.documents import parse_csv_body, parse_html_table
from gristline.operators.ordering import Order, first_per_key, latest_per_key
from gristline.plans.lineage import checkpoint_rows
from gristline.reporting import report
from gristline.sources.tables import load_table

HTML_CONTENT_TYPE = "text/html"
CSV_CONTENT_TYPE = "text/csv"
TABLE_CLASS = "wikitable sortable"
NOT_ASSIGNED = "Not assigned"


def _filter_by_content_type(responses: DataFrame, content_type: str) -> DataFrame:
    return responses.filter(col("content_type") == content_type)


def _get_latest_downloads(responses: DataFrame) -> DataFrame:
    """Return each URL's latest response with a non-null body, if it is HTML or CSV.

    Other content types take part in deduplication, but their bodies are nulled to avoid shuffling them.
    """
    supported_body = when(
        col("content_type").isin(HTML_CONTENT_TYPE, CSV_CONTENT_TYPE), col("body")
    )
    downloads = responses.dropna(subset=["body"]).withColumn("body", supported_body)
    return latest_per_key(downloads, ["url"], "fetched_at", desc("response_id")).dropna(
        subset=["body"]
    )


def parse_postal_coordinates(responses: DataFrame, precedence: Order) -> DataFrame:
    """Return the first valid `latitude` and `longitude` per `postal_code`, ordering files by `precedence`."""
    csv_rows = parse_csv_body(
        _filter_by_content_type(responses, CSV_CONTENT_TYPE), "body"
    ).selectExpr(
        "*",
        "cells[0] AS postal_code",
        "try_cast(get(cells, 1) AS double) AS latitude",
        "try_cast(get(cells, 2) AS double) AS longitude",
    )
    valid_rows = csv_rows.filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
    return first_per_key(valid_rows, ["postal_code"], [*precedence, "row_no"]).select(
        "postal_code", "latitude", "longitude"
    )


def parse_postal_neighborhoods(html_rows: DataFrame) -> DataFrame:
    """Concatenate `neighborhoods` in page order per `postal_code` and `borough`, skipping unassigned boroughs."""
    entries = (
        html_rows.filter("size(cells) = 3")
        .selectExpr(
            "url",
            "row_no",
            "cells[0] AS postal_code",
            "get(cells, 1) AS borough",
            "cells[2] AS neighborhood",
        )
        .filter(col("borough") != NOT_ASSIGNED)
        .withColumn(
            "neighborhood", fill_from_column("neighborhood", NOT_ASSIGNED, "borough")
        )
    )
    neighborhoods_expr = "listagg(neighborhood, ', ') WITHIN GROUP (ORDER BY url, row_no) AS neighborhoods"
    return entries.groupBy("postal_code", "borough").agg(expr(neighborhoods_expr))


def _extract_headers(html_rows: DataFrame, downloads: DataFrame) -> DataFrame:
    """Count rows per content type and header to surface schema drift, since cells are read by position."""
    csv_rows = parse_csv_body(
        _filter_by_content_type(downloads, CSV_CONTENT_TYPE), "body"
    )
    return html_rows.unionByName(csv_rows).groupBy("content_type", "header").count()


def build_postal_areas(responses: DataFrame) -> DataFrame:
    """Build postal areas from the latest download of each URL, dropping areas without coordinates."""
    downloads = checkpoint_rows(_get_latest_downloads(responses))
    html_rows = checkpoint_rows(
        parse_html_table(
            _filter_by_content_type(downloads, HTML_CONTENT_TYPE), "body", TABLE_CLASS
        )
    )
    report(
        "Column names in the postal downloads", _extract_headers(html_rows, downloads)
    )
    return parse_postal_neighborhoods(html_rows).join(
        parse_postal_coordinates(downloads, ["url"]), "postal_code"
    )


def postal_areas_from_html(spark: SparkSession, tables: str) -> DataFrame:
    """Return each postal area in the stored pages with its borough, neighborhoods and coordinates."""
    return build_postal_areas(load_table(spark, tables, "web_responses"))
