"""Check every query that has an exact result against its reference SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from gristline import jobs
from gristline.catalog import QUERIES
from tests.support import Tables, assert_same_rows, sample_folder

STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}.")
    if module.name.endswith(".sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper()
}
EXACT_QUERIES = sorted(STATEMENTS.keys() & QUERIES.keys())


@pytest.fixture(scope="module")
def odd_tables(spark):
    """Provide small edge-case tables containing nulls, duplicate rows and duplicate keys."""
    if not sample_folder("odd").exists():
        pytest.skip("The sample tables have no folder `odd`.")
    tables = Tables(spark, sample_folder("odd"))
    with ThreadPoolExecutor(4) as pool:
        tables.start((QUERIES[name] for name in EXACT_QUERIES), pool)
        yield tables


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(tables, name):
    result = tables.result(QUERIES[name])
    assert_same_rows(result, tables.expected(STATEMENTS[name]))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql_with_nulls_and_duplicates(odd_tables, name):
    assert_same_rows(
        odd_tables.result(QUERIES[name]), odd_tables.expected(STATEMENTS[name])
    )
