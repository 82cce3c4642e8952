"""Fixtures for the shared Spark session and the sample tables.

`TEST_DATA_DIR` points to the directory containing `sf0.001`, `sf0.01` and `sf0.1`. `TEST_SCALE` selects the scale
factor that most tests use.
"""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gristline.catalog import QUERIES
from gristline.session import get_session
from tests.support import Tables, sample_folder


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = get_session(
        "gristline-tests", local_cores=4, settings={"spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables(spark, request):
    """Provide the sample tables. Planning time dominates small queries, so full-suite runs submit them concurrently."""
    sample_tables = Tables(spark, sample_folder(os.environ.get("TEST_SCALE", "sf0.01")))
    pool = ThreadPoolExecutor(6)
    if sum("tables" in test.fixturenames for test in request.session.items) >= len(
        QUERIES
    ):
        sample_tables.start(QUERIES.values(), pool)
    yield sample_tables
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small test data crosses partition boundaries as large tables do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)
