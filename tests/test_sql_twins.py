"""SQL parity tests: every query with a SQL equivalent must exactly match DuckDB's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playlake.registry import QUERIES
from tests.comparing import STATEMENTS, assert_same_table, run_sql

# Spark session and archive fixture names for each setting.
SETTINGS = {
    "sample": ("spark", "sample_archive"),
    "awkward": ("spark", "awkward_archive"),
    "unbroadcast": ("unbroadcast_spark", "awkward_archive"),
    "empty": ("spark", "empty_archive"),
}


def compare(name: str, session, data_dir: str) -> None:
    assert_same_table(
        QUERIES[name](session, data_dir), run_sql(data_dir, STATEMENTS[name])
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each uses only one core on inputs this small."""
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            setting = item.callspec.params["setting"]
            futures[name, setting] = pool.submit(
                compare, name, *map(request.getfixturevalue, SETTINGS[setting])
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SETTINGS)
@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(comparisons, name, setting):
    comparisons[name, setting].result()
