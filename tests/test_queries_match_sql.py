"""Check that every query with a reference SQL statement returns exactly the same columns and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, find_queries_with_sql

PACKAGES = ("plans", "streaming", "sources", "operators", "quality", "analytics")
QUERIES = {
    name: pair
    for package in PACKAGES
    for name, pair in find_queries_with_sql(package).items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""

    def compare_with_sql(name: str, data_dir: str) -> None:
        query, reference_sql = QUERIES[name]
        assert_matches_sql(query(spark, data_dir), data_dir, reference_sql)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["archive"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["archive"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("archive", ["sample_archive", "odd_archive", "empty_archive"])
def test_query_matches_reference_sql(comparisons, name, archive):
    comparisons[name, archive].result()
