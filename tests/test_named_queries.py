"""Test named queries against their reference SQL, where available, on generated, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, rows, run_sql, get_reference_sql
from tillroll.plans import named_queries

QUERIES = named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
DATASETS = ["generated", "odd", "empty"]
# Exclude sales_analysis_run because it reports counts even when they are zero.
EMPTY_WITHOUT_INPUT = [
    name for name in QUERIES if name not in [*WITH_SQL, "sales_analysis_run"]
]
ORDERED_QUERIES = [
    "top_products_by_quantity",
    "top_products_by_revenue",
    "revenue_by_country",
    "revenue_by_country_excluding",
    "top_customers",
    "monthly_revenue",
]


@pytest.fixture(scope="module")
def folders(small_data, odd_data, empty_data):
    return dict(zip(DATASETS, (small_data, odd_data, empty_data)))


@pytest.fixture(scope="module")
def outcome(spark, folders):
    """Yield a function that returns a query's dtypes and rows.

    Small queries spend most of their time waiting, so results are prefetched in a thread pool.
    """

    def run_query(name, dataset):
        result_df = QUERIES[name](spark, folders[dataset])
        return result_df.dtypes, rows(result_df)

    cases = [(name, dataset) for name in WITH_SQL for dataset in DATASETS]
    cases += [(name, "empty") for name in EMPTY_WITHOUT_INPUT]
    pool = ThreadPoolExecutor(3)
    futures = {case: pool.submit(run_query, *case) for case in reversed(cases)}
    yield lambda *case: (
        run_query(*case) if futures[case].cancel() else futures[case].result()
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(outcome, folders, name, tables):
    actual_dtypes, actual = outcome(name, tables)
    expected_dtypes, expected = run_sql(
        folders[tables], get_reference_sql(QUERIES[name])
    )
    assert actual_dtypes == expected_dtypes
    assert_same_rows(actual, expected)
    if name in ORDERED_QUERIES:
        assert [row[:-1] for row in actual] == [row[:-1] for row in expected]


@pytest.mark.parametrize("name", EMPTY_WITHOUT_INPUT)
def test_empty_input_returns_no_rows(outcome, name):
    _, actual = outcome(name, "empty")
    assert actual == []
