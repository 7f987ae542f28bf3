"""Tests that each query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from remitscope.queries.sql import statement_names
from tests.comparing import check_query

# These queries return rows even for empty input: one totals row and one row per source, respectively.
EMPTY_INPUT_ROW_COUNTS = {"files_to_reports": 1, "load_staging": 3}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, dirty_folder, empty_folder):
    """Run the selected comparisons in a thread pool, since small queries leave most cores idle."""
    folders = {"sample": sample_folder, "dirty": dirty_folder, "empty": empty_folder}
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(check_query, spark, name, folders[dataset])
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "dirty", "empty"])
@pytest.mark.parametrize("name", statement_names())
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
