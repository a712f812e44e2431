"""Every predefined query that can be expressed in SQL matches DuckDB's result on the same tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from rainledger.errors import EmptyBatchError
from rainledger.plans import all_queries
from tests.awkward import write_tables
from tests.support import assert_matches_sql, data_dir

QUERIES = all_queries()

# These are tested separately, against exact results or held-out rows.
APPROXIMATE_QUERIES = {
    "approx_distinct_counts",
    "approx_heavy_stations",
    "approx_rain_quantiles",
    "cluster_station_reliability",
    "impute_missing_rain",
    "predict_station_outages",
    "station_review_sample",
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
INGEST_QUERIES = [
    "append_record_batches",
    "full_etl_run",
    "ingest_api_pages",
    "resume_ingest_after_stop",
]


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def folders(tmp_path_factory, awkward_tables):
    empty_tables_dir = tmp_path_factory.mktemp("empty")
    write_tables(empty_tables_dir)
    return {
        "sample": data_dir("sf0.001"),
        "awkward": awkward_tables,
        "empty": str(empty_tables_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """A future for each selected case. Query planning dominates on tables this small, so cases run concurrently."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_matches_sql(
        results[name, tables].result(), get_reference_sql(name), folders[tables]
    )


@pytest.mark.parametrize(
    "name", [name for name in EXACT_QUERIES if name not in INGEST_QUERIES]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_matches_reference_sql_on_empty_input(results, folders, name, tables):
    assert_matches_sql(
        results[name, tables].result(), get_reference_sql(name), folders[tables]
    )


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
@pytest.mark.parametrize("tables", ["empty"])
def test_approximate_query_returns_no_rows_on_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0


@pytest.mark.parametrize("name", INGEST_QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_ingest_rejects_empty_batch(results, name, tables):
    with pytest.raises(EmptyBatchError):
        results[name, tables].result()
