"""Compare the named queries with their DuckDB SQL equivalents on sample data, edge cases and empty tables."""

import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest

from feedloom import catalog
from tests import odd_rows
from tests.support import assert_same_rows, run_sql, write_dataset

QUERIES = catalog.get_named_queries()

# Maps each query with a column that can't be expressed in SQL to the statement covering its remaining columns.
PARTIAL_SQL_EQUIVALENTS = {
    "dim_author_load": "authors_without_keys",
    "dim_domain_load": "domains_without_keys",
    "tag_bridge_load": "tag_links_without_keys",
    "concurrent_source_loads": "loaded_facts_without_keys",
    "quality_gate_daily": "gate_outcome_without_message",
}
CASES = list(
    itertools.product(
        ["sample", "odd", "empty"],
        [*catalog.load_sql_statements(), *PARTIAL_SQL_EQUIVALENTS],
    )
)


def compare(spark, data_dir, name):
    expected = run_sql(
        data_dir, catalog.load_sql_statement(PARTIAL_SQL_EQUIVALENTS.get(name, name))
    )
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(
        (
            result.select(*expected.column_names)
            if name in PARTIAL_SQL_EQUIVALENTS
            else result
        ),
        expected,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Yield futures for the selected comparisons, run in a thread pool because each small query uses only one core."""
    data_dirs = {
        "sample": sample_dir,
        "odd": write_dataset(tmp_path_factory.mktemp("odd"), **odd_rows.tables()),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (dataset, name): pool.submit(compare, spark, data_dirs[dataset], name)
        for dataset, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_equivalent(comparisons, case):
    comparisons[case].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
