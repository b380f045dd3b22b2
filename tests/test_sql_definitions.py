"""Compare every query that has an exact result with its independent DuckDB reference SQL."""

import pytest

from floorcast.queries.definitions import SQL_QUERY_NAMES
from floorcast.queries.directory import QUERIES
from tests.support import assert_same_rows, run_reference_sql, run_queries


@pytest.fixture(scope="module", params=["supplied", "made_up"])
def folder(request):
    if request.param == "supplied":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    return request.getfixturevalue("made_up_market")


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run only the queries whose tests were selected and return their results."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    return run_queries(
        spark, folder, sorted({item.callspec.params["name"] for item in selected_tests})
    )


@pytest.mark.parametrize("name", sorted(SQL_QUERY_NAMES.intersection(QUERIES)))
def test_query_matches_reference_sql(folder, results, name):
    columns, expected = run_reference_sql(folder, name)
    result = results[name].result()
    assert result.column_names == columns
    assert_same_rows([tuple(row.values()) for row in result.to_pylist()], expected)
