"""Check that each named query with a SQL specification matches the result of running that SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from rainfare.registry import named_queries, get_sql_specifications
from tests.support import assert_same_rows

QUERIES = named_queries()
SPECIFICATIONS = get_sql_specifications()


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the queries for this module's selected tests concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, folder: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    folders = {
        case["data"]: request.getfixturevalue(case["data"]).folder for case in cases
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], folders[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SPECIFICATIONS)
@pytest.mark.parametrize("data", ["medium", "distorted", "empty"])
def test_query_matches_sql_specification(request, results, data, name):
    actual = results[name, data].result()
    expected = request.getfixturevalue(data).specified(name)

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0 or data == "empty"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SPECIFICATIONS]
)
@pytest.mark.parametrize("data", ["empty"])
def test_query_without_specification_handles_empty_tables(results, data, name):
    actual = results[name, data].result().to_pylist()

    if name == "approx_trip_quantiles":
        assert [(row["value_count"], row["estimate"]) for row in actual] == [
            (0, None)
        ] * 20
    else:
        assert actual == []
