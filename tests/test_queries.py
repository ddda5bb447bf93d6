"""Compare each catalog query with its reference SQL on realistic, edge-case and empty tables."""

import sys

import pytest

from pairloom.plans import raw_topic
from pairloom.plans.catalog import QUERIES
from tests.helpers import to_multiset, run_sql, prefetch_test_results

SHARED_SQL = dict.fromkeys(
    ["match_pairs", "stream_match_pairs", "validate_and_pair_replay"],
    raw_topic.PAIRS_SQL,
)


def get_reference_sql(query_name):
    module = sys.modules[QUERIES[query_name].__module__]
    return SHARED_SQL.get(query_name) or getattr(
        module, f"{query_name.upper()}_SQL", None
    )


@pytest.fixture(scope="module")
def results(spark, request, data_dirs):
    yield from prefetch_test_results(
        request, lambda name, tables: QUERIES[name](spark, data_dirs[tables]).toArrow()
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, request, data_dirs, name, tables):
    expected = run_sql(data_dirs[tables], get_reference_sql(name))
    actual = results[request.node.name].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    assert actual.num_rows > 0 or tables == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_sql_handles_edge_case_and_empty_input(
    results, request, name, tables
):
    row_count = results[request.node.name].result().num_rows
    empty_input_counts = {"generate_and_pair_load_test": 1, "sampled_pair_yield": 7}
    assert (
        row_count > 0
        if tables == "awkward"
        else row_count == empty_input_counts.get(name, 0)
    )
