"""Tests for catalog queries, with setup for comparison to reference SQL on generated, edge-case and empty data."""

import pytest

from starloom.queries.catalog import discover_queries
from tests.background import DATA_SETS, resolve_data_dir, started
from tests.compare import connect

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=DATA_SETS)
def outcomes(request, spark, data_root, tmp_path_factory):
    data_dir = resolve_data_dir(request.param, data_root, tmp_path_factory)
    with started(
        request, {name: query.run for name, query in QUERIES.items()}, data_dir
    ) as results:
        yield results, connect(data_dir)


def test_every_query_documents_its_purpose():
    assert all(query.purpose for query in QUERIES.values())
