"""Run many small queries concurrently, since query planning rather than task execution dominates their runtime."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_data import write_odd_sources
from tests.rows import write_sources

DATA_SETS = ("sf0.001", "odd rows", "no rows")


def resolve_data_dir(
    name: str, data_root: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    builders = {"odd rows": write_odd_sources, "no rows": write_sources}
    return (
        builders[name](str(tmp_path_factory.mktemp("data")))
        if name in builders
        else f"{data_root}/{name}"
    )


@contextmanager
def started(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    data_dir: str,
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the queries referenced by the `name` parameter of the requesting module's selected tests."""
    spark = request.getfixturevalue("spark")
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    selected_names = {test.callspec.params.get("name") for test in tests}

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(run_query, name)
            for name in queries
            if name in selected_names
        }
    finally:
        pool.shutdown(cancel_futures=True)
