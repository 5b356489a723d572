"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from showloom import Store
from tests.odd_catalog import edge_case_catalog
from tests.support import start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset paths for three generated scale factors, edge cases and empty tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **edge_case_catalog()),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def rows_of(
    request, spark: SparkSession, folders: dict[str, str]
) -> Callable[..., list]:
    """Return a lookup of collected rows for each (query, dataset) pair in the module's ``RUNS``.

    Queries run concurrently because stage latency dominates their runtime on small datasets.
    """

    def run_query(query: Callable, dataset: str) -> list:
        return query(spark, folders[dataset]).collect()

    cases = [
        (query, dataset)
        for query, datasets in request.module.RUNS.items()
        for dataset in datasets
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {case: pool.submit(run_query, *case) for case in cases}
    return lambda query, dataset: futures[query, dataset].result()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
