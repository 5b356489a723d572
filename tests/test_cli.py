"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

import json

import pytest

from showloom import Store
from showloom.cli import main
from showloom.plans.ingest import HEADER_LINE
from tests.support import assert_rows, make_document, record, write_tables


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_csv_to_report_end_to_end(spark, run, tmp_path):
    (tmp_path / "csv").mkdir()
    lines = [HEADER_LINE, record("s1"), record("s2", cast_list="Ann")]
    (tmp_path / "csv" / "titles.csv").write_text("\n".join(lines))
    assert run("run", tmp_path / "csv", tmp_path / "root") == 0
    statement = "FROM q1_top_actors_per_num_shows"
    assert (
        run("sql", tmp_path / "root" / "views", statement, "--output", tmp_path / "out")
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out")), [("Ann", 2), ("Bo", 1)])


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", raw_titles=[make_document(1), make_document(2, title=None)]
    )
    spark.read.parquet(f"{data_dir}/raw_titles.parquet").write.parquet(
        str(tmp_path / "landing")
    )
    run("stream", tmp_path / "landing", tmp_path / "store", "--job", "clean")
    assert Store(spark, str(tmp_path / "store")).current()["clean_titles"].count() == 1
