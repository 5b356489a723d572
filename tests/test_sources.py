"""Tests for readers, writers, scratch tables and the store. The malformed files are synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from showloom.concurrency import run_concurrently
from showloom.model import DOCUMENT_SCHEMA
from showloom.session import changed_settings
from showloom.sources import scratch
from showloom.sources.csv_files import read_csv, read_record_texts, write_csv
from showloom.sources.documents import Source, read_documents
from showloom.sources.store import PublishConflict
from tests.odd_catalog import TEXTS
from tests.support import assert_rows, fail_on_read, frame

COLUMNS = "a string, day date, n int, b string"
ROWS = [
    *((text, date(2019, 3, 4), -1, text) for text in [*TEXTS, "#", "s1", "s12"]),
    (None, None, None, None),
    (None, None, None, None),
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    df = frame(spark, COLUMNS, ROWS).repartition(3)
    folder = str(tmp_path / "csv")
    write_csv(df, folder)
    assert_rows(read_csv(spark, folder, df.schema), ROWS)


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\n", "\r\n", "\r\n", "\n"]])
def test_external_csv_is_read_losslessly(spark, tmp_path, line_ends):
    def quote_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    lines = ["a,day,n,b", *(",".join(map(quote_field, row)) for row in ROWS)]
    for part, line_end in enumerate(line_ends):
        (tmp_path / f"part [{part}].csv").write_bytes(line_end.join(lines).encode())
    actual = read_csv(spark, str(tmp_path), frame(spark, COLUMNS, []).schema)
    assert_rows(actual, ROWS * len(line_ends))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [1500, 1 << 20])
def test_record_texts_are_preserved_across_input_splits(
    spark, tmp_path, line_end, split_bytes
):
    valid = ['x,"a\r\n""b"""', '"\n\n","\n"', '"p\n,q",r', '"s,t",u', "plain,row"]
    malformed = ['a,b,"cut off', 'stray"quote,v', ",".join(["wide"] * 251)]
    rng = random.Random(3)
    files = {
        "mixed": [
            "first,second",
            *rng.choices(valid * 20 + malformed, k=500),
            'a,b,"cut last',
        ],
        "tall": ["first,second", 'x,"' + "line\n" * 1000 + '"', "last,row"],
        "unquoted": [f"row,{n}" for n in range(600)],
    }
    for name, records in files.items():
        (tmp_path / name).write_bytes(line_end.join(records).encode())
    with changed_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        actual = read_record_texts(spark, str(tmp_path), fields=2)
    assert [row.record_text for row in sorted(actual.collect())] == sum(
        files.values(), []
    )


def test_csv_output_is_compatible_with_stdlib_reader(spark, tmp_path):
    write_csv(frame(spark, COLUMNS, ROWS).coalesce(1), str(tmp_path / "csv"))
    (path,) = (tmp_path / "csv").glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file, strict=True)
    assert header == ["a", "day", "n", "b"]
    assert records == [
        ["" if value is None else str(value) for value in row] for row in ROWS
    ]
    assert b'\n"",2019-03-04,-1,""\n' in path.read_bytes()
    assert path.read_bytes().endswith(b"\n,,,\n")


@pytest.mark.parametrize("content", ["a,n,day,b\nx,,,y\n", "a,day,n,b\nx,,seven,y\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Exception, match="does not conform|MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), frame(spark, COLUMNS, []).schema).collect()


def test_read_documents_converts_nan_objects_to_null(spark, tmp_path):
    (tmp_path / "titles.json").write_text(
        '{"_id": 9, "raw_id": 1, "title": {"$numberDouble": "NaN"}, "release_year": 2018}\n'
        '{"raw_id": 2, "title": " NaN\\n", "release_year": {"$numberDouble":"NaN"}}\n'
        '{"raw_id": 3, "title": ""}\n'
    )
    documents = read_documents(spark, Source("json", str(tmp_path)))
    assert documents.schema == DOCUMENT_SCHEMA
    expected = [(1, None, 2018), (2, " NaN\n", None), (3, "", None)]
    assert_rows(documents.select("raw_id", "title", "release_year"), expected)


def _get_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def write_scratch_table(_=None):
        return _get_input_files(scratch.materialize(spark.range(3), "numbers"))[0]

    unscoped_file = write_scratch_table()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table, range(2)),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_publishes_nothing(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="planted failure"):
        store.publish(
            {
                "a": spark.range(5),
                "b": fail_on_read(spark.range(5)),
                "c": spark.range(5),
            }
        )
    assert {name: table.count() for name, table in store.current().items()} == {
        "a": 1,
        "b": 1,
    }


def test_table_can_be_replaced_while_being_read(spark, store):
    snapshot = store.publish({"a": spark.range(2), "b": spark.range(1)})
    store.publish({"a": snapshot["a"].selectExpr("id + 10 AS id")})
    assert_rows(snapshot["a"], [(0,), (1,)])
    assert [
        urlparse(folder).path for folder in store.superseded_folders()
    ] == snapshot.paths("a")
    store.current().register_views()
    assert_rows(spark.sql("FROM a UNION ALL FROM b"), [(10,), (11,), (0,)])


def test_stale_draft_raises_publish_conflict(spark, store):
    stale_draft = store.draft()
    stale_draft.write("a", spark.range(2))
    store.publish({"a": spark.range(1)})
    with pytest.raises(PublishConflict):
        stale_draft.publish()
    assert store.current()["a"].count() == 1
