"""Tests for load outputs, reruns, crash recovery and invalid input handling."""

from __future__ import annotations

from dataclasses import replace

import pytest

from showloom import TableFolder
from showloom.model import WAREHOUSE_TABLES
from showloom.operators.constraints import SchemaMismatch
from showloom.plans import ingest, normalize
from showloom.plans.ingest import HEADER_LINE
from showloom.sources.documents import Source
from showloom.staging.titles import current_titles
from showloom.warehouse.integrity import check_constraints
from tests.support import (
    assert_rows,
    make_document,
    fail_on_read,
    frame,
    record,
    valid_warehouse,
    write_table,
    write_tables,
)


def _make_csv_records(spark, *texts):
    return frame(
        spark, "csv_records", [(n, "a.csv", text) for n, text in enumerate(texts)]
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return dict(
        TableFolder(spark, write_tables(tmp_path / "tables", **valid_warehouse()))
    )


def test_ingest_quarantines_malformed_records_with_reason(spark, store):
    # The malformed records are synthetic.
    malformed = [
        record("s2") + '"',
        record("s3") + ",x",
        record("s4", release_year="soon"),
    ]
    valid_record = record("s1", title=" NA", director="NA")
    assert ingest.ingest(
        _make_csv_records(spark, HEADER_LINE, "", valid_record, *malformed), store
    )
    snapshot = store.current()
    assert_rows(
        snapshot["staging"].select("record_id", "title", "director"), [(2, " NA", None)]
    )
    reasons = ["bad_quote_or_line_break", "wrong_field_count", "bad_release_year"]
    assert_rows(
        snapshot["quarantine"].select("record_text", "reason"), zip(malformed, reasons)
    )


def test_ingest_loads_only_when_staging_is_empty(spark, store):
    assert ingest.ingest(_make_csv_records(spark, "not a record"), store)
    assert ingest.ingest(_make_csv_records(spark, record("s1")), store)
    assert not ingest.ingest(_make_csv_records(spark, record("s2")), store)
    assert_rows(store.current()["staging"].select("show_id"), [("s1",)])


def test_ingest_warns_and_writes_nothing_on_empty_input(spark, store):
    with pytest.warns(ingest.NothingToLoad):
        assert not ingest.ingest(_make_csv_records(spark, HEADER_LINE, ""), store)
    assert not store.current()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ingest_reads_csv_directory(store, tmp_path, line_end):
    description = ' a "b",\\\r\nc '
    # The malformed records are synthetic.
    malformed = [
        "s4,cut off",
        record("s5", release_year="soon"),
        record("s6") + '"',
        '"s7,a"',
    ]
    files = {
        "a.csv": [
            HEADER_LINE,
            record("s1", description=description),
            record("s2", description="null"),
        ],
        "b.csv": ["\ufeff" + HEADER_LINE, *malformed, "", record("s3")],
    }
    (tmp_path / "csv").mkdir()
    for name, lines in files.items():
        (tmp_path / "csv" / name).write_bytes(line_end.join([*lines, ""]).encode())
    assert ingest.ingest(str(tmp_path / "csv"), store)
    staged_df = (
        store.current()["staging"].orderBy("record_id").select("show_id", "description")
    )
    assert staged_df.collect() == [
        ("s1", description),
        ("s2", None),
        ("s3", "A diver returns."),
    ]
    assert_rows(store.current()["quarantine"].select("record_text"), zip(malformed))


def test_unterminated_quote_does_not_affect_other_records(store, tmp_path):
    # The malformed records are synthetic.
    truncated = 's0,Movie,"Tide'
    too_many_fields = ",".join(["x"] * 251)
    truncated_at_quote = 's0,Movie,"'
    valid_records = [
        record(f"s{n}", cast_list="Ann", date_added="2019") for n in range(1000)
    ]
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "\n".join([HEADER_LINE, truncated, *valid_records, too_many_fields])
    )
    (tmp_path / "csv" / "b.csv").write_text(
        "\n".join([HEADER_LINE, truncated, *valid_records, truncated_at_quote])
    )
    assert ingest.ingest(str(tmp_path / "csv"), store)
    assert store.current()["staging"].count() == 2000
    quarantined_df = store.current()["quarantine"].select("record_text")
    assert_rows(
        quarantined_df, zip([truncated, too_many_fields, truncated, truncated_at_quote])
    )


def test_ingest_fails_on_header_mismatch(store, tmp_path):
    (tmp_path / "csv").mkdir()
    swapped_header = HEADER_LINE.replace("director,cast", "cast,director")
    (tmp_path / "csv" / "swapped.csv").write_text(f"{swapped_header}\n{record('s1')}\n")
    with pytest.raises(SchemaMismatch, match="swapped.csv"):
        ingest.ingest(str(tmp_path / "csv"), store)
    assert not store.current()


def test_normalize_builds_valid_warehouse_and_overwrites_on_rerun(store, tmp_path):
    for run, cast in enumerate(["Old", "Bo, Ann,Bo,"]):
        path = tmp_path / f"{run}.parquet"
        write_table(
            path,
            "raw_titles",
            [make_document(1, cast_list=cast), make_document(2, country=None)],
        )
        normalize.normalize(Source("parquet", str(path)), store)
    warehouse = store.current()
    assert set(warehouse) == set(WAREHOUSE_TABLES) and warehouse.number == 2
    assert_rows(warehouse["casting"], [("dt000000", "Ann"), ("dt000001", "Bo")])
    assert_rows(warehouse["rt_show_casting"], [("s1", "dt000000"), ("s1", "dt000001")])
    assert check_constraints(warehouse).accepted


def test_normalize_fails_on_schema_mismatch(spark, store, tmp_path):
    documents_df = frame(spark, "raw_titles", [make_document(1)]).drop("country")
    documents_df.withColumn("release_year", documents_df.title).write.parquet(
        str(tmp_path / "raw")
    )
    with pytest.raises(
        SchemaMismatch, match="country is absent; release_year is string"
    ):
        normalize.normalize(Source("parquet", str(tmp_path / "raw")), store)
    assert not store.current()


def test_failed_load_resumes_from_checkpoint(spark, store, monkeypatch):
    def fail_on_casting(titles, members, dim):
        bridge_df = original_bridge_of(titles, members, dim)
        return fail_on_read(bridge_df) if dim.table == "casting" else bridge_df

    original_bridge_of = normalize.bridge_of
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planted failure"
    ):
        patch.setattr(normalize, "bridge_of", fail_on_casting)
        normalize.load_resumably(
            current_titles(frame(spark, "raw_titles", [make_document(1)])), store
        )
    partial_snapshot = store.current()
    assert "casting" in partial_snapshot and "rt_show_casting" not in partial_snapshot

    new_titles_df = current_titles(
        frame(spark, "raw_titles", [make_document(9, cast_list="Al")])
    )
    final_snapshot = normalize.load_resumably(new_titles_df, store)
    assert all(
        final_snapshot.paths(name) == partial_snapshot.paths(name)
        for name in partial_snapshot
    )
    assert_rows(
        final_snapshot["rt_show_casting"], [("s1", "dt000000"), ("s1", "dt000001")]
    )
    assert check_constraints(final_snapshot).accepted
