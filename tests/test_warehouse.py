"""Tests for the side outputs and idempotency of warehouse jobs."""

from __future__ import annotations

from datetime import datetime

import pytest

from showloom import TableFolder
from showloom.model import DIMENSION_TABLES, DIMENSIONS, WAREHOUSE_TABLES
from showloom.staging.titles import current_titles
from showloom.warehouse import integrity, merging, repair
from showloom.warehouse.links import names_by_dimension
from showloom.warehouse.stacked import all_keys, all_members
from tests.support import (
    assert_rows,
    make_document,
    fail_on_read,
    frame,
    show,
    valid_warehouse,
    write_tables,
)


@pytest.fixture
def warehouse_with(spark, tmp_path):
    """Return a factory that builds the valid baseline warehouse with extra rows appended."""

    def build(**extra_rows):
        rows = {
            name: base_rows + extra_rows.get(name, [])
            for name, base_rows in valid_warehouse().items()
        }
        return TableFolder(spark, write_tables(tmp_path / "tables", **rows))

    return build


def _build_corrections_log(spark, *edits):
    """Build a corrections DataFrame with strictly increasing timestamps."""
    rows = [
        (index, datetime(2022, 1, 1 + index), *edit) for index, edit in enumerate(edits)
    ]
    return frame(spark, "corrections", rows)


def _build_current_titles(spark, *documents):
    return current_titles(frame(spark, "raw_titles", documents))


def test_valid_warehouse_passes_checks_and_is_published(store, warehouse_with):
    report = integrity.publish_if_valid(warehouse_with(), store)
    assert report.accepted and len(report.violations) == 17
    assert set(store.current()) == set(WAREHOUSE_TABLES)


def test_invalid_warehouse_reports_all_violations_and_is_not_published(
    store, warehouse_with
):
    tables = warehouse_with(
        shows=[show("s1"), show(None)],
        rt_show_genres=[("s9", "dt000000"), ("s1", None)],
    )
    report = integrity.publish_if_valid(tables, store)
    assert {check: count for check, count in report.violations.items() if count} == {
        ("shows", "primary", "show_id"): 3,
        ("rt_show_genres", "primary", "show_id,genre_id"): 1,
        ("rt_show_genres", "foreign", "show_id"): 1,
        ("rt_show_genres", "foreign", "genre_id"): 1,
    }
    assert not store.current()


def test_repair_records_quarantine_reasons_and_is_idempotent(store, warehouse_with):
    tables = warehouse_with(
        shows=[show("s1"), show(None)],
        casting=[("dt000001", "Cy")],
        rt_show_genres=[("s9", "dt000"), ("s1", "dt999"), ("s1", None)],
    )
    repaired = repair.repair(tables, store)
    assert_rows(
        repaired["quarantine"].select("table_name", "reason"),
        [
            ("shows", "null_key"),
            *[("casting", "conflicting_member")] * 2,
            ("rt_show_casting", "conflicting_member"),
            ("rt_show_genres", "unknown_show"),
            ("rt_show_genres", "unknown_member"),
            ("rt_show_genres", "null_key"),
        ],
    )
    assert all(
        repaired[name].dtypes == tables[name].dtypes for name in WAREHOUSE_TABLES
    )
    rerun_summary_df = repair.repair(repaired, store)["repair_summary"]
    assert rerun_summary_df.filter("rows_in != rows_out").isEmpty()


@pytest.mark.parametrize("tidy", [repair.prune_members])
def test_pruning_members_preserves_linked_names(spark, store, folders, tidy):
    before = TableFolder(spark, folders["odd"])
    after = {**before, **tidy(before, store)}
    assert all_members(after).count() < all_members(before).count()
    linked_names = [
        set(names_by_dimension(tables, DIMENSIONS).collect())
        for tables in (before, after)
    ]
    assert linked_names[0] == linked_names[1]


def test_upsert_is_idempotent_and_atomic(spark, store, warehouse_with):
    titles_df = _build_current_titles(spark, make_document(2), make_document(3))
    first = merging.upsert(titles_df, warehouse_with()["shows"], store)
    with pytest.raises(Exception, match="planted failure"):
        merging.upsert(fail_on_read(titles_df), first["shows"], store)
    second = merging.upsert(titles_df, store.current()["shows"], store)
    assert_rows(
        second["shows"], [show(show_id).values() for show_id in ("s1", "s2", "s3")]
    )
    assert_rows(second["upserts"].select("outcome"), [("unchanged",)] * 2)


def test_new_members_do_not_reuse_orphaned_link_ids(spark, store, warehouse_with):
    tables = warehouse_with(rt_show_casting=[("s1", "dt999999")])
    titles_df = _build_current_titles(spark, make_document(3, cast_list="Cy, Ann"))
    extended = merging.add_new_names(titles_df, tables, store)
    assert set(extended) == set(DIMENSION_TABLES)
    assert_rows(
        extended["casting"], [*valid_warehouse()["casting"], ("dt1000000", "Cy")]
    )
    rerun = merging.add_new_names(titles_df, {**tables, **extended}, store)
    assert_rows(all_members(rerun), all_members(extended).collect())


def test_sync_links_preserves_existing_ids_and_unrelated_shows(
    spark, store, warehouse_with
):
    unrelated_links = [("s2", None), ("s2", "dt000000")]
    tables = warehouse_with(casting=[("dt0", "Bo")], rt_show_casting=unrelated_links)
    synced = merging.sync_links(
        _build_current_titles(spark, make_document(1, cast_list="Bo, Cy")),
        tables,
        store,
    )
    updated_links = [("s1", "dt000001"), ("s1", "dt000002")]
    assert_rows(
        synced["rt_show_casting"],
        [*updated_links, *unrelated_links, ("s2", "dt000000")],
    )
    expected_changes = [
        ("casting", "s1", "Ann", "remove"),
        ("casting", "s1", "Cy", "add"),
    ]
    assert_rows(synced["link_changes"], expected_changes)


def test_merge_titles_is_idempotent(spark, store, folders):
    tables = TableFolder(spark, folders["odd"])
    titles_df = current_titles(tables["raw_titles"])
    first = merging.merge_titles(titles_df, tables, store)
    second = merging.merge_titles(titles_df, first, store)
    assert not first["link_changes"].isEmpty() and second["link_changes"].isEmpty()
    assert_rows(all_keys(second), all_keys(first).collect())
