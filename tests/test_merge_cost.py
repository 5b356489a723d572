"""Tests that incremental loads avoid unnecessary shuffles."""

from __future__ import annotations

from showloom import TableFolder
from showloom.sources.scratch import materialize
from showloom.staging.titles import current_titles
from showloom.warehouse import merging
from tests.support import (
    make_document,
    force_partitions,
    physical_plan,
    valid_warehouse,
    write_tables,
)


def test_merge_shuffles_titles_once_and_skips_comparison_for_inserts(
    spark, store, tmp_path, monkeypatch
):
    plans, materialized = {}, {}

    def materialize_spy(df, label, **options):
        plans[label], materialized[label] = physical_plan(df), materialize(
            df, label, **options
        )
        return materialized[label]

    staged = [make_document(n) for n in (1, *range(10, 60))]
    folder = write_tables(tmp_path / "tables", **valid_warehouse(), raw_titles=staged)
    tables = TableFolder(spark, folder)
    monkeypatch.setattr(merging, "materialize", materialize_spy)
    with force_partitions(spark, 2):
        merged = merging.merge_titles(
            current_titles(tables["raw_titles"]), tables, store
        )
    assert {row.show_id for row in materialized["links"].collect()} == {"s1"}
    assert merged["link_changes"].count() == 50 * 5
    assert merged["rt_show_casting"].count() == 3 + 50 * 2
    # One exchange each for the documents, the stored shows and the bridge table IDs.
    assert plans["titles"].count("Exchange") == 3
