"""Tests that warehouse repair tasks hold only the tables and columns they need."""

from __future__ import annotations

from showloom import TableFolder
from showloom.model import WAREHOUSE_TABLES
from showloom.sources.scratch import materialize
from showloom.warehouse import repair
from tests.support import assert_rows, valid_warehouse, write_tables


def test_each_table_is_validated_separately_with_its_own_columns(
    spark, store, tmp_path, monkeypatch
):
    validated = []

    def spy_materialize(df, label, **options):
        result = materialize(df, label, **options)
        if label == "judged":
            validated.append(
                (sorted({row.table_name for row in result.collect()}), result.columns)
            )
        return result

    rows = valid_warehouse()
    rows["rt_show_casting"] += [("s1", "dt000000"), ("s9", "dt000000")]
    monkeypatch.setattr(repair, "materialize", spy_materialize)
    repaired = repair.repair(
        TableFolder(spark, write_tables(tmp_path / "tables", **rows)), store
    )
    assert sorted(names for names, _ in validated) == [
        [name] for name in sorted(WAREHOUSE_TABLES)
    ]
    assert [names for names, columns in validated if "description" in columns] == [
        ["shows"]
    ]
    quarantined = repaired["quarantine"].select("table_name", "show_id", "reason")
    assert_rows(quarantined, [("rt_show_casting", "s9", "unknown_show")])
