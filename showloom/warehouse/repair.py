"""Repair of key constraint violations in a manually edited warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.concurrency import run_concurrently
from showloom.model import (
    BRIDGE_TABLES,
    DIMENSIONS,
    SHOW_COLUMNS,
    WAREHOUSE_TABLES,
    Tables,
)
from showloom.operators.frames import constant_rows, deduplicate_with_counts, union_all
from showloom.operators.joins import flag_matching, skew_join
from showloom.sources.scratch import materialize
from showloom.sources.store import Release, Store
from showloom.warehouse.integrity import (
    find_foreign_key_violations,
    find_primary_key_violations,
    check_constraints,
)
from showloom.warehouse.stacked import (
    all_keys,
    all_members,
    dimension_of_table,
    has_null_key,
    select_bridge_links,
    select_dimension_members,
)

QUARANTINE_COLUMNS = (
    *SHOW_COLUMNS,
    "copies",
    "member_id",
    "name",
    "reason",
    "table_name",
)


def _find_invalid_ids(tables: Tables) -> DataFrame:
    """Return each (``parent``, ``id``) with conflicting or missing rows, labelled by ``fault``."""
    conflicting_ids = (
        find_primary_key_violations(tables, bridges=())
        .filter("distinct_rows > 1")
        .selectExpr("table_name", "coalesce(show_id, member_id)", "'conflicting'")
    )
    missing_ids = (
        find_foreign_key_violations(tables)
        .selectExpr("parent", "missing_id", "'unknown'")
        .distinct()
    )
    return conflicting_ids.union(missing_ids).toDF("parent", "id", "fault")


def _stacked_rows(tables: Tables, name: str) -> DataFrame:
    """Return a table's rows with its key and any name column mapped to the common stacked schema."""
    if name in BRIDGE_TABLES:
        return all_keys(tables, [name])
    null_string = F.lit(None).cast("string")
    if name == "shows":
        shows = tables[name].select(*SHOW_COLUMNS)
        return shows.withColumns({"table_name": F.lit(name), "member_id": null_string})
    members = all_members(tables).withColumnRenamed("dimension", "table_name")
    return members.filter(F.col("table_name") == name).withColumn(
        "show_id", null_string
    )


def _validate_rows(rows: DataFrame, invalid_ids: DataFrame) -> DataFrame:
    """Deduplicate stacked rows, adding a ``copies`` count and a quarantine ``reason`` if invalid."""
    rows = deduplicate_with_counts(rows)
    invalid_shows = invalid_ids.filter("parent = 'shows'").selectExpr(
        "id AS show_id", "fault AS of_show"
    )
    invalid_members = invalid_ids.toDF("dimension", "member_id", "of_member")
    flagged = skew_join(rows, invalid_shows, "show_id", "left")
    flagged = flagged.withColumn("dimension", dimension_of_table())
    flagged = skew_join(flagged, invalid_members, ["dimension", "member_id"], "left")
    reason = F.coalesce(
        F.when(has_null_key(), "null_key"),
        F.concat("of_show", F.lit("_show")),
        F.concat("of_member", F.lit("_member")),
    )
    return flagged.select(*rows.columns, reason.alias("reason"))


def _validate_tables(tables: Tables) -> dict[str, DataFrame]:
    """Validate each table's rows and materialize the results.

    Each table runs as a separate job. In a single job the largest bridge would get only a share of
    the tasks, and each task would have to sort rows padded to the columns of all nine tables.
    """
    invalid_ids = materialize(_find_invalid_ids(tables), "unusable-ids")

    def validate_table(name: str) -> tuple[str, DataFrame]:
        return name, materialize(
            _validate_rows(_stacked_rows(tables, name), invalid_ids), "judged"
        )

    return dict(
        run_concurrently(invalid_ids.sparkSession, validate_table, WAREHOUSE_TABLES)
    )


def _summarize_repair(validated_rows: DataFrame) -> DataFrame:
    """Count the input, duplicate, quarantined and output rows per table."""
    name_rows = ({"table_name": name} for name in WAREHOUSE_TABLES)
    table_names = constant_rows(
        validated_rows.sparkSession, "table_name string", name_rows
    )
    rows_in = F.zeroifnull(F.sum("copies"))
    return (
        union_all([validated_rows, table_names])
        .groupBy("table_name")
        .agg(
            rows_in.alias("rows_in"),
            (rows_in - F.count("copies")).alias("repeats_removed"),
            F.count("reason").alias("quarantined"),
            (F.count("copies") - F.count("reason")).alias("rows_out"),
        )
    )


def repair(tables: Tables, target: Store) -> Release:
    """Publish a version of the warehouse that satisfies all constraints, plus a ``repair_summary``.

    Exact duplicates are reduced to one row. Conflicting rows with the same key cannot be resolved,
    so they all go to the ``quarantine`` table, along with any bridge rows left orphaned.
    """
    validation_results = _validate_tables(tables)
    valid_rows = {
        name: rows.filter("reason IS NULL") for name, rows in validation_results.items()
    }
    stacked = union_all(validation_results.values()).select(*QUARANTINE_COLUMNS)
    with target.transaction() as draft:
        members = {
            dim.table: select_dimension_members(
                valid_rows[dim.table], dim, "table_name"
            )
            for dim in DIMENSIONS
        }
        draft.write_all(
            {
                "shows": valid_rows["shows"].select(*SHOW_COLUMNS),
                **members,
                **{
                    dim.bridge: select_bridge_links(valid_rows[dim.bridge], dim)
                    for dim in DIMENSIONS
                },
                "quarantine": stacked.filter("reason IS NOT NULL"),
                "repair_summary": _summarize_repair(stacked),
            }
        )
        check_constraints(draft).enforce()
    return draft


def prune_members(tables: Tables, target: Store) -> Release:
    """Publish the dimensions with unreferenced members moved to ``pruned_members``.

    Deletes and removed credits leave such members behind. Pruning them does not affect any report.
    """
    bridge_keys = all_keys(tables, BRIDGE_TABLES).withColumn(
        "dimension", dimension_of_table()
    )
    flagged = flag_matching(
        all_members(tables), bridge_keys, ["dimension", "member_id"], "used"
    )
    members = materialize(flagged, "members", split_by="dimension")
    dimension_tables = {
        dim.table: select_dimension_members(members.filter("used"), dim)
        for dim in DIMENSIONS
    }
    pruned_members = (
        members.filter("NOT used").select("dimension", "member_id", "name").distinct()
    )
    return target.publish({**dimension_tables, "pruned_members": pruned_members})
