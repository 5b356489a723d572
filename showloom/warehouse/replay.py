"""Ordered replay of the corrections log, with cascading foreign key semantics.

Whether an edit applies depends on which ids exist at that point in the log, and only key changes
create dependencies between ids. Deletes and key changes are therefore grouped into *connected
components* of ids linked by key changes, and each component's few edits are replayed in order.
This gives one final state per id, so the nine tables are rewritten once regardless of log length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.model import PARENT_KEYS, WAREHOUSE_TABLES, Tables
from showloom.operators.frames import union_all
from showloom.operators.graphs import with_connected_components
from showloom.operators.joins import flag_matching, skew_join
from showloom.operators.ordered import with_sequential_index
from showloom.sources.scratch import materialize
from showloom.sources.store import Release, Store
from showloom.warehouse.cascades import with_new_ids, without_deleted
from showloom.warehouse.corrections import EDIT_ORDER, field_edit_fault, with_fields_set
from showloom.warehouse.stacked import parent_ids

ID_COLUMNS = ["parent", "id"]


def _sequence_edits(tables: Tables, corrections: DataFrame) -> DataFrame:
    """Deduplicate edits and add a ``step`` number, any ``fault``, and flags for already stored ids."""
    kind = F.col("edit_kind")
    parent = F.col("target_table")
    validation_error = (
        F.when(~parent.isin(*PARENT_KEYS), "unknown_table")
        .when((kind == "set") & (parent == "shows"), field_edit_fault())
        .when(~kind.isin("delete", "rekey"), "unknown_edit")
        .when((kind == "rekey") & F.isnull("new_value"), "no_new_id")
    )
    new_id = F.when(kind == "rekey", F.col("new_value"))
    edits = corrections.distinct().withColumns(
        {
            "fault": validation_error,
            "parent": parent,
            "id": F.col("row_key"),
            "new_id": new_id,
        }
    )
    stored_ids = parent_ids(tables)
    edits = flag_matching(edits, stored_ids, ID_COLUMNS, "stored")
    edits = flag_matching(
        edits, stored_ids.toDF("parent", "new_id"), ["parent", "new_id"], "new_stored"
    )
    return with_sequential_index(edits, EDIT_ORDER, "step")


def _replay_key_edits(edits: DataFrame) -> DataFrame:
    """Replay deletes and key changes in order within each connected component.

    Each edit gets the original key of the affected rows (``first_key``) or a rejection ``reason``.
    The ``mapInArrow`` function is nested so that it is pickled by value.
    """

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, original_keys = None, {}
        for batch in batches:
            outcomes = []
            for edit in batch.to_pylist():
                if edit["component"] != component:
                    component, original_keys = edit["component"], {}
                old_id, new_id = edit["id"], edit["new_id"]
                original_key = original_keys.get(
                    old_id, old_id if edit["stored"] else None
                )
                if original_key is None:
                    outcomes.append((None, "unknown_key"))
                elif (
                    original_keys.get(new_id, new_id if edit["new_stored"] else None)
                    is not None
                ):
                    outcomes.append((None, "new_id_in_use"))
                else:
                    original_keys |= (
                        {old_id: None}
                        if new_id is None
                        else {old_id: None, new_id: original_key}
                    )
                    outcomes.append((original_key, None))
            for name, values in zip(("first_key", "reason"), zip(*outcomes)):
                batch = batch.append_column(name, pa.array(values, pa.string()))
            yield batch

    edge_columns = {
        "a": F.concat_ws(":", "parent", "id"),
        "b": F.concat_ws(":", "parent", "new_id"),
    }
    edits = edits.select(
        *ID_COLUMNS, "step", "new_id", "stored", "new_stored"
    ).withColumns(edge_columns)
    components = with_connected_components(
        edits, "a", edits.dropna(subset="new_id").select("a", "b")
    )
    partitioned_edits = components.drop("a", "b").repartition("component")
    outcome_columns = dict.fromkeys(("first_key", "reason"), F.lit(None).cast("string"))
    schema = partitioned_edits.withColumns(outcome_columns).schema
    return partitioned_edits.sortWithinPartitions("component", "step").mapInArrow(
        replay_partition, schema
    )


def _resolve_final_ids(applied_edits: DataFrame) -> DataFrame:
    """Map each original ``id`` affected by the edits to its final ``new_id``, or null if deleted.

    Orphaned links inherit the final id of the first rows rekeyed to the id they reference.
    """
    final_id = F.max(F.struct("step", "new_id"))["new_id"].alias("new_id")
    direct_mapping = applied_edits.groupBy("parent", "first_key").agg(final_id)
    rekeys_by_new_id = applied_edits.filter(
        "new_id IS NOT NULL AND NOT new_stored"
    ).groupBy("parent", "new_id")
    first_rekeys = rekeys_by_new_id.agg(F.min_by("first_key", "step")).toDF(
        *ID_COLUMNS, "first_key"
    )
    orphan_mapping = skew_join(
        first_rekeys, direct_mapping, ["parent", "first_key"]
    ).drop("first_key")
    return union_all(
        [direct_mapping.withColumnRenamed("first_key", "id"), orphan_mapping]
    )


def _with_original_keys(field_edits: DataFrame, applied_edits: DataFrame) -> DataFrame:
    """Add ``first_key``, the original key of the show with the edit's id as of its step, or null."""
    released_ids = applied_edits.select("id", "step", F.lit(None).alias("holder"))
    assigned_ids = applied_edits.selectExpr(
        "new_id AS id", "step", "first_key AS holder"
    )
    key_history = union_all([released_ids, assigned_ids]).withColumnRenamed(
        "step", "since"
    )
    prior_change = F.when(F.col("since") < F.col("step"), F.struct("since", "holder"))
    edits_with_history = skew_join(field_edits.select("id", "step"), key_history, "id")
    latest_changes = edits_with_history.groupBy("step").agg(
        F.max(prior_change).alias("change")
    )
    original_key = F.expr(
        "CASE WHEN change IS NOT NULL THEN change.holder WHEN stored THEN id END"
    )
    return field_edits.join(latest_changes, "step", "left").withColumn(
        "first_key", original_key
    )


def replay_log(tables: Tables, corrections: DataFrame, target: Store) -> Release:
    """Apply the corrections log with sequential semantics and publish the nine resulting tables.

    ``key_fates`` maps each changed id to its final id (null if deleted). ``refused_edits`` lists the
    rejected edits, each with a ``reason``.
    """
    edits = _sequence_edits(tables, corrections)
    valid_edits = edits.filter("fault IS NULL")
    is_field_edit = F.col("edit_kind") == "set"
    replayed_edits = materialize(
        _replay_key_edits(valid_edits.filter(~is_field_edit)), "edits"
    )
    applied_edits = replayed_edits.filter("reason IS NULL")
    id_mapping = materialize(_resolve_final_ids(applied_edits), "fates")
    resolved_edits = materialize(
        _with_original_keys(
            valid_edits.filter(is_field_edit), applied_edits.filter("parent = 'shows'")
        ),
        "edits",
    )

    field_edits = resolved_edits.dropna(subset="first_key").withColumn(
        "row_key", F.col("first_key")
    )
    edited_tables = {name: tables[name] for name in WAREHOUSE_TABLES}
    edited_tables["shows"] = with_fields_set(tables["shows"], field_edits)
    tables_after_deletes = without_deleted(
        edited_tables, WAREHOUSE_TABLES, id_mapping.filter("new_id IS NULL")
    )
    reasons = [
        edits.selectExpr("step", "fault AS reason"),
        replayed_edits.select("step", "reason"),
        resolved_edits.filter("first_key IS NULL").selectExpr(
            "step", "'unknown_key' AS reason"
        ),
    ]
    rejected_edits = edits.join(union_all(reasons).dropna(), "step").select(
        *corrections.columns, "reason"
    )
    audit_tables = {"key_fates": id_mapping, "refused_edits": rejected_edits}
    return target.publish(
        {**with_new_ids(tables_after_deletes, id_mapping.dropna()), **audit_tables}
    )
