"""Warehouse jobs that read a folder of tables. Any writes go to a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showloom.functions.keys import hash_key
from showloom.functions.lists import matching_condition_names
from showloom.model import (
    CASTING,
    DIMENSIONS,
    DIRECTORS,
    FOREIGN_KEYS,
    PARENT_KEYS,
    Dimension,
    Tables,
)
from showloom.operators.bridges import KeyLookup, build_bridge
from showloom.operators.flatten import distinct_items
from showloom.operators.frames import deduplicate_with_counts, union_all
from showloom.operators.joins import matching, skew_join
from showloom.sources.folder import TableFolder
from showloom.sources.store import Store
from showloom.staging.titles import (
    current_titles,
    filter_with_show_id,
    list_field_items,
    people,
)
from showloom.warehouse import dimensions, integrity, merging, repair
from showloom.warehouse.links import distinct_shows_with_names
from showloom.warehouse.replay import replay_log
from showloom.warehouse.stacked import parent_ids


def _staged_items(tables: Tables, dim: Dimension) -> DataFrame:
    """Return distinct (show_id, name) pairs from all staged versions, including incomplete ones."""
    names = F.explode(list_field_items(dim.list_field)).alias(dim.name_column)
    return filter_with_show_id(tables["raw_titles"]).select("show_id", names).distinct()


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys to the names in the current titles' list fields."""
    titles = current_titles(TableFolder(spark, data_dir)["raw_titles"])
    return dimensions.build_dimension_members(titles).drop("key_number")


def dense_actor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based keys, in name order, to the actors in all staged versions."""
    actors = distinct_items(
        TableFolder(spark, data_dir)["raw_titles"], "cast_list", "name"
    )
    members = dimensions.assign_surrogate_keys(
        actors.withColumn("dimension", F.lit(CASTING.table))
    )
    return members.selectExpr("name AS actor", "key_number", "member_id AS actor_id")


def hash_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash director and actor names into keys that are stable across independent loads."""
    raw_titles = TableFolder(spark, data_dir)["raw_titles"]
    persons = raw_titles.select(F.explode(people()).alias("person")).distinct()
    return persons.withColumn("person_key", hash_key(F.col("person")))


def bridge_with_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored actor ids for staged cast lists. Unmatched names are kept, with a warning."""
    tables = TableFolder(spark, data_dir)
    lookup = KeyLookup(tables["casting"], "actor", "actor_id")
    return lookup.transform(_staged_items(tables, CASTING))


def bridge_by_join_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge from staged titles to stored directors as inner, left, right and full joins.

    The full join contains the other three, so it runs once and its rows are exploded by join type.
    """
    tables = TableFolder(spark, data_dir)
    items = _staged_items(tables, DIRECTORS)
    directors = tables["directors"]
    full_bridge = build_bridge(
        items, directors, "show_id", "director_id", "director", how="full"
    )
    has_show = F.col("show_id").isNotNull()
    has_director = F.col("director_id").isNotNull()
    join_type_filters = {
        "inner": has_show & has_director,
        "left": has_show,
        "right": has_director,
        "full": F.lit(True),
    }
    return full_bridge.select(
        F.explode(matching_condition_names(join_type_filters)).alias("join_kind"), "*"
    )


def apply_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of all 17 key constraints and publish the tables only if there are none."""
    target = Store.scratch(spark, "checked")
    return integrity.publish_if_valid(TableFolder(spark, data_dir), target).to_frame(
        spark
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys in the nine tables that are duplicated or contain a null."""
    return integrity.find_primary_key_violations(TableFolder(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the show and member ids referenced by bridges but missing from their parent tables."""
    return integrity.find_foreign_key_violations(TableFolder(spark, data_dir)).drop(
        "parent"
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows, quarantine conflicts and orphans, and return row counts per table."""
    target = Store.scratch(spark, "repaired")
    return repair.repair(TableFolder(spark, data_dir), target)["repair_summary"]


def prune_unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and return the dimension members that no bridge references."""
    target = Store.scratch(spark, "pruned")
    return repair.prune_members(TableFolder(spark, data_dir), target)["pruned_members"]


def reconcile_staging_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored shows with the current titles, column by column."""
    tables = TableFolder(spark, data_dir)
    return merging.reconcile(current_titles(tables["raw_titles"]), tables["shows"])


def upsert_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current titles into ``shows`` and return the merged rows with their outcomes."""
    tables = TableFolder(spark, data_dir)
    target = Store.scratch(spark, "warehouse")
    merged = merging.upsert(
        current_titles(tables["raw_titles"]), tables["shows"], target
    )
    return merging.shows_with_outcomes(merged)


def extend_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new names to the dimensions and return each name's id before and after the load."""
    tables = TableFolder(spark, data_dir)
    target = Store.scratch(spark, "warehouse")
    extended = merging.add_new_names(
        current_titles(tables["raw_titles"]), tables, target
    )
    return merging.key_assignments(tables, extended)


def sync_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the bridges with the current titles and return the links added or removed."""
    tables = TableFolder(spark, data_dir)
    target = Store.scratch(spark, "warehouse")
    return merging.sync_links(current_titles(tables["raw_titles"]), tables, target)[
        "link_changes"
    ]


def merge_staged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current titles into all nine tables and return each show with its name arrays."""
    tables = TableFolder(spark, data_dir)
    target = Store.scratch(spark, "warehouse")
    merged = merging.merge_titles(current_titles(tables["raw_titles"]), tables, target)
    return distinct_shows_with_names(merged)
