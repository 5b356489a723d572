"""Incremental merge of newly staged titles into the warehouse, preserving existing keys.

The jobs expect ``titles`` as returned by ``current_titles``: cleaned, with one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.functions.lists import list_items, matching_condition_names
from showloom.model import (
    DIMENSIONS,
    LIST_FIELDS,
    SHOW_COLUMNS,
    TITLE_FIELDS,
    Dimension,
    Tables,
)
from showloom.operators.frames import union_all
from showloom.operators.joins import find_new_keys, skew_join, with_group_aggregates
from showloom.sources.scratch import materialize
from showloom.sources.store import Draft, Release, Store
from showloom.staging.titles import explode_dimension_names
from showloom.warehouse.dimensions import assign_surrogate_keys, next_key_numbers
from showloom.warehouse.stacked import all_members, select_dimension_members

COMPARED_COLUMNS = tuple(column for column in SHOW_COLUMNS if column != "show_id")


def _compare_with_stored(titles: DataFrame, shows: DataFrame, how: str) -> DataFrame:
    """Join titles to stored shows, adding the ``stored_rows`` count and ``differing_columns``.

    Stored rows are first aggregated to one row per id, with null for any conflicting column, so
    the join is one-to-one even when ids are duplicated.
    """
    common_value_sql = "IF(min({0}) = max({0}) AND count({0}) = count(*), min({0}), NULL) AS stored_{0}"
    stored = shows.groupBy("show_id").agg(
        F.count("*").alias("stored_rows"),
        *(F.expr(common_value_sql.format(column)) for column in COMPARED_COLUMNS),
    )
    diff_columns = matching_condition_names(
        {
            column: ~F.equal_null(column, f"stored_{column}")
            for column in COMPARED_COLUMNS
        }
    )
    staged = titles.withColumn("staged", F.lit(True))
    return staged.join(stored, "show_id", how).withColumn(
        "differing_columns", diff_columns
    )


def reconcile(titles: DataFrame, shows: DataFrame) -> DataFrame:
    """Return the reconciliation status and differing columns for each staged or stored show id."""
    diff_columns = F.col("differing_columns")
    status = (
        F.when(F.isnull("stored_rows"), "only_staged")
        .when(F.isnull("staged"), "only_stored")
        .when(F.size(diff_columns) > 0, "different")
        .otherwise("equal")
    )
    return _compare_with_stored(titles.select(*SHOW_COLUMNS), shows, "full").select(
        "show_id",
        status.alias("status"),
        F.when(status == "different", diff_columns)
        .otherwise(F.array())
        .alias("differing_columns"),
        F.zeroifnull("stored_rows").alias("stored_rows"),
    )


def _exclude_titles(rows: DataFrame, titles: DataFrame) -> DataFrame:
    return skew_join(rows, titles.select("show_id"), "show_id", "left_anti")


def _with_outcomes(titles: DataFrame, shows: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.isnull("stored_rows"), "inserted")
        .when(
            (F.col("stored_rows") == 1) & (F.size("differing_columns") == 0),
            "unchanged",
        )
        .otherwise("updated")
    )
    comparison = _compare_with_stored(titles, shows, "left")
    return comparison.select(*titles.columns, outcome.alias("outcome"))


def _write_shows(titles: DataFrame, shows: DataFrame, draft: Draft) -> None:
    draft.write("upserts", titles.select(*SHOW_COLUMNS, "outcome"))
    upserts = draft["upserts"].drop("outcome")
    draft.write("shows", union_all([upserts, _exclude_titles(shows, upserts)]))


def upsert(titles: DataFrame, shows: DataFrame, target: Store) -> Release:
    """Upsert titles into ``shows`` and publish it. Each title replaces all rows with its id.

    The ``upserts`` table records whether each title was inserted, updated or unchanged.
    """
    with target.transaction() as draft:
        _write_shows(_with_outcomes(titles.select(*SHOW_COLUMNS), shows), shows, draft)
    return draft


def shows_with_outcomes(merged: Tables) -> DataFrame:
    """Return the merged shows with their upsert ``outcome``, or ``kept`` if no title matched."""
    outcomes = merged["upserts"].select("show_id", "outcome")
    return skew_join(merged["shows"], outcomes, "show_id", "left").fillna(
        {"outcome": "kept"}
    )


def _assign_new_member_keys(
    names: DataFrame, known: DataFrame, tables: Tables
) -> DataFrame:
    """Return stacked members for names not in ``known``, with surrogate keys unused in any table."""
    new_names = find_new_keys(names, known, ["dimension", "name"])
    return assign_surrogate_keys(new_names, next_key_numbers(tables))


def _extended_dimensions(
    tables: Tables, new_members: DataFrame
) -> dict[str, DataFrame]:
    return {
        dim.table: union_all(
            [tables[dim.table], select_dimension_members(new_members, dim)]
        )
        for dim in DIMENSIONS
    }


def add_new_names(titles: DataFrame, tables: Tables, target: Store) -> Release:
    """Publish the four dimensions with new names appended. Existing rows are unchanged."""
    new_members = _assign_new_member_keys(
        explode_dimension_names(titles), all_members(tables), tables
    )
    return target.publish(_extended_dimensions(tables, new_members))


def key_assignments(before: Tables, after: Tables) -> DataFrame:
    """Return the smallest previous id (``kept_id``) and the id to link to, per dimension and name."""
    previous_members = all_members(before).withColumnRenamed("member_id", "kept_id")
    return (
        union_all([previous_members, all_members(after)])
        .groupBy("dimension", "name")
        .agg(F.min("kept_id").alias("kept_id"), F.min("member_id").alias("member_id"))
    )


def _filter_dimension(stacked: DataFrame, dim: Dimension) -> DataFrame:
    return stacked.filter(F.col("dimension") == dim.table).drop("dimension")


def _materialize_titles(titles: DataFrame, tables: Tables) -> DataFrame:
    """Materialize the titles with a ``has_links`` flag, true if any bridge references the title."""
    linked_ids = union_all(
        tables[dim.bridge].select("show_id") for dim in DIMENSIONS
    ).distinct()
    flagged = titles.join(
        linked_ids.withColumn("has_links", F.lit(True)), "show_id", "left"
    )
    return materialize(flagged.fillna({"has_links": False}), "titles", compact=True)


def _diff_links(titles: DataFrame, tables: Tables, members: DataFrame) -> DataFrame:
    """Return ``listed`` and ``stored`` flags and any reusable ``member_id`` per title and name.

    Each bridge is joined separately so that Spark can broadcast the small dimensions.
    """

    def resolve_stored_links(dim: Dimension) -> DataFrame:
        title_links = skew_join(
            tables[dim.bridge], titles.select("show_id"), "show_id", "left_semi"
        )
        title_links = title_links.withColumnRenamed(dim.id_column, "member_id")
        resolved_links = skew_join(
            title_links, _filter_dimension(members, dim), "member_id"
        )
        return resolved_links.withColumn("dimension", F.lit(dim.table))

    stored_links = union_all(map(resolve_stored_links, DIMENSIONS))
    return (
        union_all([explode_dimension_names(titles, keep=["show_id"]), stored_links])
        .groupBy("dimension", "show_id", "name")
        .agg(
            F.bool_or(F.isnull("member_id")).alias("listed"),
            F.bool_or(F.isnotnull("member_id")).alias("stored"),
            F.min(F.when(F.col("names") == 1, F.col("member_id"))).alias("member_id"),
        )
    )


def _initial_links(titles: DataFrame, dim: Dimension) -> DataFrame:
    """Build the link diff for titles with no stored links by exploding the dimension's list field."""
    names = titles.select(
        "show_id", F.explode(list_items(F.col(dim.list_field))).alias("name")
    )
    return names.withColumns(
        {"dimension": F.lit(dim.table), "listed": F.lit(True), "stored": F.lit(False)}
    )


def _write_links(titles: DataFrame, tables: Tables, draft: Draft) -> None:
    # Count ``names`` per id to exclude ambiguous ids: a link to one would resolve to all its names.
    members_with_counts = with_group_aggregates(
        all_members(tables).distinct(), ["dimension", "member_id"], names=F.count("*")
    )
    members = materialize(
        members_with_counts, "members", split_by="dimension", compact=True
    )

    # Titles with no stored links skip the diff, since all their links are inserts.
    linked_titles = titles.filter("has_links")
    unlinked_titles = titles.filter("NOT has_links")
    link_diff = _diff_links(linked_titles, tables, members)
    link_diff = materialize(link_diff, "links", split_by="dimension", compact=True)
    links = union_all(
        [link_diff, *(_initial_links(unlinked_titles, dim) for dim in DIMENSIONS)]
    )

    unambiguous_members = members.filter("names = 1")
    unresolved_links = links.filter("listed AND member_id IS NULL").drop("member_id")
    new_members = _assign_new_member_keys(unresolved_links, unambiguous_members, tables)
    min_ids = unambiguous_members.groupBy("dimension", "name").agg(
        F.min("member_id").alias("member_id")
    )
    id_lookup = union_all([min_ids, new_members])

    def rebuild_bridge(dim: Dimension) -> DataFrame:
        new_links = skew_join(
            _filter_dimension(unresolved_links, dim),
            _filter_dimension(id_lookup, dim),
            "name",
            "left",
        )
        retained_links = _filter_dimension(links, dim).filter(
            "listed AND member_id IS NOT NULL"
        )
        synced_links = union_all([retained_links, new_links]).selectExpr(
            "show_id", f"member_id AS {dim.id_column}"
        )
        return union_all(
            [synced_links, _exclude_titles(tables[dim.bridge], linked_titles)]
        )

    changes = links.filter("listed != stored").selectExpr(
        "dimension", "show_id", "name", "IF(listed, 'add', 'remove') AS change"
    )
    bridges = {dim.bridge: rebuild_bridge(dim) for dim in DIMENSIONS}
    draft.write_all(
        {
            **bridges,
            **_extended_dimensions(tables, new_members),
            "link_changes": changes,
        }
    )


def sync_links(titles: DataFrame, tables: Tables, target: Store) -> Release:
    """Publish dimensions and bridges that link each title to exactly the names in its list fields.

    Links that are still valid keep their ids, and links of other shows are unchanged. The
    ``link_changes`` table records each name added to or removed from a title.
    """
    title_lists = _materialize_titles(titles.select("show_id", *LIST_FIELDS), tables)
    with target.transaction() as draft:
        _write_links(title_lists, tables, draft)
    return draft


def merge_titles(titles: DataFrame, tables: Tables, target: Store) -> Release:
    """Incrementally load all nine tables, combining ``upsert`` and ``sync_links`` in one release."""
    titles = _materialize_titles(
        _with_outcomes(titles.select(*TITLE_FIELDS), tables["shows"]), tables
    )
    with target.transaction() as draft:
        _write_shows(titles, tables["shows"], draft)
        _write_links(titles, tables, draft)
    return draft
