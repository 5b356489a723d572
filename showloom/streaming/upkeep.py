"""Streaming jobs that sync warehouse tables and a report with each title's current version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.functions.lists import list_items
from showloom.model import CASTING, SHOW_COLUMNS, VERSION_ORDER, Tables
from showloom.operators.frames import union_all
from showloom.operators.joins import skew_join
from showloom.sources.scratch import materialize
from showloom.sources.store import Draft
from showloom.staging.titles import current_titles
from showloom.streaming.job import PASSTHROUGH_SQL, StreamJob, apply_merge_rule
from showloom.streaming.lookups import Lookup
from showloom.warehouse.dimensions import assign_surrogate_keys
from showloom.warehouse.stacked import select_dimension_members

ACTORS = Lookup(CASTING.table, ("actor",))
COUNTED_TITLES = Lookup("counted_titles", ("show_id",))


def _latest_version_sql(rank_function: str) -> str:
    order_by = ", ".join(f"{column} DESC" for column in VERSION_ORDER)
    rank_expr = f"{rank_function}() OVER (PARTITION BY show_id ORDER BY {order_by})"
    return f"SELECT * EXCEPT (age) FROM (SELECT *, {rank_expr} AS age FROM {{rows}}) WHERE age = 1"


# Select each title's latest version: row_number keeps one row, rank keeps all of its rows.
LATEST_VERSION_SQL = _latest_version_sql("row_number")
LATEST_LINKS_SQL = _latest_version_sql("rank")


class UpsertShows(StreamJob):
    """Upsert each title's current version and its source ``raw_id`` into ``shows``.

    Versions are ordered by export time, not arrival, so a late-arriving older version is ignored.
    """

    appended = {"show_versions": LATEST_VERSION_SQL}
    views = {
        "shows": (
            f"SELECT * EXCEPT (exported_at) FROM ({LATEST_VERSION_SQL})",
            "show_versions",
        )
    }

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        draft.append(
            "show_versions", current_titles(batch).select(*SHOW_COLUMNS, *VERSION_ORDER)
        )


class MaintainCasting(StreamJob):
    """Maintain the ``casting`` dimension and its bridge table with stable surrogate keys.

    The dimension is append-only, and each batch's new names continue the key sequence. Bridge rows
    record their source version, and only those from a title's latest version apply. A version with
    no cast writes a tombstone row with a null actor to supersede the older rows.
    """

    appended = {CASTING.table: PASSTHROUGH_SQL, "link_versions": LATEST_LINKS_SQL}
    views = {
        CASTING.bridge: (
            f"SELECT show_id, actor_id FROM ({LATEST_LINKS_SQL}) WHERE actor_id IS NOT NULL",
            "link_versions",
        )
    }
    lookups = [ACTORS]

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        actor = F.explode_outer(list_items(F.col("cast_list"))).alias("actor")
        roles = materialize(
            current_titles(batch).select("show_id", *VERSION_ORDER, actor), "roles"
        )
        names = roles.select("actor").dropna().distinct()
        existing_dfs = []
        if CASTING.table in draft:
            existing_actors = materialize(ACTORS.matching(draft, roles), "known")
            names = names.join(existing_actors, "actor", "left_anti")
            existing_dfs = [existing_actors]

        next_key = draft.notes.get("keys_given", 0)
        new_names = names.select(F.lit(CASTING.table), "actor").toDF(
            "dimension", "name"
        )
        new_actors = select_dimension_members(
            assign_surrogate_keys(new_names, {CASTING.table: next_key}), CASTING
        )
        draft.notes["keys_given"] = next_key + new_actors.count()
        links = skew_join(
            roles, union_all([*existing_dfs, new_actors]), "actor", "left"
        ).drop("actor")
        draft.append_all(
            {CASTING.table: ACTORS.laid_out(draft, new_actors), "link_versions": links}
        )


def resolve_cast_names(tables: Tables) -> DataFrame:
    """Join the ``MaintainCasting`` bridge table to its dimension to add actor names."""
    joined = skew_join(tables[CASTING.bridge], tables[CASTING.table], "actor_id")
    return joined.select("show_id", "actor", "actor_id")


class CountGenreYears(StreamJob):
    """Maintain ``genre_year_counts``, the number of current titles per genre and release year.

    Counts are updated incrementally: a title that supersedes its version in ``counted_titles``
    decrements each of its old groups and increments each of its new ones.
    """

    appended = {COUNTED_TITLES.table: LATEST_VERSION_SQL}
    lookups = [COUNTED_TITLES]

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        columns = ("show_id", *VERSION_ORDER, "release_year", "listed_in")
        incoming = materialize(current_titles(batch).select(*columns), "titles")
        if COUNTED_TITLES.table in draft:
            existing = materialize(COUNTED_TITLES.matching(draft, incoming), "titles")
            partial_counts = [
                draft["genre_year_counts"],
                self._groups(apply_merge_rule(LATEST_VERSION_SQL, existing), -1),
                self._groups(
                    apply_merge_rule(
                        LATEST_VERSION_SQL, union_all([existing, incoming])
                    ),
                    1,
                ),
            ]
        else:
            partial_counts = [self._groups(incoming, 1)]
        counts = (
            union_all(partial_counts)
            .groupBy("genres", "release_year")
            .agg(F.sum("num_shows").alias("num_shows"))
        )
        draft.write("genre_year_counts", counts.filter(F.col("num_shows") > 0))
        draft.append(COUNTED_TITLES.table, COUNTED_TITLES.laid_out(draft, incoming))

    @staticmethod
    def _groups(titles: DataFrame, delta: int) -> DataFrame:
        genres = F.explode(list_items(F.col("listed_in"))).alias("genres")
        return titles.select(genres, "release_year", F.lit(delta).alias("num_shows"))
