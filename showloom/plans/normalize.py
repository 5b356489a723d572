"""Normalize staged documents into the nine warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from showloom.concurrency import run_concurrently
from showloom.model import (
    DIMENSIONS,
    SCHEMAS,
    SHOW_COLUMNS,
    TITLE_FIELDS,
    WAREHOUSE_TABLES,
    Dimension,
)
from showloom.operators.constraints import validate_schema
from showloom.sources.documents import Source
from showloom.sources.scratch import materialize
from showloom.sources.store import Draft, Release, Store
from showloom.staging.titles import current_titles
from showloom.warehouse.dimensions import bridge_of, build_dimension_members
from showloom.warehouse.stacked import select_dimension_members

LOADED_TITLES = "loaded_titles"


def _write_missing_tables(
    titles: DataFrame,
    draft: Draft,
    missing: Collection[str],
    after_each: Callable[[], None],
) -> None:
    """Write the missing tables. Each bridge is written after its dimension and uses its keys."""

    def write_if_missing(name: str, build: Callable[[], DataFrame]) -> None:
        if name in missing:
            draft.write(name, build())
            after_each()

    def write_shows() -> None:
        write_if_missing("shows", lambda: titles.select(*SHOW_COLUMNS))

    def write_dimensions() -> None:
        missing_dims = [dim for dim in DIMENSIONS if dim.table in missing]
        members = (
            build_dimension_members(titles, missing_dims) if missing_dims else None
        )

        def write_dimension_and_bridge(dim: Dimension) -> None:
            write_if_missing(dim.table, lambda: select_dimension_members(members, dim))
            write_if_missing(
                dim.bridge, lambda: bridge_of(titles, draft[dim.table], dim)
            )

        run_concurrently(draft.spark, write_dimension_and_bridge, DIMENSIONS)

    run_concurrently(draft.spark, lambda step: step(), [write_shows, write_dimensions])


def read_current_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Read the current titles from a document source, raising on missing or mistyped columns."""
    return current_titles(validate_schema(source.read(spark), SCHEMAS["raw_titles"]))


def normalize(source: Source, target: Store) -> Release:
    """Clean the source's documents, and rebuild the target warehouse from their current titles."""
    return rebuild(read_current_titles(target.spark, source), target)


def rebuild(titles: DataFrame, target: Store) -> Release:
    """Build all nine tables from current titles, and replace the target's tables atomically."""
    titles = materialize(titles.select(*TITLE_FIELDS), "titles")
    with target.transaction() as draft:
        _write_missing_tables(titles, draft, WAREHOUSE_TABLES, after_each=lambda: None)
    return draft


def load_resumably(
    titles: DataFrame, target: Store, up_to: str = WAREHOUSE_TABLES[-1]
) -> Release:
    """Load cleaned titles into a new warehouse table by table, or resume an interrupted load.

    Each completed table is published immediately and never rewritten. The titles are snapshotted
    first, so a later run builds the remaining tables from the same rows even if the source has
    changed. ``up_to`` names the last table, in load order, that this run should write.
    """
    draft = target.draft()
    if LOADED_TITLES not in draft:
        draft.write(LOADED_TITLES, titles.select(*TITLE_FIELDS))
        draft.publish()
    requested = WAREHOUSE_TABLES[: WAREHOUSE_TABLES.index(up_to) + 1]
    missing = [name for name in requested if name not in draft]
    _write_missing_tables(
        draft[LOADED_TITLES], draft, missing, after_each=draft.publish
    )
    return draft
