"""Joins from shows to dimension member names through the bridge tables.

These functions do not assume that key constraints hold. An id with several names resolves to all
of them, and null or unmatched ids resolve to none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.model import DIMENSIONS, Dimension, Tables
from showloom.operators.frames import union_all
from showloom.operators.joins import matching, skew_join


def _resolve_member_names(tables: Tables, dim: Dimension) -> DataFrame:
    members = tables[dim.table].select(dim.id_column, dim.name_column).distinct()
    return skew_join(tables[dim.bridge], members, dim.id_column).select(
        "show_id", dim.name_column
    )


def linked_names(tables: Tables, dim: Dimension) -> DataFrame:
    """Return a bridge's distinct (show_id, name) pairs, including ids missing from ``shows``."""
    return _resolve_member_names(tables, dim).distinct()


def show_names(tables: Tables, dim: Dimension) -> DataFrame:
    """Return the distinct (show_id, name) pairs whose id exists in ``shows``."""
    return matching(
        _resolve_member_names(tables, dim), tables["shows"], "show_id"
    ).distinct()


def show_names_with(tables: Tables, dim: Dimension, *columns: str) -> DataFrame:
    """Join the distinct (show_id, name) pairs to the distinct values of the given show columns."""
    shows = tables["shows"].select("show_id", *columns).distinct()
    return skew_join(linked_names(tables, dim), shows, "show_id")


def names_by_dimension(tables: Tables, dimensions: Sequence[Dimension]) -> DataFrame:
    """Union several bridges as (``dimension``, ``show_id``, ``name``), without deduplicating."""
    return union_all(
        _resolve_member_names(tables, dim).select(
            F.lit(dim.table).alias("dimension"),
            "show_id",
            F.col(dim.name_column).alias("name"),
        )
        for dim in dimensions
    )


def _name_lists(tables: Tables, dimensions: Sequence[Dimension]) -> DataFrame:
    """Collect a sorted array of distinct names per dimension for each linked ``show_id``."""
    links = union_all(
        _resolve_member_names(tables, dim)
        .toDF("show_id", "name")
        .withColumn("list", F.lit(index))
        for index, dim in enumerate(dimensions)
    )
    agg_exprs = (
        F.expr(
            f"sort_array(collect_set(IF(list = {index}, name, NULL))) AS {dim.array_column}"
        )
        for index, dim in enumerate(dimensions)
    )
    # Repartition first: links are clustered by member, so partial aggregation would build sets per row.
    return links.repartition("show_id").groupBy("show_id").agg(*agg_exprs)


def _fill_null_lists(shows: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    return shows.withColumns(
        {
            dim.array_column: F.coalesce(dim.array_column, F.array())
            for dim in dimensions
        }
    )


def with_name_lists(
    shows: DataFrame, tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add a sorted array of distinct names per dimension to each show, empty if it has none."""
    name_lists = _name_lists(tables, dimensions)
    return _fill_null_lists(skew_join(shows, name_lists, "show_id", "left"), dimensions)


def distinct_shows_with_names(tables: Tables) -> DataFrame:
    """Return the distinct ``shows`` rows with the name arrays of all four dimensions.

    Deduplication and name aggregation both partition by ``show_id``, so the join adds no shuffle.
    """
    shows = tables["shows"].repartition("show_id").distinct()
    name_lists = _name_lists(tables, DIMENSIONS)
    return _fill_null_lists(shows.join(name_lists, "show_id", "left"), DIMENSIONS)
