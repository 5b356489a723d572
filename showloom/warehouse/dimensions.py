"""Assign surrogate keys and build dimension and bridge tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.functions.keys import key_number, format_padded_key
from showloom.functions.lists import list_items
from showloom.functions.literals import typed_literal
from showloom.model import (
    BRIDGE_TABLES,
    DIMENSION_TABLES,
    DIMENSIONS,
    Dimension,
    Tables,
)
from showloom.operators.joins import skew_join
from showloom.operators.ordered import with_sequential_index
from showloom.staging.titles import explode_dimension_names
from showloom.warehouse.stacked import all_keys, dimension_of_table


def assign_surrogate_keys(
    names: DataFrame, key_offsets: Mapping[str, int] | None = None
) -> DataFrame:
    """Assign a ``key_number`` and a ``member_id`` to distinct (``dimension``, ``name``) rows.

    ``key_number`` is the name's zero-based sort position within its dimension, so it depends only
    on the set of names, not on row order or partitioning. IDs start from ``key_offsets``.
    """
    key_specs = {
        dim.table: {
            "first": (key_offsets or {}).get(dim.table, 0),
            "digits": dim.key_digits,
        }
        for dim in DIMENSIONS
    }
    key_spec_map = typed_literal(
        key_specs, "map<string,struct<first:decimal(37,0),digits:int>>"
    )
    key_spec = key_spec_map[F.col("dimension")]
    member_id = format_padded_key(
        key_spec["first"] + F.col("key_number"), key_spec["digits"]
    )
    numbered = with_sequential_index(
        names.select("dimension", "name"), ["name"], "key_number", "dimension"
    )
    return numbered.withColumn("member_id", member_id)


def build_dimension_members(
    titles: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Build stacked dimension members with new surrogate keys for all names in the clean titles."""
    return assign_surrogate_keys(
        explode_dimension_names(titles, dimensions=dimensions).distinct()
    )


def next_key_numbers(tables: Tables) -> dict[str, int]:
    """Return the next key number for each dimension: its current maximum plus one.

    Bridge tables are included so a new member cannot reuse an orphaned row's ID and inherit the row.
    """
    keys = all_keys(tables, [*DIMENSION_TABLES, *BRIDGE_TABLES])
    keys_by_dimension = keys.groupBy(dimension_of_table())
    max_keys = keys_by_dimension.agg(F.max(key_number(F.col("member_id")))).collect()
    return {
        dimension: int(max_key) + 1
        for dimension, max_key in max_keys
        if max_key is not None
    }


def bridge_of(titles: DataFrame, members: DataFrame, dim: Dimension) -> DataFrame:
    """Build the bridge table from current titles to a dimension containing each of their names once.

    Titles, list items and member names are already unique, so no deduplication shuffle is needed.
    """
    name = F.explode(list_items(F.col(dim.list_field))).alias(dim.name_column)
    joined = skew_join(titles.select("show_id", name), members, dim.name_column, "left")
    return joined.select("show_id", dim.id_column)
