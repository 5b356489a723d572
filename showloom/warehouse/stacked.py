"""Helpers to stack (union) warehouse tables into one DataFrame so they share a single shuffle."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.literals import typed_literal
from showloom.model import (
    DIMENSION_TABLES,
    DIMENSIONS,
    PARENT_KEYS,
    PRIMARY_KEYS,
    WAREHOUSE_TABLES,
    Dimension,
    Tables,
)
from showloom.operators.frames import union_all


def all_members(tables: Tables) -> DataFrame:
    """Union the four dimension tables as ``dimension``, ``member_id`` and ``name``."""
    return union_all(
        tables[dim.table].selectExpr(
            f"'{dim.table}' AS dimension",
            f"{dim.id_column} AS member_id",
            f"{dim.name_column} AS name",
        )
        for dim in DIMENSIONS
    )


def select_dimension_members(
    members: DataFrame, dim: Dimension, table_column: str = "dimension"
) -> DataFrame:
    """Filter stacked members to one dimension and restore that table's schema."""
    dimension_rows = members.filter(F.col(table_column) == dim.table)
    return dimension_rows.select("member_id", "name").toDF(
        dim.id_column, dim.name_column
    )


def _common_key(table: str) -> list[str]:
    """Return SQL expressions mapping a table's key to the common schema. Unused columns are null."""
    key_exprs = {"show_id": "STRING(NULL)", "member_id": "STRING(NULL)"}
    for column in PRIMARY_KEYS[table]:
        key_exprs[column if column == "show_id" else "member_id"] = column
    return [
        f"'{table}' AS table_name",
        *(f"{expr} AS {alias}" for alias, expr in key_exprs.items()),
    ]


def all_keys(
    tables: Tables, table_names: Iterable[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Union the tables' primary keys as ``table_name``, ``show_id`` and ``member_id``."""
    return union_all(tables[name].selectExpr(_common_key(name)) for name in table_names)


def select_bridge_links(keys: DataFrame, dim: Dimension) -> DataFrame:
    """Filter stacked keys to one bridge and restore that table's schema."""
    bridge_rows = keys.filter(F.col("table_name") == dim.bridge)
    return bridge_rows.select("show_id", "member_id").toDF("show_id", dim.id_column)


def dimension_of_table() -> Column:
    """Return the dimension that a stacked key's ``member_id`` belongs to, or null for ``shows``."""
    dimension_by_table = {
        table: dim.table for dim in DIMENSIONS for table in (dim.table, dim.bridge)
    }
    return F.try_element_at(
        typed_literal(dimension_by_table, "map<string,string>"), "table_name"
    )


def has_null_key() -> Column:
    """Return whether a stacked key has a null in any of its table's primary key columns."""
    table = F.col("table_name")
    missing_show_id = F.isnull("show_id") & ~table.isin(*DIMENSION_TABLES)
    return missing_show_id | (F.isnull("member_id") & (table != "shows"))


def parent_ids(tables: Tables) -> DataFrame:
    """Return the ``parent`` table name and ``id`` of every row in ``shows`` and the dimensions."""
    return union_all(
        tables[table].selectExpr(f"'{table}' AS parent", f"{column} AS id")
        for table, column in PARENT_KEYS.items()
    )
