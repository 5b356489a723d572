"""Bridge tables and key lookups that link facts to the dimension members they reference by name."""

from __future__ import annotations

import warnings

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.operators.frames import union_all
from showloom.operators.joins import anti_join, skew_join
from showloom.sources.scratch import materialize_with_count

JOIN_TYPES = ("inner", "left", "right", "full")


class UnmatchedNames(UserWarning):
    """Issued when facts reference a name that is missing from the dimension."""


def build_bridge(
    items: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dimension_key: str,
    item_column: str,
    name_column: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join items to the dimension by name and return the distinct (fact key, dimension key) pairs.

    ``left`` adds (fact key, null) for each fact with an unmatched item, ``right`` adds (null,
    dimension key) for each unreferenced member, and ``full`` adds both. ``name_column`` defaults
    to ``item_column``.
    """
    if how not in JOIN_TYPES:
        raise ValueError(
            f"a {how!r} join cannot return the keys of both sides; use one of {JOIN_TYPES}"
        )
    facts = items.select(fact_key, F.col(item_column).alias("_name"))
    members = dimension.select(
        dimension_key, F.col(name_column or item_column).alias("_name")
    )
    pairs = skew_join(
        facts,
        members.distinct(),
        "_name",
        "left" if how in ("left", "full") else "inner",
    )
    if how in ("right", "full"):
        # Spark cannot split skewed keys in a right or full join, so add unused members separately.
        pairs = union_all([pairs, anti_join(members, facts, "_name")])
    return pairs.select(fact_key, dimension_key).distinct()


def lookup_dimension_keys(
    items: DataFrame, dimension: DataFrame, name_column: str, dimension_key: str
) -> DataFrame:
    """Left join items to the dimension by name to add its key, or null if there is no match.

    All items are kept, with one row per match. The result is materialized, and a warning reports
    the number of rows with a null key.
    """
    joined = skew_join(
        items, dimension.select(name_column, dimension_key), name_column, "left"
    )
    result, unmatched_count = materialize_with_count(
        joined.select(*items.columns, dimension_key),
        "keyed-items",
        F.col(dimension_key).isNull(),
    )
    if unmatched_count:
        warnings.warn(
            f"{unmatched_count} rows have a null {dimension_key}",
            UnmatchedNames,
            stacklevel=2,
        )
    return result


class KeyLookup(Transformer):
    """Spark ML pipeline stage that applies ``lookup_dimension_keys``."""

    def __init__(self, dimension: DataFrame, name_column: str, member_key: str):
        super().__init__()
        self.dimension = dimension
        self.name_column = name_column
        self.member_key = member_key

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return lookup_dimension_keys(
            dataset, self.dimension, self.name_column, self.member_key
        )
