"""Expressions for missing values: SQL nulls and the NaN markers written by a document store.

These functions take column names. They are applied to every field of a document, so they are built
as SQL strings, which need only one JVM call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from showloom.functions.literals import quote_identifier

# A document store's NaN as it appears in a string column: extended JSON, with or without a space.
NAN_MARKERS = ('{"$numberDouble": "NaN"}', '{"$numberDouble":"NaN"}')

_NAN_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NAN_MARKERS)


def _nan_marker_predicate(column: str) -> str:
    return f"CAST({quote_identifier(column)} AS STRING) IN ({_NAN_MARKERS_SQL})"


def is_nan_marker(column: str) -> Column:
    """Check whether a value of any type exactly matches a NaN marker. Null input returns null."""
    return F.expr(_nan_marker_predicate(column))


def is_missing(*columns: str) -> Column:
    """Check whether any of the columns is null or a NaN marker. Empty strings are not missing."""
    predicates = (
        f"{quote_identifier(column)} IS NULL OR {_nan_marker_predicate(column)}"
        for column in columns
    )
    return F.expr(" OR ".join(predicates))


def null_if_nan_marker(column: str) -> Column:
    """Replace NaN markers with null."""
    return F.expr(
        f"IF({_nan_marker_predicate(column)}, NULL, {quote_identifier(column)})"
    )
