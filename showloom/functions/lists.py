"""Expressions for delimited lists stored in a string column."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_items(text: Column, separator: str = ",") -> Column:
    """Split a delimited list into distinct, trimmed, non-empty items, preserving their order.

    Items are trimmed before deduplication, so ``"A, B,B"`` yields two. The separator is a literal
    string, not a regex. Null input returns null.
    """
    if not separator:
        raise ValueError("the list separator must not be empty")
    items = F.transform(F.split(text, re.escape(separator)), lambda item: F.trim(item))
    return F.array_distinct(F.array_remove(items, ""))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
