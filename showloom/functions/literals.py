"""Helpers for building SQL identifiers and literals from Python values."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested value of the given SQL type, constant-folded to one literal at planning time.

    ``lit`` does not accept dictionaries and makes one JVM call per list element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
