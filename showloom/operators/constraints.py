"""Schema and primary key validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showloom.operators.frames import deduplicate_with_counts


class SchemaMismatch(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def validate_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Select the expected columns, or raise ``SchemaMismatch`` listing any missing or mistyped."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is absent")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return df.select(expected_schema.names)


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate or null-containing keys with their ``row_count`` and ``distinct_rows``."""
    key_counts = (
        deduplicate_with_counts(df, "_copies")
        .groupBy(*key_columns)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )
    has_null_key = reduce(or_, map(F.isnull, key_columns))
    return key_counts.filter((F.col("row_count") > 1) | has_null_key)
