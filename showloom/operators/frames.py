"""Helpers for creating, combining and deduplicating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showloom.functions.literals import typed_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_with_counts(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return df.groupBy(df.columns).agg(F.count("*").alias(count_column))


def constant_rows(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as report lines shown even for empty input."""
    structs = typed_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(structs))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the schema's column names and types."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns)
