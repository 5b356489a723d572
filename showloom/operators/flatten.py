"""Explode delimited lists and integer ranges into one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showloom.functions.lists import list_items
from showloom.functions.missing import null_if_nan_marker

# Maximum number of rows that ``explode_range`` generates from one row without a shuffle.
NUMBERS_PER_BLOCK = 10_000


def flatten_list(
    df: DataFrame,
    list_column: str,
    item_column: str,
    separator: str = ",",
    keep_empty: bool = False,
) -> DataFrame:
    """Explode each distinct input row into one row per list item, keeping all input columns.

    A missing list is treated as empty. With ``keep_empty``, rows without items are kept with a
    null item. Rows are deduplicated before exploding to keep the shuffle small.
    """
    if item_column.lower() in (name.lower() for name in df.columns):
        raise ValueError(
            f"the item column {item_column!r} would hide a column that is kept"
        )
    explode = F.explode_outer if keep_empty else F.explode
    items = list_items(null_if_nan_marker(list_column), separator)
    return df.distinct().select("*", explode(items).alias(item_column))


def distinct_items(
    df: DataFrame, list_column: str, item_column: str, separator: str = ","
) -> DataFrame:
    """Return a single-column DataFrame of the distinct items across all lists in a column."""
    items = list_items(null_if_nan_marker(list_column), separator)
    return df.select(F.explode(items).alias(item_column)).distinct()


def explode_range(df: DataFrame, limit_column: str, output_column: str) -> DataFrame:
    """Explode each row into one row per integer from 1 to ``limit_column``, which must be positive.

    Long ranges are split into blocks and repartitioned first, so no task expands a whole range.
    """
    block_start = F.col("_first")
    limit = F.col(limit_column)
    block_starts = F.sequence(F.lit(1), limit, F.lit(NUMBERS_PER_BLOCK))
    blocks = df.withColumn("_first", F.explode(block_starts))
    numbers = F.sequence(
        block_start, F.least(limit, block_start + NUMBERS_PER_BLOCK - 1)
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(output_column, F.explode(numbers))
        .drop("_first")
    )
