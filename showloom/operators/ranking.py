"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes a limit on ``row_number`` below the shuffle (a partial ``WindowGroupLimit``), so
    each task shuffles at most ``top_n`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= top_n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the version columns."""
    return top_per_group(df, keys, [F.desc(column) for column in version_cols], 1).drop(
        "place"
    )
