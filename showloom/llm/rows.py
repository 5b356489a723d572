"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.literals import quote_identifier
from showloom.operators.joins import skew_join

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit key hashes to broadcast to avoid shuffling a full table.
MAX_BROADCAST_KEYS = 4_000_000


def column(name: str) -> Column:
    """Reference a column by name, escaping any special characters."""
    return F.col(quote_identifier(name))


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def word_count(name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(sanitize_text(name), F.lit(WORD_PATTERN)).cast("long")


def assign_fold(name: str, n_folds: int) -> Column:
    """Return the CRC-32 of the id string modulo ``n_folds``, a split other tools can reproduce."""
    return F.crc32(column(name).cast("string")) % n_folds


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact, non-null join key shared only by rows with the same id and content."""
    hash_inputs = [
        expr for name in content_cols for expr in (column(name), column(name).isNull())
    ]
    return F.struct(
        column(id_col).alias("id"), F.xxhash64(*hash_inputs).alias("content")
    )


def with_working_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns, renaming the input columns by position to avoid name collisions."""
    input_aliases = [f"input_{i}" for i in range(len(df.columns))]
    return df.select("*", *working_cols.values()).toDF(*input_aliases, *working_cols)


def restore_columns(
    working_df: DataFrame, df: DataFrame, result_cols: Sequence[str]
) -> DataFrame:
    """Select the columns of ``df`` under their original names, followed by ``result_cols``."""
    original_cols = [
        F.col(f"input_{i}").alias(name)
        for i, name in enumerate(df.columns)
        if name.lower() not in result_cols
    ]
    return working_df.select(*original_cols, *result_cols)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Join the non-key columns of ``results`` back to ``df`` on ``key``.

    Operators work on narrow tables and end with this join, which shuffles only the input columns
    that are used downstream.
    """
    joined = skew_join(with_working_columns(df, key=key), results, "key")
    return restore_columns(
        joined, df, [name for name in results.columns if name != "key"]
    )


def join_with_prefilter(
    keys_df: DataFrame, wide_df: DataFrame, on: str, n_keys: int
) -> DataFrame:
    """Inner join ``keys_df`` to a wide table in which only a few rows may match.

    If ``n_keys``, the measured row count of ``keys_df``, is small enough, the wide table is
    filtered by a broadcast semi join on the key hashes before it is shuffled.
    """
    if n_keys <= MAX_BROADCAST_KEYS:
        key_hashes = F.broadcast(keys_df.select(F.xxhash64(on).alias("wanted")))
        wide_df = wide_df.join(
            key_hashes, F.xxhash64(on) == F.col("wanted"), "left_semi"
        )
    return skew_join(keys_df, wide_df, on)


def select_most_frequent(
    df: DataFrame, count_col: str, size: Column, budget: int
) -> DataFrame:
    """Select the rows with the highest counts whose total size fits within ``budget``.

    Only a histogram is collected, and n occurrences yield fewer than sqrt(2n) distinct counts.
    """
    histogram = df.groupBy(count_col).agg(F.sum(size)).collect()
    for occurrences, total_size in sorted(histogram, reverse=True):
        budget -= total_size
        if budget < 0:
            return df.filter(F.col(count_col) > occurrences)
    return df
