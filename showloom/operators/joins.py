"""Joins that handle data skew, where one join key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.functions.literals import quote_identifier
from showloom.operators.frames import constant_rows, deduplicate_with_counts, union_all
from showloom.session import shuffle_partitions
from showloom.sources.scratch import materialize_with_metrics

# A key with no more rows than this is never worth splitting over several tasks.
MIN_HOT_ROWS = 10_000

# Maximum keys per task in a hash join, whose hash table cannot spill to disk.
MAX_HASHED_KEYS = 2_000_000

# Target number of rows per salt bucket for a single key in ``fan_out_join``.
ROWS_PER_SALT_BUCKET = 256

# Salt buckets are hashed to tasks, so several small buckets balance better than one large one.
SALT_BUCKETS_PER_TASK = 8


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _mask_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so that the planner treats them as new columns.

    ``greatest`` skips nulls, so values are unchanged. Unlike ``coalesce`` it is never optimised
    away, and referencing the key only once keeps the filters inferred across chained joins short.
    """
    return df.withColumns(
        {key: F.expr(f"greatest({quote_identifier(key)}, NULL)") for key in keys}
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys.

    Spark only splits a skewed join if both inputs come directly from their own shuffles and nothing
    downstream depends on its partitioning. A join before or after an aggregation on the same key
    reuses that aggregation's shuffle and silently sends the hot key to a single task. Masking the
    input and output partitioning prevents this reuse. A side that Spark measures as small is still
    broadcast.

    Both sides of an inner join can be split, but only the left side of a left, semi or anti join.
    """
    keys = _as_list(on)
    joined = _mask_partitioning(left, keys).join(
        _mask_partitioning(right, keys), keys, how
    )
    return _mask_partitioning(joined, keys)


def matching(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other`` (a left semi join)."""
    return skew_join(df, other.select(on).distinct(), on, "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``other``."""
    return skew_join(df, other.select(on).distinct(), on, "left_anti").select(
        df.columns
    )


def find_new_keys(
    df: DataFrame, existing: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the distinct keys that are not in ``existing``.

    Deduplicating both sides removes any skew, so this join can safely reuse their shuffles.
    """
    return (
        df.select(on)
        .distinct()
        .join(existing.select(on).distinct(), _as_list(on), "left_anti")
    )


def flag_matching(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``."""
    lookup = other.select(on).distinct().withColumn(flag, F.lit(True))
    return skew_join(df, lookup, on, "left").select(
        *df.columns, F.col(flag).isNotNull().alias(flag)
    )


def with_group_aggregates(
    df: DataFrame, keys: str | Sequence[str], **aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The keys must not be null.

    A window would send each group to a single task, so this aggregates first and joins the result
    back. The input is read twice and should be materialized if it is expensive to compute.
    """
    per_group = df.groupBy(_as_list(keys)).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return skew_join(df, per_group, keys)


def _salted_join(sides: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    """Inner-join the inputs across all shuffle partitions, shuffling each side once.

    By default Spark broadcasts small inputs or coalesces their partitions, regardless of output
    size. A sort-merge join with an explicit partition count prevents both.
    """
    num_partitions = shuffle_partitions(sides[0].sparkSession)
    repartitioned = (
        side.repartition(num_partitions, *keys).hint("merge") for side in sides
    )
    return reduce(lambda joined, side: joined.join(side, keys), repartitioned).drop(
        "_lane"
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, on: str, size_col: str
) -> DataFrame:
    """Run a many-to-many inner join, salting large keys to balance the output across tasks.

    AQE detects skew from a join's input size, so it misses a key whose few megabytes produce
    billions of rows. Both sides must hold the key's row count in ``size_col``. The left rows of a
    large key are hashed into salt buckets, and its right rows are replicated to every bucket.
    """
    max_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(left.sparkSession)
    num_buckets = F.least(
        F.ceil(F.col(size_col) / ROWS_PER_SALT_BUCKET), F.lit(max_buckets)
    )
    salted = left.withColumn("_lane", F.pmod(F.xxhash64(*left.columns), num_buckets))
    replicated = right.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop(size_col)
    return _salted_join([salted, replicated], [on, "_lane"])


def _plan_salt_grids(key_dfs: Sequence[DataFrame], on: str) -> list[dict]:
    """Compute the number of splits per side (``_cuts``) for each hot key.

    A key is hot if its cost exceeds both ``MIN_HOT_ROWS`` and the average cost per task, so there
    are fewer hot keys than shuffle partitions.
    """
    num_partitions = shuffle_partitions(key_dfs[0].sparkSession)
    side_ids = range(len(key_dfs))
    tagged = union_all(
        side.select(on, F.lit(n).alias("side")) for n, side in enumerate(key_dfs)
    )
    counts = [F.count_if(F.col("side") == n).cast("double") for n in side_ids]
    cost = (prod(counts) + sum(counts)).alias("work")
    sizes = (
        tagged.filter(F.isnotnull(on))
        .groupBy(on)
        .agg(F.array(*counts).alias("rows"), cost)
    )
    sizes, metrics = materialize_with_metrics(
        sizes, "sizes", all=F.sum("work"), most=F.max("work")
    )
    skew_threshold = max((metrics["all"] or 0) / num_partitions, MIN_HOT_ROWS)
    if (metrics["most"] or 0) <= skew_threshold:
        return []

    grids = []
    for key, row_counts, key_cost in sizes.filter(
        F.col("work") > skew_threshold
    ).collect():
        splits = [1] * len(row_counts)
        while prod(splits) < SALT_BUCKETS_PER_TASK * key_cost / skew_threshold:
            splits[max(side_ids, key=lambda n: row_counts[n] / splits[n])] *= 2
        grids.append({on: key, "_cuts": splits})
    return grids


def _salt_rows(side: DataFrame, axis: int, on: str, grids: DataFrame) -> DataFrame:
    """Hash each row to a split of ``axis`` and replicate it to that split's salts (``_lane``)."""

    def count_cells(splits: Column) -> Column:
        return F.aggregate(splits, F.lit(1), lambda product, count: product * count)

    num_splits = F.col("_cuts")[axis]
    stride = count_cells(F.slice("_cuts", 1, axis))
    split_index = F.pmod(F.hash(*side.columns), num_splits)
    salts = F.transform(
        F.sequence(
            F.lit(0), (count_cells(F.col("_cuts")) / num_splits).cast("int") - 1
        ),
        lambda n: (n - n % stride) * num_splits + split_index * stride + n % stride,
    )
    salt = F.explode(F.when(F.isnull("_cuts"), F.array(F.lit(0))).otherwise(salts))
    return side.join(F.broadcast(grids), on, "left").select(
        *side.columns, salt.alias("_lane")
    )


def product_join(
    sides: Sequence[DataFrame], on: str, estimates: Sequence[DataFrame] | None = None
) -> DataFrame:
    """Run a multi-way, many-to-many inner join on one key, shuffling each input only once.

    Keys are counted first, in ``sides`` or in cheaper ``estimates`` of them; a wrong estimate
    affects only performance. A hot key's Cartesian product is split into a grid with one axis per
    side (Afrati and Ullman, 2010), where each cell is a salt bucket. Other keys are not split.
    """
    grids = _plan_salt_grids(estimates or sides, on)
    if not grids:
        return _salted_join(sides, [on])
    schema = f"{quote_identifier(on)}:{sides[0].schema[on].dataType.simpleString()},_cuts:array<int>"
    grids_df = constant_rows(sides[0].sparkSession, schema, grids)
    salted = [_salt_rows(side, axis, on, grids_df) for axis, side in enumerate(sides)]
    return _salted_join(salted, [on, "_lane"])


class KeyDistribution(NamedTuple):
    """A column's distinct key count, maximum rows per key and total row count."""

    column: str
    keys: int
    largest: int
    rows: int


def measure_key_distributions(
    df: DataFrame, columns: Sequence[str]
) -> list[KeyDistribution]:
    """Compute the key distributions of several columns of the same type in a single pass."""
    key_counts = deduplicate_with_counts(df.unpivot([], list(columns), "column", "key"))
    stats = key_counts.groupBy("column").agg(
        F.count("*"), F.max("copies"), F.sum("copies")
    )
    distributions = {row[0]: KeyDistribution(*row) for row in stats.collect()}
    return [
        distributions.get(column, KeyDistribution(column, 0, 0, 0))
        for column in columns
    ]


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, distribution: KeyDistribution
) -> DataFrame:
    """Join to an aggregate with one row per key, choosing the strategy from the key distribution.

    Unless a key is skewed, the join reuses the aggregate's partitioning, which avoids the extra
    shuffle that ``skew_join`` requires.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    if distribution.largest > max(MIN_HOT_ROWS, distribution.rows / num_partitions):
        return skew_join(df, agg_df, distribution.column)
    strategy = (
        "shuffle_hash"
        if distribution.keys / num_partitions <= MAX_HASHED_KEYS
        else "merge"
    )
    return df.join(agg_df.hint(strategy), distribution.column)
