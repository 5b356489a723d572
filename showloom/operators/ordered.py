"""Row numbering, ``lag`` and ``lead`` for groups too large to sort in one task.

A standard window sorts each group in a single task. Here the rows are range-partitioned by both
the group and order columns, which splits a large group into evenly sized partitions (*slices*).
Windows run within each partition, and only the values needed across partition boundaries are
exchanged. There are fewer boundaries than shuffle partitions, regardless of data size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from showloom.functions.literals import typed_literal
from showloom.operators.frames import deduplicate_with_counts, union_all
from showloom.operators.joins import MIN_HOT_ROWS
from showloom.session import shuffle_partitions
from showloom.sources.scratch import materialize, materialize_with_count


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding a partition id (``_slice``) and row id (``_serial``).

    Row ids increase in sort order and are consecutive within a partition. The result is
    materialized because the range bounds are sampled and would change on recomputation. Final
    results do not depend on where the bounds fall.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols), "ordered")


def with_sequential_index(
    df: DataFrame, order_by: Sequence[str], name: str, group_col: str | None = None
) -> DataFrame:
    """Add a consecutive, 0-based index with a single shuffle. The sort key must be unique.

    ``group_col`` may name a string column with a few fixed values; the index restarts for each.
    Only partition sizes and first row ids are collected, to compute each partition's offset.
    """
    if group_col is None:
        return with_sequential_index(
            df.withColumn("_all", F.lit("")), order_by, name, "_all"
        ).drop("_all")
    partitioned = _range_partition(df, [group_col, *order_by])
    stats = (
        partitioned.groupBy("_slice", group_col)
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )
    num_partitions = 1 + max((row[0] for row in stats), default=0)
    offsets: dict[str, list[int]] = defaultdict(lambda: [0] * num_partitions)
    running_counts: Counter[str] = Counter()
    for partition_id, key, first_row_id, row_count in sorted(stats):
        offsets[key][partition_id] = running_counts[key] - first_row_id
        running_counts[key] += row_count
    offset = typed_literal(offsets, "map<string,array<bigint>>")[F.col(group_col)][
        F.col("_slice")
    ]
    return partitioned.select(*df.columns, (F.col("_serial") + offset).alias(name))


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations on ordered groups that are each small enough for a single task."""

    frame: DataFrame
    group: tuple[str, ...]
    order: tuple[str, ...]

    def rows(self) -> DataFrame:
        """Return the DataFrame with the columns added so far."""
        return self.frame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a function that filters rows or adds columns, preserving the order."""
        return replace(self, frame=func(self.frame))

    def row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group, as a 64-bit integer."""
        return self._with(name, F.row_number().over(self._window()).cast("long"))

    def lag(self, value: Column, name: str) -> OrderedGroups:
        """Add the value from the previous row in the group."""
        return self._with(name, F.lag(value).over(self._window()))

    def lead(self, value: Column, name: str) -> OrderedGroups:
        """Add the value from the next row in the group."""
        return self._with(name, F.lead(value).over(self._window()))

    def _with(self, name: str, column: Column) -> OrderedGroups:
        return replace(self, frame=self.frame.withColumn(name, column))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)


class SlicedGroups(OrderedGroups):
    """Window operations on groups of any size. Create instances with ``SlicedGroups.of``."""

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> SlicedGroups:
        """Range-partition the groups. The sort key must be unique within a group."""
        return cls(
            _range_partition(df, [*group_by, *order_by]), tuple(group_by), ("_serial",)
        )

    def rows(self) -> DataFrame:
        return self.frame.drop("_slice", "_serial")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        # Materialize because later steps read the rows twice: for boundaries and for windows.
        return replace(self, frame=materialize(func(self.frame), "ordered"))

    def row_number(self, name: str) -> OrderedGroups:
        preceding = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        offsets = self._pieces().select(
            F.col("_first").alias("_serial"),
            F.sum("_rows").over(preceding).alias("_carried"),
        )
        rows_before = F.zeroifnull(F.first("_carried").over(self._window()))
        position = rows_before + F.row_number().over(self._window())
        return self._carrying(offsets.dropna(), name, position)

    def lag(self, value: Column, name: str) -> OrderedGroups:
        return self._neighbour(value, name, F.lag, giver="_last", taker="_first")

    def lead(self, value: Column, name: str) -> OrderedGroups:
        return self._neighbour(value, name, F.lead, giver="_first", taker="_last")

    def _neighbour(
        self, value: Column, name: str, window_func: Callable, giver: str, taker: str
    ) -> OrderedGroups:
        source_row_id = window_func(giver).over(self._across_slices()).alias("_serial")
        boundaries = self._pieces().select(taker, source_row_id).dropna()
        boundary_values = self.frame.join(F.broadcast(boundaries), "_serial").select(
            F.col(taker).alias("_serial"), value.alias("_carried")
        )
        adjacent_value = F.coalesce(window_func(value).over(self._window()), "_carried")
        return self._carrying(boundary_values, name, adjacent_value)

    def _carrying(
        self, boundary_values: DataFrame, name: str, column: Column
    ) -> OrderedGroups:
        """Add a column that uses ``_carried``, which has at most one value per boundary."""
        joined = self.frame.join(F.broadcast(boundary_values), "_serial", "left")
        return replace(self, frame=joined.withColumn(name, column).drop("_carried"))

    def _pieces(self) -> DataFrame:
        """Return the row count and the first and last row ids per partition and group."""
        return self.frame.groupBy("_slice", *self.group).agg(
            F.count("*").alias("_rows"),
            F.min("_serial").alias("_first"),
            F.max("_serial").alias("_last"),
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.group).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")


def with_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add deterministic, consecutive row numbers within each group, starting at 1."""
    return SlicedGroups.of(df, group_by, order_by).row_number(name).rows()


def apply_group_windows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    apply_windows: Callable[[OrderedGroups], OrderedGroups],
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Apply window operations to all groups, range-partitioning only the hot ones.

    A group is hot if its size exceeds both ``min_hot_rows`` and the average rows per task, so there
    are fewer hot groups than shuffle partitions. The rest use standard windows, in one shuffle.
    """
    key, size = F.struct(*group_by), F.col("copies")
    sizes = deduplicate_with_counts(df.select(key.alias("_hot")))
    rows_per_task = sizes.agg(F.sum(size)).scalar() / shuffle_partitions(
        df.sparkSession
    )
    hot_groups, num_hot = materialize_with_count(
        sizes.filter((size > min_hot_rows) & (size > rows_per_task)).select("_hot"),
        "hot-groups",
    )

    def join_hot_groups(how: str) -> DataFrame:
        return df.join(F.broadcast(hot_groups), key == F.col("_hot"), how)

    parts = [
        OrderedGroups(
            join_hot_groups("left_anti") if num_hot else df,
            tuple(group_by),
            tuple(order_by),
        )
    ]
    if num_hot:
        parts.append(SlicedGroups.of(join_hot_groups("left_semi"), group_by, order_by))
    return union_all(apply_windows(part).rows() for part in parts)
